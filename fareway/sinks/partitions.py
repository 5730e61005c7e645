"""Tables whose partitions change one by one, with a list of the current ones.

Rows lie in ``{path}/rows``, in a new folder for each change that holds only the
partitions it wrote. ``{path}/current`` lists the folders that make up the table
now. A change writes its rows first and then a new list, so readers see all of
it or nothing, and partitions that it didn't touch are neither read nor written.
Nothing is deleted: earlier lists still name the table's earlier states. One
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.sinks.tables import current_version, replace_table


@dataclass(frozen=True)
class Piece:
    """A folder with rows of one partition; a partition may have several."""

    partition: tuple
    folder: str
    rows: int


@dataclass(frozen=True)
class PartitionedTable:
    """``schema`` includes the partition columns ``keys``, which come last."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def _list_schema(self) -> T.StructType:
        return T.StructType([*(self.schema[k] for k in self.keys), T.StructField("folder", T.StringType()), T.StructField("rows", T.LongType())])

    def pieces(self, spark: SparkSession) -> list[Piece]:
        """The current folders, one row each: as many as there are partitions, and appended parts of them."""
        version = current_version(spark, f"{self.path}/current")
        if version is None:
            return []
        listed = spark.read.schema(self._list_schema).parquet(version).collect()
        return [Piece(tuple(row[k] for k in self.keys), row["folder"], row["rows"]) for row in listed]

    def read(self, spark: SparkSession, among: Iterable[tuple] | None = None) -> DataFrame:
        """The table's rows, or those of the partitions in ``among``."""
        wanted = None if among is None else set(among)
        folders = [f"{self.path}/rows/{p.folder}" for p in self.pieces(spark) if wanted is None or p.partition in wanted]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders).select(*self.schema.names)

    def change(self, rows: DataFrame, replaced: Iterable[tuple] = ()) -> list[Piece]:
        """Add ``rows`` to their partitions, in place of all that the ``replaced`` ones held; return the new pieces."""
        spark, gone = rows.sparkSession, set(replaced)
        change = f"change={uuid.uuid4().hex}"
        # Adaptive execution cuts large partitions into several files and puts small ones together.
        dealt = rows.select(*self.schema.names).hint("rebalance", *[F.col(k) for k in self.keys])
        dealt.write.partitionBy(*self.keys).parquet(f"{self.path}/rows/{change}")
        written = spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(f"{self.path}/rows/{change}")
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
        counts = written.select(*self.keys, folder).groupBy(*self.keys, "folder").count().collect()
        added = [Piece(tuple(r[k] for k in self.keys), "/".join(unquote(r["folder"]).split("/")[-1 - len(self.keys):]), r["count"]) for r in counts]
        current = [p for p in self.pieces(spark) if p.partition not in gone] + added
        listed = spark.createDataFrame([(*p.partition, p.folder, p.rows) for p in current], self._list_schema)
        replace_table(listed.coalesce(1), f"{self.path}/current")
        return added


def partitions_of(rows: DataFrame, keys: tuple[str, ...]) -> list[tuple]:
    """The partitions that the rows fall into."""
    return [tuple(r) for r in rows.select(*keys).distinct().collect()]
