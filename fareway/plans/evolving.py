"""A history of monthly files whose columns change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.sinks.partitions import PartitionedTable
from fareway.sinks.tables import current_version, replace_table

FILE = "source_file"


class EvolvingHistory:
    """Keeps every column that any file had, and rejects no file.

    Columns match by name, whatever its case and place. Those in ``declared`` have
    the given types; another one is added, with its type, by the first file that
    has it. A column that a file lacks is NULL in its rows. Rows lie in one
    partition for each file, so a new column leaves earlier files as they are.
    """

    def __init__(self, declared: T.StructType, path: str):
        self.declared = T.StructType([f for f in declared.fields if f.name != FILE])
        self.path = path

    def _columns(self, spark: SparkSession) -> T.StructType:
        version = current_version(spark, f"{self.path}/columns")
        return spark.read.parquet(version).schema if version else self.declared

    def _table(self, columns: T.StructType) -> PartitionedTable:
        return PartitionedTable(f"{self.path}/rows", T.StructType([*columns.fields, T.StructField(FILE, T.StringType())]), (FILE,))

    def load(self, rows: DataFrame, file_name: str) -> None:
        """Load a file, in place of what an earlier load of it brought."""
        spark = rows.sparkSession
        known = self._columns(spark)
        names = {f.name.lower() for f in known.fields}
        added = [T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name.lower() not in names | {FILE}]
        columns = T.StructType([*known.fields, *added])
        if added:
            replace_table(spark.createDataFrame([], columns), f"{self.path}/columns")
        given = {c.lower(): c for c in rows.columns}
        values = [(F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in columns.fields]
        self._table(columns).change(rows.select(*values, F.lit(file_name).alias(FILE)), replaced=[(file_name,)])

    def read(self, spark: SparkSession) -> DataFrame:
        columns = self._columns(spark)
        return self._table(columns).read(spark).select(FILE, *columns.names)
