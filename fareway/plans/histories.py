"""Green trip histories that can change what an earlier load brought.

The insert-only history keeps the first version of a trip for good. Two others
are kept here, both in :class:`~fareway.sinks.partitions.PartitionedTable`:

* :class:`CorrectedHistory` takes corrections: of the monthly files that hold a
  trip, the newest counts, in whatever order they are loaded.
* :class:`RevocableHistory` is insert-only, but also keeps the rows that a merge
  left out. So a faulty file can be withdrawn, and the rows that it had kept out
  come back.

Trips are told apart by their fingerprint, as in the incremental loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions import month_start
from fareway.plans.loads import file_ordinal
from fareway.plans.quality import DROPOFF, PICKUP, with_fingerprint
from fareway.sinks.partitions import PartitionedTable, partitions_of

ID = "unique_row_id"


def _names(*frames: DataFrame) -> list[str]:
    """The monthly files of some trips, in the order of their names."""
    return sorted({r[0] for frame in frames for r in frame.select("source_file").distinct().collect()})


def _of_chosen_file(trips: DataFrame, names: list[str], choose) -> DataFrame:
    """Of each trip the rows of one file: the first or last of ``names`` that holds it.

    The choice combines within tasks first, so a fingerprint on many rows costs little.
    """
    numbered = trips.withColumn("ordinal", file_ordinal(F.col("source_file"), names))
    chosen = numbered.groupBy(ID).agg(choose("ordinal").alias("ordinal"))
    return numbered.join(chosen, [ID, "ordinal"], "left_semi").drop("ordinal")


class CorrectedHistory:
    """Partitioned by month of the trip, where all versions of a trip fall together: the times belong to its fingerprint."""

    KEYS = ("trip_month",)

    def __init__(self, trips_schema: T.StructType, path: str):
        fields = [T.StructField(ID, T.StringType()), *trips_schema.fields, T.StructField("trip_month", T.DateType())]
        self.table = PartitionedTable(path, T.StructType(fields), self.KEYS)

    def load(self, trips: DataFrame) -> None:
        """Load one or more monthly files, told apart by ``source_file``.

        A trip's rows are replaced by those of a newer file and stay if the file is
        older. Loading a file again changes nothing. Only months with trips in the
        files are rewritten.
        """
        new = with_fingerprint(trips).withColumn("trip_month", month_start(F.coalesce(PICKUP, DROPOFF)))
        touched = partitions_of(new, self.KEYS)
        names = _names(trips)
        old = self.table.read(trips.sparkSession, touched).where(~F.col("source_file").isin(names))
        both = old.unionByName(new)
        self.table.change(_of_chosen_file(both, _names(old, trips), F.max), replaced=touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop(*self.KEYS)


class RevocableHistory:
    """Partitioned by file and by whether the merge kept a row."""

    KEYS = ("source_file", "kept")

    def __init__(self, trips_schema: T.StructType, path: str):
        fields = [T.StructField(ID, T.StringType()), *(f for f in trips_schema.fields if f.name != "source_file"),
                  trips_schema["source_file"], T.StructField("kept", T.BooleanType())]
        self.table = PartitionedTable(path, T.StructType(fields), self.KEYS)

    def load(self, trips: DataFrame) -> None:
        """Merge monthly files in the order of their names, after all that were loaded before.

        A row is kept if neither the history nor an earlier file has its trip.
        Files loaded before are passed over.
        """
        spark = trips.sparkSession
        loaded = {p.partition[0] for p in self.table.pieces(spark)}
        names = [n for n in _names(trips) if n not in loaded]
        if not names:
            return
        new = with_fingerprint(trips.where(F.col("source_file").isin(names)))
        unseen = new.join(self.table.read(spark).where("kept").select(ID), ID, "left_anti")
        first = (unseen.groupBy(ID).agg(F.min(file_ordinal(F.col("source_file"), names)).alias("first")))
        kept = F.coalesce(F.col("first") == file_ordinal(F.col("source_file"), names), F.lit(False))
        self.table.change(new.join(first, ID, "left").withColumn("kept", kept))

    def withdraw(self, spark: SparkSession, file_name: str) -> None:
        """Leave the history as if ``file_name`` had never been loaded; a name that it lacks changes nothing.

        Of trips that only this file had kept out, the next file's rows return.
        Other kept rows are neither read as a whole nor written again.
        """
        pieces = [p.partition for p in self.table.pieces(spark)]
        gone = [p for p in pieces if p[0] == file_name]
        if not gone:
            return
        freed = self.table.read(spark, [(file_name, True)]).select(ID).distinct()
        spare = self.table.read(spark, {p for p in pieces if p[0] != file_name and not p[1]})
        names = sorted({p[0] for p in pieces})
        back = _of_chosen_file(spare.join(freed, ID, "left_semi"), names, F.min)
        touched = [(name, False) for name in _names(back)]
        returned = back.select(ID, "source_file").distinct().withColumn("back", F.lit(True))
        marked = (self.table.read(spark, touched).drop("kept").join(returned, [ID, "source_file"], "left")
                  .withColumn("kept", F.coalesce("back", F.lit(False))))
        self.table.change(marked, replaced=gone + touched)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).where("kept").drop("kept")

    def counts(self, spark: SparkSession) -> dict[str, int]:
        """Rows of the history by file, from the table's list."""
        counts = {}
        for piece in self.table.pieces(spark):
            name, kept = piece.partition
            counts[name] = counts.get(name, 0) + (piece.rows if kept else 0)
        return counts


def withdrawal_report(spark: SparkSession, trips: DataFrame, file_name: str, path: str) -> DataFrame:
    """Load all of ``trips``, withdraw one file, and count each file's rows before and after."""
    history = RevocableHistory(trips.schema, path)
    history.load(trips)
    before = history.counts(spark)
    history.withdraw(spark, file_name)
    after = history.counts(spark)
    return spark.createDataFrame([(name, n, after.get(name, 0)) for name, n in before.items()], "filename string, rows_before bigint, rows_after bigint")
