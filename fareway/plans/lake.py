"""All trips as a lake, split by dataset and pickup month, that grows file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions import month_start
from fareway.sinks.partitions import PartitionedTable, partitions_of

KEYS = ("dataset", "month")


def trip_lake(trips: DataFrame, path: str) -> PartitionedTable:
    """The lake at ``path`` for trips in the schema of :func:`fareway.plans.combined.unify`."""
    columns = [f for f in trips.schema.fields if f.name not in KEYS]
    return PartitionedTable(path, T.StructType([*columns, trips.schema["dataset"], T.StructField("month", T.DateType())]), KEYS)


def with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", month_start(F.col("pickup_datetime")))


def publish_trips(trips: DataFrame, path: str) -> PartitionedTable:
    """Publish the lake anew with all of ``trips``."""
    lake = trip_lake(trips, path)
    lake.change(with_month(trips), replaced=[p.partition for p in lake.pieces(trips.sparkSession)])
    return lake


def add_trip_file(trips: DataFrame, file_name: str, lake: PartitionedTable) -> list[tuple]:
    """Add the trips of one monthly file; return the partitions written.

    Only months with trips of the file are rewritten. Trips that an earlier
    delivery of the same file brought are replaced, so adding a file twice
    leaves the lake as it was.
    """
    spark = trips.sparkSession
    new = with_month(trips.where(F.col("source_file") == file_name))
    touched = set(partitions_of(new, KEYS)) | set(partitions_of(lake.read(spark).where(F.col("source_file") == file_name), KEYS))
    others = lake.read(spark, touched).where(~F.col("source_file").eqNullSafe(file_name))
    lake.change(others.unionByName(new), replaced=touched)
    return sorted(touched, key=repr)


def grow_trip_lake(spark: SparkSession, trips: DataFrame, new_file: str, path: str) -> DataFrame:
    """Publish all trips but those of ``new_file``, then add that file; per partition its rows before and after, and whether it was written."""
    lake = publish_trips(trips.where(~F.col("source_file").eqNullSafe(new_file)), path)
    before = lake.pieces(spark)
    add_trip_file(trips, new_file, lake)
    after, old = lake.pieces(spark), {p.folder for p in before}
    counts = {p.partition: [0, 0, False] for p in before + after}
    for column, pieces in enumerate((before, after)):
        for piece in pieces:
            counts[piece.partition][column] += piece.rows
            counts[piece.partition][2] |= piece.folder not in old
    return spark.createDataFrame([(*k, *v) for k, v in counts.items()], "dataset string, month date, rows_before bigint, rows_after bigint, written boolean")
