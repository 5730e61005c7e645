"""Readers for the landed tables kept as Parquet in one folder.

``folder`` holds one ``{name}.parquet`` per table: ``yellow_trips`` (every
field as CSV text, one row per landed CSV row), ``green_trips`` (typed as the
monthly Parquet files carry them), ``taxi_zones`` and ``landed_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips")
PROJECT_TABLES = ("yellow_trips", "green_trips", "taxi_zones", "landed_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def green_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "green_trips")


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "yellow_trips")


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")
