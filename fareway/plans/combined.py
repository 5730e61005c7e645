"""Reports across yellow and green trips under one typed schema.

Yellow rows land as CSV text; they are typed the way the name-bound reader
types them (missing-value tokens to NULL, ``1.0`` accepted as an integer,
wall-clock timestamps). Green rows are already typed. Aggregations run per
dataset and are unioned afterwards, so each side keeps its own partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import exact_sum, month_start, type_by_name
from fareway.schemas import YELLOW
from fareway.sinks.tables import replace_table
from fareway.sources.tables import green_trips, yellow_trips

UNIFIED_COLUMNS = (
    "dataset", "source_file", "VendorID", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "trip_type",
    "congestion_surcharge",
)


def typed_yellow(raw: DataFrame) -> DataFrame:
    """Yellow text rows typed by column name, ``source_file`` kept."""
    return type_by_name(raw, YELLOW, keep=("source_file",))


def unify(yellow_raw: DataFrame, green: DataFrame) -> DataFrame:
    """Both datasets under one schema; yellow lacks ``ehail_fee`` and ``trip_type``."""
    y = typed_yellow(yellow_raw).select(
        F.lit("yellow").alias("dataset"), "*",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.lit(None).cast("double").alias("ehail_fee"),
        F.lit(None).cast("bigint").alias("trip_type"))
    g = green.select(
        F.lit("green").alias("dataset"), "*",
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"))
    return y.select(*UNIFIED_COLUMNS).unionByName(g.select(*UNIFIED_COLUMNS))


def write_unified(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the unified trip table to ``target`` (a new version of it) and return it."""
    version = replace_table(unify(yellow_trips(spark, folder), green_trips(spark, folder)), target)
    return spark.read.parquet(version).select(*UNIFIED_COLUMNS)


def _monthly(df: DataFrame, dataset: str, pickup: str) -> DataFrame:
    return df.groupBy(F.lit(dataset).alias("dataset"), month_start(F.col(pickup)).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("trip_distance")).alias("distance_sum"),
        exact_sum(F.col("fare_amount")).alias("fare_sum"),
        exact_sum(F.col("tip_amount")).alias("tip_sum"),
        exact_sum(F.col("total_amount")).alias("revenue_sum"))


def monthly_summary(yellow_raw: DataFrame, green: DataFrame) -> DataFrame:
    return _monthly(typed_yellow(yellow_raw), "yellow", "tpep_pickup_datetime").unionByName(
        _monthly(green, "green", "lpep_pickup_datetime"))


def monthly_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, miles, fares, tips and revenue per dataset and pickup month."""
    return monthly_summary(yellow_trips(spark, folder), green_trips(spark, folder))


def _vendor(df: DataFrame, dataset: str, pickup: str) -> DataFrame:
    return df.groupBy(F.lit(dataset).alias("dataset"), "VendorID",
                      month_start(F.col(pickup)).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers"))


def vendor_volume(yellow_raw: DataFrame, green: DataFrame) -> DataFrame:
    return _vendor(typed_yellow(yellow_raw), "yellow", "tpep_pickup_datetime").unionByName(
        _vendor(green, "green", "lpep_pickup_datetime"))


def vendor_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and passengers per dataset, vendor and pickup month."""
    return vendor_volume(yellow_trips(spark, folder), green_trips(spark, folder))


# Yellow typing in SQL: tokens to NULL, a zero fraction accepted in integers.
_Y_NULLS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
            "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _sql_int(c: str) -> str:
    return (f"TRY_CAST(regexp_replace(CASE WHEN {c} IN ({_Y_NULLS}) THEN NULL ELSE {c} END, "
            f"'^([+-]?[0-9]+)\\.0*$', '\\1') AS BIGINT)")


def _sql_dbl(c: str) -> str:
    return f"TRY_CAST(CASE WHEN {c} IN ({_Y_NULLS}) THEN NULL ELSE {c} END AS DOUBLE)"


def _sql_ts(c: str) -> str:
    return f"TRY_CAST(CASE WHEN {c} IN ({_Y_NULLS}) THEN NULL ELSE {c} END AS TIMESTAMP)"


YELLOW_TYPED_SQL = f"""
SELECT source_file, {_sql_int('VendorID')} AS VendorID,
       {_sql_ts('tpep_pickup_datetime')} AS pickup, {_sql_int('passenger_count')} AS passenger_count,
       {_sql_dbl('trip_distance')} AS trip_distance, {_sql_dbl('fare_amount')} AS fare_amount,
       {_sql_dbl('tip_amount')} AS tip_amount, {_sql_dbl('total_amount')} AS total_amount
FROM yellow_trips
"""

MONTHLY_TRIP_SUMMARY_SQL = f"""
WITH u AS (
  SELECT 'yellow' AS dataset, pickup, trip_distance, fare_amount, tip_amount, total_amount
  FROM ({YELLOW_TYPED_SQL}) y
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, trip_distance, fare_amount, tip_amount, total_amount
  FROM green_trips)
SELECT dataset, CAST(date_trunc('month', pickup) AS DATE) AS month, COUNT(*) AS trips,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS distance_sum,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS tip_sum,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue_sum
FROM u GROUP BY 1, 2
"""

VENDOR_MONTHLY_VOLUME_SQL = f"""
WITH u AS (
  SELECT 'yellow' AS dataset, VendorID, pickup, passenger_count FROM ({YELLOW_TYPED_SQL}) y
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, passenger_count FROM green_trips)
SELECT dataset, VendorID, CAST(date_trunc('month', pickup) AS DATE) AS month, COUNT(*) AS trips,
       CAST(SUM(passenger_count) AS BIGINT) AS passengers
FROM u GROUP BY 1, 2, 3
"""
