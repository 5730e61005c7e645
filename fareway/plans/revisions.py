"""How a month's reported revenue changed as later files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions import exact_value, month_start
from fareway.plans.combined import unify
from fareway.sources.tables import green_trips, landed_files, yellow_trips

SAME_TRIP = ("dataset", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance")


def revenue_revisions(trips: DataFrame, landed: DataFrame) -> DataFrame:
    """Per month and file with trips in it: when the file arrived, and the month's trips and revenue from then on.

    Several files may hold a trip; of those that have arrived, the one with the
    greatest name counts. So each arrival adds its version of a trip and takes back
    the version that counted before, or changes nothing if a newer one is there.
    These changes are added up per month. ``revision`` is the month's change of
    revenue, NULL for its first file. Files that never arrived are left out.
    """
    arrivals = landed.groupBy(F.col("file_name").alias("source_file")).agg(F.min("arrived_at").alias("arrived_at"))
    versions = (trips.groupBy(*SAME_TRIP, "source_file")
                .agg(F.count("*").alias("trips"), F.coalesce(F.sum(exact_value(F.col("total_amount"))), F.lit(0)).alias("revenue"))
                .join(arrivals, "source_file"))
    by_arrival = Window.partitionBy(*SAME_TRIP).orderBy("arrived_at", "source_file")
    version = F.struct("source_file", "trips", "revenue")
    counting = F.max(version).over(by_arrival.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max(version).over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    changes = versions.withColumn("now", counting).withColumn("before", before)

    def change(name: str):
        return F.sum(F.col(f"now.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0))).alias(name)

    monthly = (changes.groupBy("dataset", month_start(F.col("pickup_datetime")).alias("month"), "source_file", "arrived_at")
               .agg(change("trips"), change("revenue")))
    order = Window.partitionBy("dataset", "month").orderBy("arrived_at", "source_file")
    return monthly.select(
        "dataset", "month", "source_file", "arrived_at", F.sum("trips").over(order).alias("trips"),
        F.sum("revenue").over(order).cast("double").alias("revenue"),
        F.when(F.row_number().over(order) > 1, F.col("revenue").cast("double")).alias("revision"))


def monthly_revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions of both datasets' monthly revenue."""
    return revenue_revisions(unify(yellow_trips(spark, folder), green_trips(spark, folder)), landed_files(spark, folder))
