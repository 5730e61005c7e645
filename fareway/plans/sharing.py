"""How many rides could have been saved if passengers of similar trips had shared one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions import to_day
from fareway.plans.combined import unify
from fareway.sources.tables import green_trips, taxi_zones, yellow_trips

ROUTE = ("dataset", "PULocationID", "DOLocationID")
SAME_TRIP = ("dataset", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance")


def between_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff zones both have a known borough."""
    known = zones.where("Borough <> 'Unknown'").select("LocationID")
    for role in ("PULocationID", "DOLocationID"):
        trips = trips.join(known, trips[role] == known["LocationID"], "left_semi")
    return trips


def sharing_potential(trips: DataFrame, zones: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Per dataset and pickup zone: trips, those that could share, and the most rides that pairs could save.

    Trips of a route form a chain while each starts within ``wait_minutes`` of the
    one before. Neighbours in a chain can share, so a chain of n trips saves n // 2
    rides. Chains are first formed within each day, so that a busy route is split
    over tasks; only those that reach midnight are then joined with the next day's.
    Trips repeated, corrected or refunded count once.
    """
    wait = F.make_dt_interval(mins=F.lit(wait_minutes))
    starts = (between_known_zones(trips.where("pickup_datetime IS NOT NULL"), zones).select(*SAME_TRIP).distinct()
              .groupBy(*ROUTE, "pickup_datetime").agg(F.count("*").alias("size"))
              .withColumn("day", to_day(F.col("pickup_datetime"))))

    def chains(parts: DataFrame, keys: tuple[str, ...], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        apart = F.coalesce(F.col(first) - F.lag(last).over(order) > wait, F.lit(True)).cast("int")
        return (parts.withColumn("apart", apart).withColumn("chain", F.sum("apart").over(order)).groupBy(*keys, "chain")
                .agg(F.sum("size").alias("size"), F.min(first).alias("first"), F.max(last).alias("last")))

    daily = chains(starts, (*ROUTE, "day"), "pickup_datetime", "pickup_datetime")
    midnight = F.col("day").cast("timestamp_ntz")
    open_ended = (F.col("first") - midnight <= wait) | (midnight + F.expr("INTERVAL 1 DAY") - F.col("last") <= wait)
    across = chains(daily.where(open_ended).drop("chain"), ROUTE, "first", "last")
    whole = daily.where(~open_ended).select(*ROUTE, "size").unionByName(across.select(*ROUTE, "size"))
    return whole.groupBy("dataset", "PULocationID").agg(
        F.sum("size").alias("trips"), F.sum(F.when(F.col("size") > 1, F.col("size")).otherwise(0)).alias("shareable_trips"),
        F.sum(F.expr("size div 2")).alias("rides_saved"))


def ride_sharing_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Rides of both datasets that sharing could have saved, with a wait of five minutes at most."""
    return sharing_potential(unify(yellow_trips(spark, folder), green_trips(spark, folder)), taxi_zones(spark, folder))
