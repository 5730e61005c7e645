"""The zone lookup with its past: every version of a zone and the days on which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import exact_value, to_day
from fareway.sinks.tables import current_version, replace_table

ZONE = ("LocationID", "Borough", "Zone", "service_zone")
VERSIONS_SCHEMA = "LocationID bigint, valid_from date, valid_to date, Borough string, Zone string, service_zone string"


def zone_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the table at ``path``; ``valid_to`` is exclusive, NULL while a version is valid."""
    version = current_version(spark, path)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(version) if version else spark.createDataFrame([], VERSIONS_SCHEMA)


def load_zone_lookup(lookup: DataFrame, day: dt.date, path: str) -> None:
    """Bring the versions up to a lookup that holds from ``day`` on.

    Zones that it changes or lacks end on that day, new and changed ones start.
    Others keep their version, so loading a lookup again changes nothing. Lookups
    have to come in order of their days.
    """
    spark = lookup.sparkSession
    versions = zone_versions(spark, path)
    latest = versions.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and day < latest:
        raise ValueError(f"the zones were changed on {latest}, after the lookup of {day}")
    start = F.lit(day).cast("date")
    new = lookup.select(F.col("LocationID").cast("bigint"), *ZONE[1:])
    valid = versions.where("valid_to IS NULL")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ZONE]
    unchanged = same[0] & same[1] & same[2] & same[3]
    kept = valid.alias("old").join(new.alias("new"), unchanged, "left_semi")
    ended = valid.alias("old").join(new.alias("new"), unchanged, "left_anti").withColumn("valid_to", start)
    begun = (new.alias("new").join(valid.alias("old"), unchanged, "left_anti")
             .withColumns({"valid_from": start, "valid_to": F.lit(None).cast("date")}))
    past = versions.where("valid_to IS NOT NULL").unionByName(ended.where("valid_from < valid_to"))
    replace_table(past.unionByName(kept).unionByName(begun).select(*versions.columns), path)


def trips_by_zone_version(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions with the green trips picked up in the zone while they were valid, and their revenue.

    Versions change at midnight, so trips are first added up by zone and day.
    """
    daily = trips.groupBy("PULocationID", to_day(F.col("lpep_pickup_datetime")).alias("day")).agg(
        F.count("*").alias("n"), F.sum(exact_value(F.col("total_amount"))).alias("amount"))
    during = ((F.col("PULocationID") == F.col("LocationID")) & (F.col("day") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return versions.join(daily, during, "left").groupBy(*versions.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("trips"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
