"""Hand-made edge cases with literal expected answers (made-up trips and zones)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from fareway.plans import analytics
from fareway.plans.quality import green_fingerprint

TRIPS = ("source_file string, VendorID bigint, lpep_pickup_datetime timestamp_ntz, "
         "lpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
         "trip_distance double, tip_amount double, total_amount double")
ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(pickup, pu, do=2, distance=1.5, tip=1.0, total=10.0):
    return ("green_tripdata_2025-11.csv", 1, ts(pickup), ts(pickup) + dt.timedelta(minutes=9),
            pu, do, distance, tip, total)


def zones(spark):
    return spark.createDataFrame([
        (1, "A", "Alpha", "Boro Zone"), (2, "A", "Beta", "Boro Zone"),
        (3, "B", "Twin", "Boro Zone"), (4, "B", "Twin", "Boro Zone"),
        (5, "C", None, "N/A"), (6, "C", "East Harlem North", "Boro Zone")], ZONES)


def test_all_null_revenue_wins_and_shared_names_merge(spark):
    rows = [trip("2025-11-18 08:00:00", 1, total=None), trip("2025-11-18 09:00:00", 1, total=None),
            trip("2025-11-18 10:00:00", 3, total=400.0), trip("2025-11-18 11:00:00", 4, total=300.0),
            trip("2025-11-18 12:00:00", 99, total=9999.0), trip("2025-11-19 00:00:00", 2, total=5000.0)]
    trips = spark.createDataFrame(rows, TRIPS)
    top = analytics.top_zone_on_day(trips, zones(spark)).collect()
    assert [tuple(r) for r in top] == [("Alpha", None)]
    per_day = {(str(r["Day"]), r["pickup_zone"]): (r["trips"], r["total_revenue"])
               for r in analytics.revenue_by_day_and_zone(trips, zones(spark)).collect()}
    assert per_day[("2025-11-18", "Twin")] == (2, 700.0)
    assert ("2025-11-18", None) not in per_day  # zone 99 has no zone row and drops out


def test_without_nulls_largest_sum_wins_ties_to_smaller_name(spark):
    rows = [trip("2025-11-18 10:00:00", 3, total=400.0), trip("2025-11-18 11:00:00", 2, total=400.0),
            trip("2025-11-18 12:00:00", 5, total=100.0)]
    top = analytics.top_zone_on_day(spark.createDataFrame(rows, TRIPS), zones(spark)).collect()
    assert [tuple(r) for r in top] == [("Beta", 400.0)]


def test_tip_question_bounds_and_null_zone_group(spark):
    rows = [trip("2025-11-01 00:00:00", 6, do=5, tip=3.0),     # first instant: in
            trip("2025-12-01 00:00:00", 6, do=1, tip=50.0),    # end instant: out
            trip("2025-10-31 23:59:59", 6, do=1, tip=60.0),    # before: out
            trip("2025-11-15 12:00:00", 6, do=3, tip=3.0),
            trip("2025-11-15 13:00:00", 6, do=77, tip=90.0),   # unknown dropoff: out
            trip("2025-11-15 14:00:00", 1, do=3, tip=80.0)]    # other pickup zone: out
    got = analytics.top_tip_dropoff(spark.createDataFrame(rows, TRIPS), zones(spark)).collect()
    assert [tuple(r) for r in got] == [("Twin", 3.0)]  # tie with the NULL zone name goes to the name


def test_distance_bounds_in_short_trips_and_longest_trips(spark):
    rows = [trip("2025-11-05 10:00:00", 1, distance=d) for d in (1.0, 100.0, -1.0, 0.0, 1.01)]
    rows.append(trip("2025-11-05 10:00:00", 1, distance=None))
    trips = spark.createDataFrame(rows, TRIPS)
    assert analytics.count_short_trips(trips).first()["trip_count"] == 3
    kept = [r["trip_distance"] for r in analytics.trip_days_longest_first(trips).collect()]
    assert kept == [1.01, 1.0, 0.0, -1.0]


def test_daylight_saving_gap_keeps_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2021-03-14 02:30:00",)], "p string").select(
            F.lit(1).cast("bigint").alias("VendorID"),
            F.col("p").try_cast("timestamp_ntz").alias("lpep_pickup_datetime"),
            F.lit(None).cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
            F.lit(None).cast("bigint").alias("PULocationID"),
            F.lit(None).cast("bigint").alias("DOLocationID"),
            F.lit(None).cast("double").alias("fare_amount"),
            F.lit(None).cast("double").alias("trip_distance"))
        out = row.select(F.col("lpep_pickup_datetime").cast("string").alias("p"),
                         green_fingerprint().alias("id")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out["p"] == "2021-03-14 02:30:00"
    assert out["id"] == hashlib.md5(b"12021-03-14 02:30:00").hexdigest()


def test_threshold_and_equality_filters(spark):
    from fareway.operators.filters import filter_equals, filter_threshold

    df = spark.createDataFrame([(1.0, "East Harlem North"), (100.0, "east harlem north"), (-1.0, "East Harlem North "),
                                (None, None)], "d double, z string")
    assert sorted(r["d"] for r in filter_threshold(df, "d", 1, inclusive=True).collect()) == [-1.0, 1.0]
    assert sorted(r["d"] for r in filter_threshold(df, "d", 100, inclusive=False).collect()) == [-1.0, 1.0]
    assert [r["d"] for r in filter_equals(df, "z", "East Harlem North").collect()] == [1.0]
