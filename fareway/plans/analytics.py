"""Analytic questions over green trips and the zone lookup.

Each question has a DataFrame-level function (trips and zones in, answer
out) and a job function ``(spark, folder)`` that reads the landed tables of
``folder``. Conventions shared by all answers:

* zone joins are inner: a NULL or unknown location drops out;
* groups are by the zone *name* as stored -- ids sharing a name merge, a
  NULL name is a group, case and blanks matter;
* money sums are exact in cents (see :mod:`fareway.functions.money`);
* "largest" ranks NULL above every number and breaks ties by the smaller
  label, NULL last.

Each job has an equivalent SQL statement (``*_SQL``) over tables registered
under their own names, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import exact_sum, month_start, safe_ratio, to_day
from fareway.operators.filters import filter_date_range, filter_day, filter_timestamp_range
from fareway.operators.joins import broadcast_if_small, join_dimension, join_roles
from fareway.operators.ranking import top_k, winner_per_group
from fareway.sources.tables import green_trips, taxi_zones

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


# --- short trips -------------------------------------------------------------

def count_short_trips(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01",
                      max_miles: float = 1.0) -> DataFrame:
    """Trips picked up on calendar days in ``[start, end)`` of at most ``max_miles``."""
    rows = filter_date_range(trips, PICKUP, start, end).where(F.col("trip_distance") <= max_miles)
    return rows.agg(F.count(F.lit(1)).alias("trip_count"))


def short_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """November 2025 green pickups of at most one mile."""
    return count_short_trips(green_trips(spark, folder))


SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trip_count FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) >= DATE '2025-11-01'
  AND CAST(lpep_pickup_datetime AS DATE) < DATE '2025-12-01' AND trip_distance <= 1
"""


def short_trips_by_month(trips: DataFrame, max_miles: float = 1.0) -> DataFrame:
    d = F.col("trip_distance")
    agg = (trips.where(F.col(PICKUP).isNotNull())
                .groupBy(month_start(F.col(PICKUP)).alias("month"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.count(d).alias("trips_with_distance"),
                     F.count(F.when(d <= max_miles, 1)).alias("short_trips")))
    return agg.withColumn("short_share", safe_ratio(F.col("short_trips"), F.col("trips_with_distance")))


def short_trip_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month: trips, trips with a distance, trips of at most one mile, and their share."""
    return short_trips_by_month(green_trips(spark, folder))


SHORT_TRIP_SHARE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month,
       COUNT(*) AS trips, COUNT(trip_distance) AS trips_with_distance,
       COUNT(*) FILTER (WHERE trip_distance <= 1) AS short_trips,
       CAST(COUNT(*) FILTER (WHERE trip_distance <= 1) AS DOUBLE)
         / NULLIF(COUNT(trip_distance), 0) AS short_share
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
"""


# --- longest trips ------------------------------------------------------------

def trip_days_longest_first(trips: DataFrame, cap: float = 100.0) -> DataFrame:
    """Every trip under ``cap`` miles as (distance, pickup day), longest first."""
    return (trips.where(F.col("trip_distance") < cap)
                 .select("trip_distance", to_day(F.col(PICKUP)).alias("Day"))
                 .orderBy(F.col("trip_distance").desc(), F.col("Day").asc_nulls_last()))


def longest_trip_days(spark: SparkSession, folder: str) -> DataFrame:
    """All green trips under 100 miles as distance and pickup day, longest first."""
    return trip_days_longest_first(green_trips(spark, folder))


LONGEST_TRIP_DAYS_SQL = """
SELECT trip_distance, CAST(lpep_pickup_datetime AS DATE) AS Day FROM green_trips
WHERE trip_distance < 100 ORDER BY 1 DESC, 2
"""


def longest_per_day(trips: DataFrame, cap: float = 100.0) -> DataFrame:
    rows = trips.where((F.col("trip_distance") < cap) & F.col(PICKUP).isNotNull())
    # Trips are counted per distance first, so each day's longest needs no second look at the trips.
    counts = rows.groupBy(to_day(F.col(PICKUP)).alias("Day"), "trip_distance").agg(F.count(F.lit(1)).alias("trips"))
    return counts.groupBy("Day").agg(F.max("trip_distance").alias("max_distance"),
                                     F.max_by("trips", "trip_distance").alias("trips_at_max"))


def longest_trip_each_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every pickup day, the longest trip under 100 miles and how many trips reach it."""
    return longest_per_day(green_trips(spark, folder))


LONGEST_TRIP_EACH_DAY_SQL = """
WITH r AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS Day, trip_distance FROM green_trips
           WHERE trip_distance < 100 AND lpep_pickup_datetime IS NOT NULL),
     m AS (SELECT Day, MAX(trip_distance) AS max_distance FROM r GROUP BY Day)
SELECT m.Day, m.max_distance, COUNT(*) AS trips_at_max
FROM r JOIN m ON r.Day = m.Day AND r.trip_distance = m.max_distance
GROUP BY m.Day, m.max_distance
"""


# --- pickup-zone revenue --------------------------------------------------------

def _with_pickup_zone(trips: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    return join_dimension(trips, zones, "PULocationID", "LocationID", "pu_", columns)


def revenue_by_day_and_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per (pickup day, pickup zone name)."""
    joined = _with_pickup_zone(trips.select(PICKUP, "PULocationID", "total_amount"), zones, ["Zone"])
    return joined.groupBy(to_day(F.col(PICKUP)).alias("Day"),
                          F.col("pu_Zone").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_revenue"))


def daily_pickup_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue for every pickup day and pickup zone name."""
    return revenue_by_day_and_zone(green_trips(spark, folder), taxi_zones(spark, folder))


DAILY_PICKUP_ZONE_REVENUE_SQL = """
SELECT CAST(g.lpep_pickup_datetime AS DATE) AS Day, z.Zone AS pickup_zone, COUNT(*) AS trips,
       CAST(SUM(CAST(g.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID GROUP BY 1, 2
"""


def top_zone_on_day(trips: DataFrame, zones: DataFrame, day: str = "2025-11-18") -> DataFrame:
    """The pickup zone name with the largest exact revenue on ``day``."""
    rows = filter_day(trips.select(PICKUP, "PULocationID", "total_amount"), PICKUP, day)
    joined = _with_pickup_zone(rows, zones, ["Zone"])
    per_zone = joined.groupBy(F.col("pu_Zone").alias("pickup_zone")).agg(
        exact_sum(F.col("total_amount")).alias("total_revenue"))
    return top_k(per_zone, "total_revenue", "pickup_zone", 1)


def top_pickup_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The pickup zone with the largest total amount on 2025-11-18."""
    return top_zone_on_day(green_trips(spark, folder), taxi_zones(spark, folder))


TOP_PICKUP_ZONE_REVENUE_SQL = """
SELECT z.Zone AS pickup_zone,
       CAST(SUM(CAST(g.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2025-11-18'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 1
"""


def top_zone_each_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The one-day question answered for every pickup day at once."""
    per_zone = revenue_by_day_and_zone(trips, zones).where(F.col("Day").isNotNull())
    return winner_per_group(per_zone, ["Day"], "total_revenue", "pickup_zone")


def top_pickup_zone_each_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every pickup day, the pickup zone with the largest revenue."""
    return top_zone_each_day(green_trips(spark, folder), taxi_zones(spark, folder))


TOP_PICKUP_ZONE_EACH_DAY_SQL = """
WITH s AS (
  SELECT CAST(g.lpep_pickup_datetime AS DATE) AS Day, z.Zone AS pickup_zone,
         CAST(SUM(CAST(g.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
  FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
  WHERE g.lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Day
        ORDER BY total_revenue DESC NULLS FIRST, pickup_zone ASC NULLS LAST) AS rn FROM s)
SELECT Day, pickup_zone, total_revenue FROM r WHERE rn = 1
"""


def revenue_by_day_and_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    joined = _with_pickup_zone(trips.select(PICKUP, "PULocationID", "total_amount"), zones, ["Borough"])
    return joined.groupBy(to_day(F.col(PICKUP)).alias("Day"), F.col("pu_Borough").alias("Borough")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue"))


def borough_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup day and pickup borough."""
    return revenue_by_day_and_borough(green_trips(spark, folder), taxi_zones(spark, folder))


BOROUGH_DAILY_REVENUE_SQL = """
SELECT CAST(g.lpep_pickup_datetime AS DATE) AS Day, z.Borough AS Borough, COUNT(*) AS trips,
       CAST(SUM(CAST(g.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID GROUP BY 1, 2
"""


# --- tips by dropoff zone ---------------------------------------------------------

def top_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup_zone: str = "East Harlem North",
                    start: str = "2025-11-01 00:00:00", end: str = "2025-12-01 00:00:00") -> DataFrame:
    """For trips from ``pickup_zone`` in ``[start, end)``, the dropoff zone with the largest single tip."""
    rows = filter_timestamp_range(
        trips.select(PICKUP, "PULocationID", "DOLocationID", "tip_amount"), PICKUP, start, end)
    # Restricting the pickup role to the named zone first turns that join into
    # a filter on a handful of ids.
    starts = zones.where(F.col("Zone") == F.lit(pickup_zone)).select("LocationID")
    rows = join_dimension(rows, starts, "PULocationID", "LocationID", "pu_", [])
    rows = join_dimension(rows, zones, "DOLocationID", "LocationID", "do_", ["Zone"])
    per_zone = rows.groupBy(F.col("do_Zone").alias("drop_zone")).agg(
        F.max("tip_amount").alias("total_tip"))
    return top_k(per_zone, "total_tip", "drop_zone", 1)


def top_tip_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff zone with the largest single tip for November 2025 trips from East Harlem North."""
    return top_tip_dropoff(green_trips(spark, folder), taxi_zones(spark, folder))


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT d.Zone AS drop_zone, MAX(g.tip_amount) AS total_tip
FROM green_trips g JOIN taxi_zones p ON g.PULocationID = p.LocationID
                   JOIN taxi_zones d ON g.DOLocationID = d.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND g.lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND p.Zone = 'East Harlem North'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 1
"""


def max_tip_dropoff_by_month_and_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    rows = trips.select(PICKUP, "PULocationID", "DOLocationID", "tip_amount")
    # The zone lookup plays two roles: pickup zone and dropoff zone.
    rows = join_roles(rows, zones, {"pu_": "PULocationID", "do_": "DOLocationID"}, "LocationID", ["Zone"])
    per = rows.groupBy(month_start(F.col(PICKUP)).alias("month"),
                       F.col("pu_Zone").alias("pickup_zone"),
                       F.col("do_Zone").alias("drop_zone")).agg(F.max("tip_amount").alias("total_tip"))
    return winner_per_group(per, ["month", "pickup_zone"], "total_tip", "drop_zone")


def max_tip_dropoff_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For every month and pickup zone, the dropoff zone with the largest single tip."""
    return max_tip_dropoff_by_month_and_zone(green_trips(spark, folder), taxi_zones(spark, folder))


MAX_TIP_DROPOFF_BY_PICKUP_ZONE_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', g.lpep_pickup_datetime) AS DATE) AS month,
         p.Zone AS pickup_zone, d.Zone AS drop_zone, MAX(g.tip_amount) AS total_tip
  FROM green_trips g JOIN taxi_zones p ON g.PULocationID = p.LocationID
                     JOIN taxi_zones d ON g.DOLocationID = d.LocationID
  GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month, pickup_zone
        ORDER BY total_tip DESC NULLS FIRST, drop_zone ASC NULLS LAST) AS rn FROM s)
SELECT month, pickup_zone, drop_zone, total_tip FROM r WHERE rn = 1
"""


# --- durations, airports --------------------------------------------------------------

def wall_seconds(start: F.Column, end: F.Column) -> F.Column:
    """Seconds between two wall-clock timestamps, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def duration_stats_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    rows = _with_pickup_zone(trips.select(PICKUP, DROPOFF, "PULocationID"), zones, ["Zone"])
    minutes = wall_seconds(F.col(PICKUP), F.col(DROPOFF)) / 60.0
    ok = F.col(DROPOFF) >= F.col(PICKUP)
    return rows.groupBy(F.col("pu_Zone").alias("pickup_zone")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col(DROPOFF) < F.col(PICKUP), 1)).alias("negative_durations"),
        F.avg(F.when(ok, minutes)).alias("mean_minutes"),
        F.max(F.when(ok, minutes)).alias("max_minutes"),
    )


def trip_duration_stats_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per pickup zone name, counting trips whose dropoff precedes pickup."""
    return duration_stats_by_zone(green_trips(spark, folder), taxi_zones(spark, folder))


TRIP_DURATION_STATS_BY_ZONE_SQL = """
SELECT z.Zone AS pickup_zone, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE g.lpep_dropoff_datetime < g.lpep_pickup_datetime) AS negative_durations,
       AVG(CASE WHEN g.lpep_dropoff_datetime >= g.lpep_pickup_datetime
           THEN (epoch_us(g.lpep_dropoff_datetime) - epoch_us(g.lpep_pickup_datetime)) / 60e6 END) AS mean_minutes,
       MAX(CASE WHEN g.lpep_dropoff_datetime >= g.lpep_pickup_datetime
           THEN (epoch_us(g.lpep_dropoff_datetime) - epoch_us(g.lpep_pickup_datetime)) / 60e6 END) AS max_minutes
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID GROUP BY 1
"""


def flag_member(df: DataFrame, col: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``col`` is one of ``ids`` (a one-column id set).

    A left join against the distinct, size-checked id set keeps every row.
    """
    keys = broadcast_if_small(ids.select(F.col(ids.columns[0]).alias(f"__{flag}")).distinct())
    joined = df.join(keys, F.col(col) == F.col(f"__{flag}"), "left")
    return joined.withColumn(flag, F.col(f"__{flag}").isNotNull()).drop(f"__{flag}")


def airport_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, trips from and to airport zones, and revenue touching an airport."""
    airports = zones.where(F.col("service_zone") == "Airports").select("LocationID")
    rows = trips.where(F.col(PICKUP).isNotNull()).select(
        PICKUP, "PULocationID", "DOLocationID", "total_amount")
    rows = flag_member(rows, "PULocationID", airports, "from_ap")
    rows = flag_member(rows, "DOLocationID", airports, "to_ap")
    touching = F.col("from_ap") | F.col("to_ap")
    return rows.groupBy(month_start(F.col(PICKUP)).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("from_ap"), 1)).alias("from_airport"),
        F.count(F.when(F.col("to_ap"), 1)).alias("to_airport"),
        exact_sum(F.when(touching, F.col("total_amount"))).alias("airport_revenue"),
    )


def airport_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly green trips starting or ending in airport zones, with their revenue."""
    return airport_summary(green_trips(spark, folder), taxi_zones(spark, folder))


AIRPORT_TRIP_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
t AS (SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month, total_amount,
             PULocationID IN (SELECT LocationID FROM a) AS f,
             DOLocationID IN (SELECT LocationID FROM a) AS d
      FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL)
SELECT month, COUNT(*) AS trips, COUNT(*) FILTER (WHERE f) AS from_airport,
       COUNT(*) FILTER (WHERE d) AS to_airport,
       CAST(SUM(CAST(CASE WHEN f OR d THEN total_amount END AS DECIMAL(18,2))) AS DOUBLE) AS airport_revenue
FROM t GROUP BY 1
"""
