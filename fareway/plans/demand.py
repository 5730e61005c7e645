"""Demand, fare and tip reports over green trips, by zone id, hour and month.

All are single-pass partial aggregations over the trip table. Where a
report ranks inside a group (busiest hour, top zones per month), the window
runs over the already aggregated rows, whose groups are bounded by the
number of hours or zone ids, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions import exact_sum, hour_start, month_start, safe_ratio
from fareway.operators.ranking import winner_per_group
from fareway.sources.tables import green_trips

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def pair_matrix(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean distance per (pickup id, dropoff id); NULL is a value."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"))


def zone_pair_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix of green trips by zone id."""
    return pair_matrix(green_trips(spark, folder))


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       AVG(trip_distance) AS mean_distance
FROM green_trips GROUP BY 1, 2
"""


def hourly_series(trips: DataFrame) -> DataFrame:
    """Pickups per (clock hour, pickup id); hours without pickups have no row."""
    return (trips.where(F.col(PICKUP).isNotNull())
                 .groupBy(hour_start(F.col(PICKUP)).alias("hour_start"), "PULocationID")
                 .agg(F.count(F.lit(1)).alias("trips")))


def hourly_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand series of green pickups per zone id."""
    return hourly_series(green_trips(spark, folder))


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour_start, PULocationID, COUNT(*) AS trips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def busiest_hours(trips: DataFrame) -> DataFrame:
    rows = trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
    per_hour = rows.groupBy("PULocationID", F.hour(PICKUP).alias("busiest_hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    zone_total = per_hour.groupBy("PULocationID").agg(F.sum("trips").alias("zone_trips"))
    best = winner_per_group(per_hour, ["PULocationID"], "trips", "busiest_hour")
    return best.join(zone_total, "PULocationID").select(
        "PULocationID", F.col("busiest_hour").cast("int").alias("busiest_hour"), "trips",
        F.col("zone_trips").cast("bigint").alias("zone_trips"))


def busiest_hour_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For each pickup zone id, the hour of day with most pickups (ties to the earlier hour)."""
    return busiest_hours(green_trips(spark, folder))


BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (SELECT PULocationID, CAST(hour(lpep_pickup_datetime) AS INTEGER) AS busiest_hour,
                  COUNT(*) AS trips
           FROM green_trips WHERE PULocationID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, SUM(trips) OVER (PARTITION BY PULocationID) AS zone_trips,
             ROW_NUMBER() OVER (PARTITION BY PULocationID ORDER BY trips DESC, busiest_hour) AS rn
      FROM h)
SELECT PULocationID, busiest_hour, trips, CAST(zone_trips AS BIGINT) AS zone_trips FROM r WHERE rn = 1
"""


def top_zones_by_month(trips: DataFrame, k: int = 10) -> DataFrame:
    rows = trips.where(F.col("PULocationID").isNotNull() & F.col(PICKUP).isNotNull())
    per = rows.groupBy(month_start(F.col(PICKUP)).alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"))
    # Each month holds at most one aggregated row per zone id.
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= k)
               .select("month", "rank", "PULocationID", "trips"))


def top_pickup_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zone ids of each month by trip count."""
    return top_zones_by_month(green_trips(spark, folder))


TOP_PICKUP_ZONES_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month, PULocationID,
                  COUNT(*) AS trips
           FROM green_trips WHERE PULocationID IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID) AS INTEGER)
             AS rank FROM m)
SELECT month, rank, PULocationID, trips FROM r WHERE rank <= 10
"""


def revenue_change(trips: DataFrame) -> DataFrame:
    monthly = (trips.where(F.col(PICKUP).isNotNull())
                    .groupBy(month_start(F.col(PICKUP)).alias("month"))
                    .agg(exact_sum(F.col("total_amount")).alias("revenue")))
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("previous_revenue"))
    # Both sides hold one row per month.
    out = monthly.join(prev, "month", "left")
    return out.select("month", "revenue", "previous_revenue",
                      safe_ratio(F.col("revenue") - F.col("previous_revenue"),
                                 F.col("previous_revenue")).alias("change"))


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pickup month and its change from the previous calendar month."""
    return revenue_change(green_trips(spark, folder))


MONTHLY_REVENUE_CHANGE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month,
                  CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
           FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS previous_revenue,
       (a.revenue - b.revenue) / NULLIF(b.revenue, 0) AS change
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def fare_per_mile(trips: DataFrame) -> DataFrame:
    rows = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    agg = rows.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("trip_distance")).alias("miles"),
        exact_sum(F.col("fare_amount")).alias("fares"))
    return agg.withColumn("fare_per_mile", safe_ratio(F.col("fares"), F.col("miles")))


def fare_per_mile_by_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare per mile for each rate code over trips with positive distance and fare."""
    return fare_per_mile(green_trips(spark, folder))


FARE_PER_MILE_BY_RATECODE_SQL = """
SELECT RatecodeID, COUNT(*) AS trips,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS miles,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS fares,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS fare_per_mile
FROM green_trips WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY 1
"""


def tip_share(trips: DataFrame) -> DataFrame:
    rows = trips.where(F.col("fare_amount") > 0)
    agg = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("fare_amount")).alias("fare_sum"),
        exact_sum(F.col("tip_amount")).alias("tip_sum"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"))
    return agg.select("payment_type", "trips", "fare_sum", "tip_sum",
                      safe_ratio(F.col("tip_sum"), F.col("fare_sum")).alias("tip_share"),
                      "tipped_trips")


def tip_share_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tips as a share of fares for each payment type."""
    return tip_share(green_trips(spark, folder))


TIP_SHARE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, COUNT(*) AS trips,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS fare_sum,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS tip_sum,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE)
         / CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS tip_share,
       COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips
FROM green_trips WHERE fare_amount > 0 GROUP BY 1
"""


def speed_outliers(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    rows = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & F.col("trip_distance").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF)) / F.lit(1_000_000.0)
    speed = F.col("trip_distance") / (seconds / F.lit(3600.0))
    return (rows.select("source_file", "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID",
                        "trip_distance", speed.alias("speed_mph"))
                .where(F.col("speed_mph") > max_mph))


def speed_outlier_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose implied average speed exceeds 80 mph, for review."""
    return speed_outliers(green_trips(spark, folder))


SPEED_OUTLIER_TRIPS_SQL = """
SELECT source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
       DOLocationID, trip_distance,
       trip_distance / ((epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1e6 / 3600.0)
         AS speed_mph
FROM green_trips
WHERE lpep_dropoff_datetime > lpep_pickup_datetime AND trip_distance IS NOT NULL
  AND trip_distance / ((epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1e6 / 3600.0) > 80
"""


def pair_flow_changes(trips: DataFrame) -> DataFrame:
    """Per pickup month and zone pair: trips, the previous calendar month's trips, the change
    and whether the pair is ``new``, ``continuing`` or ``vanished`` this month.

    Both sides of the comparison are monthly aggregates (bounded by months and
    zone pairs), joined with a full outer join on (month, pair); a vanished pair
    is reported only for months that have trips at all.
    """
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull()
                       & F.col("DOLocationID").isNotNull())
    monthly = rows.groupBy(month_start(F.col(PICKUP)).alias("month"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"))
    previous = monthly.select(F.add_months("month", 1).alias("month"), "PULocationID", "DOLocationID",
                              F.col("trips").alias("previous_trips"))
    months = monthly.select("month").distinct()  # one row per calendar month
    both = (monthly.join(previous, ["month", "PULocationID", "DOLocationID"], "full_outer")
                   .join(months, "month", "left_semi"))
    status = (F.when(F.col("previous_trips").isNull(), F.lit("new"))
               .when(F.col("trips").isNull(), F.lit("vanished"))
               .otherwise(F.lit("continuing")))
    return both.select(
        "month", "PULocationID", "DOLocationID",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce("previous_trips", F.lit(0)).alias("previous_trips"),
        (F.coalesce("trips", F.lit(0)) - F.coalesce("previous_trips", F.lit(0))).alias("change"),
        status.alias("status"))


def zone_pair_flow_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in green trips per pickup and dropoff zone id pair."""
    return pair_flow_changes(green_trips(spark, folder))


ZONE_PAIR_FLOW_CHANGES_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS month, PULocationID,
                  DOLocationID, COUNT(*) AS trips
           FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
             AND DOLocationID IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, PULocationID, DOLocationID,
             trips AS previous_trips FROM m),
j AS (SELECT COALESCE(m.month, p.month) AS month, COALESCE(m.PULocationID, p.PULocationID) AS PULocationID,
             COALESCE(m.DOLocationID, p.DOLocationID) AS DOLocationID, m.trips, p.previous_trips
      FROM m FULL OUTER JOIN p ON m.month = p.month AND m.PULocationID = p.PULocationID
                              AND m.DOLocationID = p.DOLocationID)
SELECT month, PULocationID, DOLocationID, COALESCE(trips, 0) AS trips,
       COALESCE(previous_trips, 0) AS previous_trips,
       COALESCE(trips, 0) - COALESCE(previous_trips, 0) AS change,
       CASE WHEN previous_trips IS NULL THEN 'new' WHEN trips IS NULL THEN 'vanished'
            ELSE 'continuing' END AS status
FROM j WHERE month IN (SELECT month FROM m)
"""
