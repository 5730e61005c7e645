"""Questions answered in SQL on loaded tables.

:func:`fareway.plans.loads.refresh_star` loads the trips of a month and the zone
lookup and gives both a name in the catalog. These statements read nothing but
those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS, ZONES = "green_taxi_data", "taxi_zone_lookup"

# NULL ranks above every number, and ties go to the smaller name, as in the same questions on landed tables.
STAR_QUESTIONS_SQL = """
WITH short_trips AS (
  SELECT 'short_trips' AS question, CAST(NULL AS STRING) AS answer_name, CAST(COUNT(*) AS DOUBLE) AS answer_value
  FROM {trips}
  WHERE lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime < '2025-12-01' AND trip_distance <= 1
), longest_trip AS (
  SELECT 'longest_trip' AS question, date_format(lpep_pickup_datetime, 'yyyy-MM-dd') AS answer_name, trip_distance AS answer_value
  FROM {trips}
  WHERE trip_distance < 100
  ORDER BY trip_distance DESC, lpep_pickup_datetime ASC NULLS LAST LIMIT 1
), top_pickup_zone AS (
  SELECT 'top_pickup_zone' AS question, z.Zone AS answer_name, CAST(SUM(CAST(t.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS answer_value
  FROM {trips} t JOIN {zones} z ON t.PULocationID = z.LocationID
  WHERE t.lpep_pickup_datetime >= '2025-11-18' AND t.lpep_pickup_datetime < '2025-11-19'
  GROUP BY z.Zone
  ORDER BY answer_value DESC NULLS FIRST, answer_name ASC NULLS LAST LIMIT 1
), top_tip_zone AS (
  SELECT 'top_tip_zone' AS question, d.Zone AS answer_name, MAX(t.tip_amount) AS answer_value
  FROM {trips} t JOIN {zones} p ON t.PULocationID = p.LocationID JOIN {zones} d ON t.DOLocationID = d.LocationID
  WHERE p.Zone = 'East Harlem North' AND t.lpep_pickup_datetime >= '2025-11-01' AND t.lpep_pickup_datetime < '2025-12-01'
  GROUP BY d.Zone
  ORDER BY answer_value DESC NULLS FIRST, answer_name ASC NULLS LAST LIMIT 1
), answers AS (
  SELECT * FROM short_trips UNION ALL SELECT * FROM longest_trip UNION ALL SELECT * FROM top_pickup_zone UNION ALL SELECT * FROM top_tip_zone
)
SELECT q.question, a.answer_name, a.answer_value
FROM VALUES ('short_trips'), ('longest_trip'), ('top_pickup_zone'), ('top_tip_zone') AS q(question)
LEFT JOIN answers a ON q.question = a.question
"""


def answer_star_questions(spark: SparkSession, trips: str = TRIPS, zones: str = ZONES) -> DataFrame:
    """Short trips, the longest trip, and the zones with the largest revenue and tip, from two named tables.

    One row per question; one that finds nothing has NULLs.
    """
    return spark.sql(STAR_QUESTIONS_SQL.format(trips=trips, zones=zones))
