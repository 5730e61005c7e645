"""The expected monthly files of a dataset and whether and when each landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import month_file_name
from fareway.schemas import dataset as dataset_spec
from fareway.sources.tables import landed_files


def expected_files(spark: SparkSession, landed: DataFrame, dataset: str, first: str, last: str) -> DataFrame:
    """One row per month from ``first`` to ``last`` (``YYYY-MM``, inclusive) with its landing record.

    The month list is generated with ``sequence`` (one row per month, no
    driver loop); arrivals are aggregated per name and joined on.
    """
    dataset_spec(dataset)
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(f"{first}-01").cast("date"), F.lit(f"{last}-01").cast("date"),
        F.expr("INTERVAL 1 MONTH"))).alias("period"))
    expected = months.select("period", month_file_name(F.lit(dataset), F.col("period")).alias("file_name"))
    arrivals = landed.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("arrivals"))
    out = expected.join(arrivals, "file_name", "left")
    return out.select("period", "file_name", F.col("arrivals").isNotNull().alias("landed"),
                      "first_arrived_at", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"))


def month_file_manifest(spark: SparkSession, folder: str, dataset: str = "yellow",
                        first: str = "2020-10", last: str = "2021-09") -> DataFrame:
    """Expected yellow files for 2020-10 to 2021-09 and their landing records."""
    return expected_files(spark, landed_files(spark, folder), dataset, first, last)


MONTH_FILE_MANIFEST_SQL = """
WITH m AS (SELECT CAST(p AS DATE) AS period FROM range(DATE '2020-10-01', DATE '2021-10-01', INTERVAL 1 MONTH) t(p)),
a AS (SELECT file_name, MIN(arrived_at) AS first_arrived_at, COUNT(*) AS arrivals FROM landed_files GROUP BY 1)
SELECT m.period, 'yellow_tripdata_' || strftime(m.period, '%Y-%m') || '.csv' AS file_name,
       a.file_name IS NOT NULL AS landed, a.first_arrived_at, COALESCE(a.arrivals, 0) AS arrivals
FROM m LEFT JOIN a ON a.file_name = 'yellow_tripdata_' || strftime(m.period, '%Y-%m') || '.csv'
"""
