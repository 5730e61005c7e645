"""Each job with an equivalent SQL statement returns the same rows as DuckDB.

Run over the smallest tables and over the odd-rows copy (NULLs, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.plans import analytics, combined, demand, manifest, profiling, quality
from tests.conftest import assert_same_rows, duck, rows_of

MODULES = (analytics, combined, demand, manifest, profiling, quality)


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL"):
                job = getattr(mod, name[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _jobs())
def test_job_matches_sql_small(spark, small, job, sql):
    assert_same_rows(job(spark, small), sql, small)


@pytest.mark.parametrize("job,sql", _jobs())
def test_job_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_quarantine_matches_sql(spark, odd, scratch):
    trips = spark.read.parquet(f"{odd}/green_trips.parquet")
    got = quality.split_quarantine(spark, trips, f"{scratch}/checked")
    assert_same_rows(got, quality.QUARANTINE_SQL, odd)
    clean = quality.clean_rows(spark, f"{scratch}/checked")
    assert clean.count() + got.count() == trips.count()
    assert clean.columns == trips.columns


def test_longest_trips_are_ordered(spark, small):
    rows = analytics.longest_trip_days(spark, small).collect()
    distances = [r["trip_distance"] for r in rows]
    assert distances == sorted(distances, reverse=True)
    expected = duck(small).execute(analytics.LONGEST_TRIP_DAYS_SQL).fetchall()
    assert [r[0] for r in expected] == distances


def test_short_trip_laws(spark, medium):
    total = analytics.short_trip_count(spark, medium).first()["trip_count"]
    nov = (analytics.short_trip_share_by_month(spark, medium)
           .where(F.col("month") == F.lit("2025-11-01").cast("date")).first())
    assert nov["short_trips"] == total


def test_top_zone_each_day_agrees_with_one_day(spark, medium):
    one = analytics.top_pickup_zone_revenue(spark, medium).first()
    day = (analytics.top_pickup_zone_each_day(spark, medium)
           .where(F.col("Day") == F.lit("2025-11-18").cast("date")).first())
    assert (one["pickup_zone"], one["total_revenue"]) == (day["pickup_zone"], day["total_revenue"])


def test_max_tip_agrees_with_one_zone(spark, medium):
    one = analytics.top_tip_dropoff_zone(spark, medium).first()
    row = (analytics.max_tip_dropoff_by_pickup_zone(spark, medium)
           .where((F.col("month") == F.lit("2025-11-01").cast("date"))
                  & (F.col("pickup_zone") == "East Harlem North")).first())
    assert (one["drop_zone"], one["total_tip"]) == (row["drop_zone"], row["total_tip"])


def test_daily_revenue_law(spark, small):
    daily = analytics.daily_pickup_zone_revenue(spark, small)
    matched = duck(small).execute(
        "SELECT COUNT(*) FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID").fetchall()[0][0]
    assert daily.agg(F.sum("trips")).first()[0] == matched


def test_null_counts_brute_force(spark, odd):
    got = rows_of(quality.null_counts_by_file(spark, odd).collect())
    con = duck(odd)
    expected = []
    for table in ("yellow_trips", "green_trips"):
        cols = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall() if r[0] != "source_file"]
        for f, n, *nulls in con.execute(
                f"SELECT source_file, COUNT(*), {', '.join(f'COUNT(*) - COUNT({c})' for c in cols)} "
                f"FROM {table} GROUP BY 1").fetchall():
            expected += [(table, f, c, n, k) for c, k in zip(cols, nulls)]
    assert got == rows_of(expected)


def test_token_counts_brute_force(spark, odd):
    got = {r["column_name"]: tuple(r)[1:] for r in quality.na_token_counts(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/yellow_trips.parquet").toPandas()
    from fareway.functions.typing import NULL_TOKENS
    tokens = set(NULL_TOKENS) - {""}
    for col in pdf.columns:
        if col == "source_file":
            continue
        values = pdf[col].tolist()
        expected = (sum(v is None for v in values), sum(v == "" for v in values),
                    sum(v in tokens for v in values if v is not None),
                    sum(bool(v) and (v[0] in " \t" or v[-1] in " \t") for v in values if v is not None))
        assert got[col] == expected, col


def test_profile_columns(spark, odd):
    for table in ("yellow_trips", "green_trips", "taxi_zones", "landed_files"):
        prof = profiling.profile_table_columns(spark, odd, table).orderBy("position").collect()
        df = spark.read.parquet(f"{odd}/{table}.parquet")
        assert [r["column_name"] for r in prof] == df.columns
        n = df.count()
        for r in prof:
            assert r["non_null_count"] == df.where(F.col(f"`{r['column_name']}`").isNotNull()).count()
            assert r["null_count"] == n - r["non_null_count"]
        shape = profiling.profile_table_shape(spark, odd, table).first()
        assert (shape["row_count"], shape["column_count"], shape["cell_count"]) == (n, len(df.columns), n * len(df.columns))


def test_typing_disagreements_on_made_up_rows(spark):
    from fareway.schemas import YELLOW
    from tests.helpers import yellow_row

    rows = [yellow_row(), yellow_row(passengers="1.0", pu="01"), yellow_row(vendor="N/A", flag="NA"),
            yellow_row(fare="", distance="abc")]
    df = spark.createDataFrame([["yellow_tripdata_2021-01.csv", *r] for r in rows],
                               ["source_file", *YELLOW.names])
    got = {r["column_name"]: (r["rows"], r["refresh_nulls"], r["strict_rejects"], r["both_differ"])
           for r in quality.typing_disagreements(df).collect()}
    assert got["passenger_count"] == (4, 0, 1, 0)
    assert got["PULocationID"] == (4, 0, 0, 1)
    assert got["VendorID"] == (4, 1, 0, 0)
    assert got["store_and_fwd_flag"] == (4, 1, 0, 0)
    assert got["fare_amount"] == (4, 1, 1, 0)
    assert got["trip_distance"] == (4, 1, 1, 0)
    assert got["tip_amount"] == (4, 0, 0, 0)
