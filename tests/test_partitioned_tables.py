"""Tables that change partition by partition: the trip lake and the histories that take loads back (made-up trips)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.plans.combined import UNIFIED_COLUMNS, unify
from fareway.plans.histories import CorrectedHistory, RevocableHistory, withdrawal_report
from fareway.plans.lake import add_trip_file, grow_trip_lake, publish_trips
from fareway.plans.quality import merge_outcome_by_file
from fareway.sources.tables import green_trips, yellow_trips

JAN, FEB, MAR = (f"green_tripdata_2025-0{m}.csv" for m in (1, 2, 3))


def as_counter(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def trip(spark, small):
    """Makes green trips from a file name, a pickup time and a tip."""
    schema = green_trips(spark, small).schema

    def make(*rows):
        full = [{"source_file": f, "VendorID": 2, "lpep_pickup_datetime": dt.datetime.fromisoformat(t), "lpep_dropoff_datetime": dt.datetime(2025, 1, 9),
                 "tip_amount": tip} for f, t, tip in rows]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema)
    return make


def tips(df) -> list[tuple]:
    return sorted((r["source_file"], r["lpep_pickup_datetime"].day, r["tip_amount"]) for r in df.collect())


def test_the_newest_version_of_a_trip_counts(spark, trip, scratch):
    january = trip((JAN, "2025-01-01", 1.0), (JAN, "2025-01-01", 1.5), (JAN, "2025-01-02", 2.0))
    march = trip((MAR, "2025-01-01", 9.0), (MAR, "2025-01-01", 9.0), (MAR, "2025-03-03", 3.0))
    february = trip((FEB, "2025-01-01", 5.0), (FEB, "2025-01-02", 6.0), (FEB, "2024-12-31", 7.0))
    expected = [(FEB, 2, 6.0), (FEB, 31, 7.0), (MAR, 1, 9.0), (MAR, 1, 9.0), (MAR, 3, 3.0)]
    for n, order in enumerate(([january, february, march], [march, january, february, january], [january.union(march), february])):
        history = CorrectedHistory(january.schema, f"{scratch}/{n}")
        for files in order:
            history.load(files)
        assert tips(history.read(spark)) == expected


def test_corrected_history_of_the_green_trips(spark, small, scratch):
    trips = green_trips(spark, small)
    history = CorrectedHistory(trips.schema, f"{scratch}/h")
    months = F.substring("source_file", 21, 2).cast("int")
    history.load(trips.where(months % 2 == 0))
    history.load(trips.where(months % 2 == 1))
    from fareway.plans.quality import with_fingerprint
    ids = with_fingerprint(trips)
    last = {r[0]: r[1] for r in ids.groupBy("unique_row_id").agg(F.max("source_file")).collect()}
    expected = Counter(tuple(r) for r in ids.select("unique_row_id", "source_file", "tip_amount").collect() if last[r[0]] == r[1])
    assert as_counter(history.read(spark).select("unique_row_id", "source_file", "tip_amount")) == expected


def test_a_withdrawn_file_gives_back_what_it_kept_out(spark, trip, scratch):
    trips = trip((JAN, "2025-01-01", 1.0), (FEB, "2025-01-01", 2.0), (FEB, "2025-01-02", 3.0), (FEB, "2025-01-03", 3.5),
                 (MAR, "2025-01-01", 4.0), (MAR, "2025-01-02", 5.0), (MAR, "2025-01-02", 5.0), (MAR, "2025-01-04", 6.0))
    history = RevocableHistory(trips.schema, f"{scratch}/h")
    history.load(trips)
    history.load(trips)
    assert tips(history.read(spark)) == [(JAN, 1, 1.0), (FEB, 2, 3.0), (FEB, 3, 3.5), (MAR, 4, 6.0)]
    for name in (FEB, FEB, "unknown.csv"):
        history.withdraw(spark, name)
        assert tips(history.read(spark)) == [(JAN, 1, 1.0), (MAR, 2, 5.0), (MAR, 2, 5.0), (MAR, 4, 6.0)]
    history.withdraw(spark, JAN)
    assert tips(history.read(spark)) == [(MAR, 1, 4.0), (MAR, 2, 5.0), (MAR, 2, 5.0), (MAR, 4, 6.0)]


def test_withdrawal_equals_a_load_without_the_file(spark, small, scratch):
    trips, name = green_trips(spark, small), "green_tripdata_2025-06.csv"
    report = {r["filename"]: (r["rows_before"], r["rows_after"]) for r in withdrawal_report(spark, trips, name, f"{scratch}/one").collect()}
    fresh = RevocableHistory(trips.schema, f"{scratch}/two")
    fresh.load(trips.where(F.col("source_file") != name))
    assert {k: v[1] for k, v in report.items()} == {name: 0, **fresh.counts(spark)}
    assert as_counter(RevocableHistory(trips.schema, f"{scratch}/one").read(spark)) == as_counter(fresh.read(spark))
    assert {k: v[0] for k, v in report.items()} == {r["source_file"]: r["kept_rows"] for r in merge_outcome_by_file(spark, small).collect()}


def test_lake_writes_only_touched_months(spark, small, scratch):
    trips = unify(yellow_trips(spark, small), green_trips(spark, small))
    name = "green_tripdata_2025-12.csv"
    report = grow_trip_lake(spark, trips, name, f"{scratch}/lake").collect()
    new = {(r[0], r[1]) for r in trips.where(F.col("source_file") == name).select("dataset", F.trunc("pickup_datetime", "month")).distinct().collect()}
    assert {(r["dataset"], r["month"]) for r in report if r["written"]} == new and 0 < len(new) < len(report)
    assert all((r["rows_after"] > r["rows_before"]) == r["written"] for r in report)
    assert sum(r["rows_after"] for r in report) == trips.count()


def test_adding_a_file_again_changes_nothing(spark, small, scratch):
    trips = unify(yellow_trips(spark, small).limit(0), green_trips(spark, small))
    lake = publish_trips(trips, f"{scratch}/lake")
    add_trip_file(trips, "green_tripdata_2025-03.csv", lake)
    assert as_counter(lake.read(spark).select(*UNIFIED_COLUMNS)) == as_counter(trips)
