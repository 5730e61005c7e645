"""Jobs without a SQL twin, checked by brute force, round trips or held-out accuracy."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fareway.plans import combined, models, quality
from fareway.schemas import YELLOW
from fareway.sinks.tables import read_current

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _valid(value, kind) -> bool:
    if value is None or kind == "string":
        return True
    if kind == "int":
        return bool(INT.match(value)) and -2**31 <= int(value) < 2**31
    if kind == "double":
        return bool(DEC.match(value))
    if not TS.match(value):
        return False
    import datetime as dt
    try:
        dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def test_strict_validation_brute_force(spark, odd):
    kinds = {c.name: c.incremental.simpleString().replace("timestamp_ntz", "ts") for c in YELLOW.columns}
    pdf = spark.read.parquet(f"{odd}/yellow_trips.parquet").toPandas()
    expected = {}
    for file, part in pdf.groupby("source_file"):
        bad_rows, bad_cols = 0, set()
        for _, row in part.iterrows():
            bad = {c for c, k in kinds.items() if not _valid(row[c], k)}
            bad_rows += bool(bad)
            bad_cols |= bad
        expected[file] = (bad_rows == 0, bad_rows, sorted(bad_cols))
    got = {r["source_file"]: (r["valid"], r["bad_rows"], list(r["bad_columns"]))
           for r in quality.strict_file_validation(spark, odd).collect()}
    assert got == expected


def test_unified_history_keeps_every_row(spark, odd, scratch):
    out = combined.write_unified(spark, odd, f"{scratch}/unified")
    counts = {r["dataset"]: r["count"] for r in out.groupBy("dataset").count().collect()}
    assert counts["yellow"] == spark.read.parquet(f"{odd}/yellow_trips.parquet").count()
    assert counts["green"] == spark.read.parquet(f"{odd}/green_trips.parquet").count()
    assert out.where((F.col("dataset") == "yellow") & F.col("trip_type").isNotNull()).count() == 0
    assert read_current(spark, f"{scratch}/unified").count() == sum(counts.values())


@pytest.mark.parametrize("model,bound", [(models.tip_model, 0.9), (models.duration_model, 0.7)])
def test_models_beat_the_median_on_later_months(spark, small, scratch, model, bound):
    trips = spark.read.parquet(f"{small}/green_trips.parquet")
    report = model(trips, f"{scratch}/model").first()
    assert report["train_rows"] > 0 and report["test_rows"] > 0
    assert report["mae_model"] <= bound * report["mae_baseline"]
    import os
    assert os.listdir(f"{scratch}/model")


def test_forecast_clusters_and_anomalies(spark, small):
    trips = spark.read.parquet(f"{small}/green_trips.parquet")
    forecast = models.demand_forecast(trips)
    per_zone = forecast.groupBy("PULocationID").count().collect()
    assert per_zone and all(r["count"] == 24 for r in per_zone)
    assert forecast.where(F.col("forecast_trips") < 0).count() == 0
    clusters = models.profile_clusters(trips)
    zones_with_trips = trips.where(F.col("PULocationID").isNotNull() & F.col("lpep_pickup_datetime").isNotNull()) \
        .select("PULocationID").distinct().count()
    assert clusters.count() == zones_with_trips
    # A made-up trip with an absurd fare for its distance and duration is flagged.
    odd_trip = trips.limit(1).withColumn("fare_amount", F.lit(5000.0)).withColumn("trip_distance", F.lit(1.0))
    scored = models.fare_anomalies(trips.unionByName(odd_trip))
    assert scored.count() == trips.count() + 1
    assert scored.where(F.col("fare_amount") == 5000.0).first()["flagged"] is True
