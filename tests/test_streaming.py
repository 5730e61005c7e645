"""Streaming jobs over a landing folder: restart equivalence and batch equality (made-up trips)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from fareway.schemas import GREEN, YELLOW
from tests.helpers import GREEN_HEADER, YELLOW_HEADER, green_row, write_csv, yellow_row


def land(folder, name, header, rows, stamp):
    os.makedirs(folder, exist_ok=True)
    path = write_csv(f"{folder}/{name}.gz", header, rows)
    os.utime(path, (stamp, stamp))
    return path


def arrivals(folder):
    """Four files arriving in this order: 2021-01, then a late 2020-12, a bad file, a header-only file."""
    day = 86400
    jan = [yellow_row(pickup="2021-01-05 10:00:00"), yellow_row(pickup="2021-01-06 10:00:00")]
    dec = [yellow_row(pickup="2021-01-05 10:00:00", tip="5.0"), yellow_row(pickup="2020-12-30 10:00:00")]
    return [
        ("yellow_tripdata_2021-01.csv", YELLOW_HEADER, jan, 1_600_000_000),
        ("yellow_tripdata_2020-12.csv", YELLOW_HEADER, dec, 1_600_000_000 + 10 * day),
        ("yellow_tripdata_2021-02.csv", YELLOW_HEADER, [yellow_row(pickup="2021-02-01 10:00:00", passengers="1.0")],
         1_600_000_000 + 20 * day),
        ("green_tripdata_2025-11.csv", GREEN_HEADER, [green_row(), green_row(pickup="2025-10-31 23:00:00")],
         1_600_000_000 + 30 * day),
        ("yellow_tripdata_2021-10.csv", YELLOW_HEADER, [], 1_600_000_000 + 40 * day),
    ]


def test_arrival_outcomes_predict_the_stream(spark, scratch):
    from pyspark.sql import types as T

    from fareway.plans.quality import arrival_outcomes

    files = arrivals(f"{scratch}/src")
    yellow = [[name, *row] for name, header, rows, _ in files if name.startswith("yellow") for row in rows]
    yellow_raw = spark.createDataFrame(
        yellow, T.StructType([T.StructField("source_file", T.StringType()), *YELLOW.raw_schema().fields]))
    green_text = [[name, *row] for name, header, rows, _ in files if name.startswith("green") for row in rows]
    green_raw = spark.createDataFrame(
        green_text, T.StructType([T.StructField("source_file", T.StringType()), *GREEN.raw_schema().fields]))
    green = green_raw.select("source_file", *[F.col(c.name).try_cast(c.refresh).alias(c.name) for c in GREEN.columns])
    import datetime as dt
    landed = spark.createDataFrame(
        [(name, name.split("_")[0], dt.datetime.fromtimestamp(stamp, dt.timezone.utc).replace(tzinfo=None))
         for name, _, _, stamp in files] + [(files[0][0], "yellow", dt.datetime(2030, 1, 1))],
        "file_name string, dataset string, arrived_at timestamp_ntz")
    got = {r["file_name"]: (r["rows_added"], r["status"], r["arrivals"])
           for r in arrival_outcomes(yellow_raw, green, landed).collect()}
    assert got == {
        "yellow_tripdata_2021-01.csv": (2, "loaded", 2),
        "yellow_tripdata_2020-12.csv": (1, "loaded", 1),
        "yellow_tripdata_2021-02.csv": (0, "rejected", 1),
        "green_tripdata_2025-11.csv": (2, "loaded", 1),
        "yellow_tripdata_2021-10.csv": (0, "loaded", 1),
    }
