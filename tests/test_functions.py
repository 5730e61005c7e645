"""Column expressions: fingerprints, text forms, typing, calendar and money formats."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions import (
    file_month,
    format_mib,
    hour_start,
    invalid_columns,
    name_bound_value,
    strict_valid,
)
from fareway.plans.quality import green_fingerprint
from fareway.schemas import YELLOW


def one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


def test_fingerprint_of_whole_number_fare(spark):
    row = spark.createDataFrame(
        [(1, "2021-01-01 00:30:10", "2021-01-01 00:36:12", 142, 43, 8.0, 2.1)],
        "VendorID bigint, p string, d string, PULocationID bigint, DOLocationID bigint, "
        "fare_amount double, trip_distance double")
    row = row.select("VendorID", F.col("p").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
                     F.col("d").cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
                     "PULocationID", "DOLocationID", "fare_amount", "trip_distance")
    got = row.select(green_fingerprint().alias("id")).first()["id"]
    text = "12021-01-01 00:30:102021-01-01 00:36:121424382.1"
    assert got == hashlib.md5(text.encode()).hexdigest()


def test_fingerprint_all_null_and_no_separator(spark):
    schema = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
              "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double")
    rows = spark.createDataFrame([(None,) * 7, (1, None, None, 1, 23, 5.0, 1.0),
                                  (1, None, None, 12, 3, 5.0, 1.0)], schema)
    ids = [r["id"] for r in rows.select(green_fingerprint().alias("id")).collect()]
    assert ids[0] == "d41d8cd98f00b204e9800998ecf8427e"
    assert ids[1] == ids[2]


@pytest.mark.parametrize("text,dtype,expected", [
    ("1.0", T.LongType(), 1), ("2", T.LongType(), 2), ("N/A", T.LongType(), None),
    ("NA", T.StringType(), None), ("", T.StringType(), None), ("N ", T.StringType(), "N "),
    ("nan", T.DoubleType(), None), ("12.35", T.DoubleType(), 12.35), ("-0.5", T.DoubleType(), -0.5),
])
def test_name_bound_typing(spark, text, dtype, expected):
    assert one(spark, lambda c: name_bound_value(c, dtype), text, T.StringType()) == expected


@pytest.mark.parametrize("text,dtype,ok", [
    (None, T.IntegerType(), True), ("12", T.IntegerType(), True), ("-3", T.IntegerType(), True),
    ("1.0", T.IntegerType(), False), ("", T.IntegerType(), False), (" 1", T.IntegerType(), False),
    ("99999999999", T.IntegerType(), False), ("2.5", T.DoubleType(), True), ("1e3", T.DoubleType(), True),
    ("abc", T.DoubleType(), False), ("", T.DoubleType(), False),
    ("2021-02-28 10:00:00", T.TimestampNTZType(), True), ("2021-02-30 10:00:00", T.TimestampNTZType(), False),
    ("2021-02-28T10:00:00", T.TimestampNTZType(), False), ("anything, \"quoted\"", T.StringType(), True),
])
def test_strict_validity(spark, text, dtype, ok):
    assert one(spark, lambda c: strict_valid(c, dtype), text, T.StringType()) is ok


def test_invalid_columns_are_sorted_names(spark):
    row = {c.name: None for c in YELLOW.columns}
    row.update(passenger_count="1.0", payment_type="2.0", trip_distance="x", VendorID="N/A")
    df = spark.createDataFrame([tuple(row[c] for c in YELLOW.names)], YELLOW.raw_schema())
    assert df.select(invalid_columns(YELLOW)).first()[0] == ["passenger_count", "payment_type", "trip_distance"]


@pytest.mark.parametrize("size,text", [(0, "0.00"), (91550000, "87.31"), (5242880, "5.00"),
                                        (1048576 * 1234, "1234.00"), (5767168, "5.50")])
def test_mib_text(spark, size, text):
    assert one(spark, format_mib, size, T.LongType()) == text


def test_file_month_and_hour(spark):
    df = spark.createDataFrame([("yellow_tripdata_2021-03.csv", "2021-03-14 02:30:00")], "f string, t string")
    out = df.select(file_month(F.col("f")).alias("m"),
                    hour_start(F.col("t").cast("timestamp_ntz")).alias("h")).first()
    assert str(out["m"]) == "2021-03-01"
    assert str(out["h"]) == "2021-03-14 02:00:00"
