"""Refresh and incremental loads over small hand-made monthly files (made-up trips)."""

from __future__ import annotations

import os

import pytest
from fareway.schemas import YELLOW
from tests.helpers import  write_csv


def month_file(folder, month, rows, spec=YELLOW, header=None):
    os.makedirs(folder, exist_ok=True)
    name = spec.file_name(*map(int, month.split("-")))
    return write_csv(f"{folder}/{name}.gz", header or spec.names, rows)


def test_sink_merge_insert_only(spark, scratch):
    from pyspark.sql import types as T

    from fareway.sinks.tables import ensure_table, merge_insert_only, read_table

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.LongType())])
    target = f"{scratch}/t"
    assert ensure_table(spark, target, schema)
    assert not ensure_table(spark, target, schema)
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema)
    merge_insert_only(spark, batch, target, "id", schema)
    merge_insert_only(spark, spark.createDataFrame([("a", 9), ("c", 4)], schema), target, "id", schema)
    merge_insert_only(spark, batch, target, "id", schema)
    got = sorted(tuple(r) for r in read_table(spark, target, schema).collect())
    assert got == [("a", 1), ("a", 2), ("b", 3), ("c", 4)]


def test_replacing_a_table_keeps_earlier_versions(spark, scratch):
    from fareway.sinks.tables import committed_children, read_current, replace_table

    target = f"{scratch}/t"
    replace_table(spark.createDataFrame([(1,)], "x int"), target)
    replace_table(spark.createDataFrame([(2,), (3,)], "x int"), target)
    assert sorted(r[0] for r in read_current(spark, target).collect()) == [2, 3]
    assert len(committed_children(spark, target, "v")) == 2


def test_a_table_can_be_replaced_by_an_empty_one(spark, scratch):
    from fareway.sinks.tables import read_current, replace_empty, replace_table

    rows = spark.createDataFrame([(1, "a")], "x int, y string")
    replace_table(rows, f"{scratch}/t")
    replace_empty(rows, f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").schema == rows.schema and read_current(spark, f"{scratch}/t").count() == 0
