"""Exact money arithmetic and display formats.

Sums of doubles depend on the order rows are added in, which varies with
partitioning. Money is in whole cents, so sums are computed as
``DECIMAL(18,2)`` and returned as doubles: the same answer on any cluster
layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def exact_sum(col: Column) -> Column:
    """Sum in exact hundredths, NULLs skipped, NULL if every value is NULL."""
    return F.sum(col.cast(CENTS)).cast("double")


def exact_value(col: Column) -> Column:
    return col.cast(CENTS)


def format_mib(size_bytes: Column) -> Column:
    """Bytes as mebibytes with exactly two decimals, half-even, no separators."""
    mib = size_bytes.cast("decimal(38,10)") / F.lit(1048576)
    return F.call_function("format_number", F.bround(mib, 2), F.lit("0.00"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or zero."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
