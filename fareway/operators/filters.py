"""Row filters written so that Catalyst pushes them into the Parquet scan.

Calendar-date conditions on a wall-clock timestamp are rewritten as
half-open timestamp ranges (``date(ts) >= d`` is ``ts >= d 00:00:00``), which
reach the scan as ``PushedFilters`` and skip row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _midnight(day: str | dt.date) -> Column:
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def filter_date_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose calendar date of ``col`` is in ``[start, end)``; NULL drops out."""
    return df.where((F.col(col) >= _midnight(start)) & (F.col(col) < _midnight(end)))


def filter_day(df: DataFrame, col: str, day: str) -> DataFrame:
    """Rows whose calendar date of ``col`` is ``day``."""
    next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    return filter_date_range(df, col, day, next_day)


def filter_timestamp_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Half-open ``start <= col < end`` against wall-clock timestamp literals."""
    return df.where((F.col(col) >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col(col) < F.lit(end).cast("timestamp_ntz")))


def filter_threshold(df: DataFrame, col: str, bound: float, inclusive: bool) -> DataFrame:
    """``col <= bound`` or ``col < bound``; no lower bound, NULL drops out."""
    c = F.col(col)
    return df.where(c <= bound if inclusive else c < bound)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive equality."""
    return df.where(F.col(col) == F.lit(value))
