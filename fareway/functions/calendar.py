"""Calendar expressions on zone-less (wall-clock) timestamps.

Everything here works on ``TIMESTAMP_NTZ`` and returns dates or NTZ
timestamps, so results never depend on the session time zone and
daylight-saving gaps cannot shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILE_MONTH = r"_(\d{4}-\d{2})\.[A-Za-z.]+$"


def to_day(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp (``CAST(ts AS DATE)``)."""
    return ts.cast("date")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(ts.cast("date"), "MM")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its clock hour, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def file_month(file_name: Column) -> Column:
    """First day of the ``YYYY-MM`` month named in a monthly file name."""
    return F.to_date(F.concat(F.regexp_extract(file_name, _FILE_MONTH, 1), F.lit("-01")))


def outside_file_month(ts: Column, file_name: Column) -> Column:
    """'late' before the file's month, 'early' on or after the next month, else NULL."""
    start = file_month(file_name)
    day = ts.cast("date")
    return (F.when(day < start, F.lit("late"))
             .when(day >= F.add_months(start, 1), F.lit("early")))


def month_file_name(dataset: Column, period: Column) -> Column:
    """``{dataset}_tripdata_YYYY-MM.csv`` for a month given by any date in it."""
    return F.format_string("%s_tripdata_%s.csv", dataset, F.date_format(period, "yyyy-MM"))
