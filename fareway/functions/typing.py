"""Turning CSV field text into typed columns.

Two readers of the same monthly file disagree on what a field means, and the
library keeps both behaviours:

* The *name-bound* reader (refresh loads) treats a list of missing-value
  tokens as NULL, accepts ``1.0`` in an integer column and binds columns by
  header name.
* The *strict positional* reader (incremental loads) keeps every text as it
  is; only an unquoted empty field is NULL, and any field that does not fit
  its column type makes the whole file invalid.

All expressions are built-in Spark SQL functions and run inside whole-stage
code generation; none fails under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schemas import DatasetSpec

# Field texts the name-bound reader treats as missing (the pandas default
# NA tokens), the empty text included.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_INT_TEXT = r"^[+-]?[0-9]+$"
_ZERO_FRACTION_INT = r"^([+-]?[0-9]+)\.0*$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def null_if_token(col: Column) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_null_token(col: Column, include_empty: bool = True) -> Column:
    tokens = NULL_TOKENS if include_empty else tuple(t for t in NULL_TOKENS if t)
    return F.coalesce(col.isin(*tokens), F.lit(False))


def parse_timestamp(col: Column) -> Column:
    """Text to a zone-less (wall-clock) timestamp; unparseable text gives NULL."""
    return col.try_cast(T.TimestampNTZType())


def name_bound_value(col: Column, dtype: T.DataType) -> Column:
    """Type one field the way the name-bound reader does.

    Tokens become NULL; integer columns accept a zero fraction (``1.0`` is 1);
    text that still does not parse becomes NULL.
    """
    text = null_if_token(col)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        whole = F.regexp_replace(text, _ZERO_FRACTION_INT, "$1")
        return whole.try_cast(dtype)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(dtype)


def name_bound_or_fail(col: Column, dtype: T.DataType, name: str) -> Column:
    """Like :func:`name_bound_value`, but text that does not parse fails the job."""
    value = name_bound_value(col, dtype)
    bad = F.raise_error(F.concat(F.lit(f"{name} can't hold the text: "), col)).cast(dtype)
    return F.when(value.isNull() & null_if_token(col).isNotNull(), bad).otherwise(value)


def name_bound_valid(col: Column, dtype: T.DataType) -> Column:
    """True when a field is missing or fits its column under the name-bound reader.

    Whole numbers may have a zero fraction; numbers are decimal, times are
    calendar times ``YYYY-MM-DD HH:MM:SS``, and text may be anything.
    """
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    text = null_if_token(col)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        text = F.regexp_replace(text, _ZERO_FRACTION_INT, "$1")
    return strict_valid(text, dtype)


def type_by_name(df: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = (),
                 must_parse: bool = False) -> DataFrame:
    """Type a text frame of one dataset by column name (refresh typing).

    Columns are looked up by name, so a file whose header lists them in another
    order types the same. ``keep`` names extra columns carried through first.
    Text that is neither missing nor of the column's type becomes NULL or, with
    ``must_parse``, fails the job.
    """
    typed = [(name_bound_or_fail(F.col(c.name), c.refresh, c.name) if must_parse
              else name_bound_value(F.col(c.name), c.refresh)).alias(c.name) for c in spec.columns]
    return df.select(*[F.col(k) for k in keep], *typed)


def strict_valid(col: Column, dtype: T.DataType) -> Column:
    """True when a field fits its column type under the strict positional reader.

    NULL is always valid. Integers are an optional sign and digits within
    32-bit range (64-bit for bigint), doubles a decimal number, timestamps a
    real calendar time ``YYYY-MM-DD HH:MM:SS``; text accepts anything. The
    empty text is invalid in every non-text column.
    """
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = col.rlike(_INT_TEXT) & col.try_cast(dtype).isNotNull()
    elif isinstance(dtype, T.DoubleType):
        ok = col.rlike(_DECIMAL_TEXT) & col.try_cast(dtype).isNotNull()
    elif isinstance(dtype, T.TimestampNTZType):
        ok = col.rlike(_TIMESTAMP_TEXT) & col.try_cast(dtype).isNotNull()
    else:
        ok = col.try_cast(dtype).isNotNull()
    return col.isNull() | F.coalesce(ok, F.lit(False))


def strict_value(col: Column, dtype: T.DataType) -> Column:
    """The typed value of a field the strict reader accepted."""
    if isinstance(dtype, T.StringType):
        return col
    return col.try_cast(dtype)


def invalid_columns(spec: DatasetSpec) -> Column:
    """Array of the column names whose field is invalid in this row, ascending."""
    checks = [
        F.when(~strict_valid(F.col(c.name), c.incremental), F.lit(c.name))
        for c in spec.columns
        if not isinstance(c.incremental, T.StringType)
    ]
    names = F.array(*checks) if checks else F.array().cast("array<string>")
    # Removing NULLs with array_except keeps the expression in generated code.
    return F.array_sort(F.array_except(names, F.array(F.lit(None).cast("string"))))


def all_valid(spec: DatasetSpec) -> Column:
    """True when every field of the row is valid for the strict reader."""
    checks = [strict_valid(F.col(c.name), c.incremental) for c in spec.columns
              if not isinstance(c.incremental, T.StringType)]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def type_strict(spec: DatasetSpec) -> list[Column]:
    """Typed columns of a validated text row, in file order."""
    return [strict_value(F.col(c.name), c.incremental).alias(c.name) for c in spec.columns]
