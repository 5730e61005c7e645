"""CSV readers for monthly trip files and the zone lookup.

Two dialects read the same files:

* ``read_name_bound`` -- header names bind columns; fields arrive as text and
  are typed later by :func:`fareway.functions.typing.type_by_name`.
* ``read_positional`` -- the header is skipped and fields bind by position to
  a dataset's file order, every field kept as text. An unquoted empty field is
  NULL and a quoted empty field ``""`` stays the empty string. Rows with the
  wrong number of fields carry their raw line in ``_corrupt_record``.

A quoted field may hold line breaks, so each file is read by one task. The
monthly files are gzip files, which Spark can't split in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.rowindex import with_file_position
from fareway.schemas import DatasetSpec
from fareway.session import file_exists

# A null marker no field can hold, so quoted empty fields stay empty strings.
NO_NULL_TEXT = "\u0001"
CORRUPT = "_corrupt_record"
EXTRA = "_extra_field"


def _common(reader):
    return (reader.option("header", True)
                  .option("escape", '"')
                  .option("multiLine", True)
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))


def source_name() -> F.Column:
    """Name of the file a row came from, without a ``.gz`` suffix."""
    return F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", "")


def require_files(spark: SparkSession, paths: list[str]) -> None:
    """Fail before any work when one of the files is missing."""
    missing = [p for p in paths if not file_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input file(s): {', '.join(missing)}")


def read_name_bound(spark: SparkSession, paths: list[str] | str,
                    with_position: bool = False) -> DataFrame:
    """All fields as text, columns named by the header, plus ``source_file``.

    Missing fields at the end of a row are NULL; a row with more fields than the
    header fails the job that reads it. With ``with_position`` a leading
    ``index`` column holds each row's 0-based position among its file's data rows.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    require_files(spark, paths)
    names = _common(spark.read).option("inferSchema", False).csv(paths).columns
    df = _common(spark.read).schema(T.StructType([T.StructField(c, T.StringType()) for c in [*names, EXTRA]])).csv(paths)
    too_long = F.raise_error(F.concat(F.lit("more fields than the header has in "), source_name())).cast("string")
    first = F.when(F.col(EXTRA).isNotNull(), too_long).otherwise(F.col(f"`{names[0]}`")).alias(names[0])
    cols = [source_name().alias("source_file"), first, *[F.col(f"`{c}`") for c in names[1:]]]
    if not with_position:
        return df.select(*cols)
    if len(df.inputFiles()) == 1:  # one file is one task, which numbers its rows from 0
        return df.select(F.monotonically_increasing_id().alias("index"), *cols)
    return with_file_position(df, cols)


def read_with_surplus(spark: SparkSession, path: str) -> DataFrame:
    """One file's fields as text, named by the header, with ``index`` and ``surplus``.

    ``index`` is a row's 0-based position. ``surplus`` tells whether the row has
    more fields than the header, even if those are empty; a shorter row has NULLs.
    """
    require_files(spark, [path])
    names = _common(spark.read).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, CORRUPT]])
    rows = _common(spark.read).schema(schema).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    # Only rows of another length than the header carry their text, so few are looked at.
    outside_quotes = F.regexp_replace(CORRUPT, '"(?:[^"]++|"")*+"', "")
    commas = F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","), F.lit("")))
    return rows.select(F.monotonically_increasing_id().alias("index"), *[F.col(f"`{c}`") for c in names],
                       F.coalesce(commas >= len(names), F.lit(False)).alias("surplus"))


def read_positional(spark: SparkSession, paths: list[str] | str, spec: DatasetSpec) -> DataFrame:
    """Fields bound by position to ``spec``'s file order, as text, plus
    ``source_file`` and ``_corrupt_record`` (NULL for well-formed rows)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    require_files(spark, paths)
    schema = T.StructType(list(spec.raw_schema().fields) + [T.StructField(CORRUPT, T.StringType())])
    df = (_common(spark.read)
          .schema(schema)
          .option("enforceSchema", True)
          .option("nullValue", NO_NULL_TEXT)
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .csv(paths))
    return df.select(source_name().alias("source_file"), *spec.names, CORRUPT)

