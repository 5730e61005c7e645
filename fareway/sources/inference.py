"""Types for CSV files that come without a schema, from all their values.

A column's type is the narrowest that fits each of its fields. Whether a type
fits is one flag per field, and a column's flags combine with ``and``, so one
aggregation over the text finds all types, in whatever order and pieces the
rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.typing import null_if_token
from fareway.session import side_by_side
from fareway.sinks.tables import new_version, replace_table
from fareway.sources.csv import read_name_bound

_INTEGER = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
_DECIMAL = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
_BLANKS = " \t"

# Narrowest first. Text that fits none of them stays text.
TYPES = ("bigint", "double", "boolean")


def typed_value(text: Column, data_type: str) -> Column:
    """A field's value under a type, NULL if it doesn't fit; missing-value tokens are NULL under all types."""
    known = null_if_token(text)
    if data_type == "string":
        return known
    if data_type == "boolean":
        return F.when(F.lower(known) == "true", True).when(F.lower(known) == "false", False)
    pattern = _INTEGER if data_type == "bigint" else _DECIMAL
    return F.when(known.rlike(pattern), F.btrim(known, F.lit(_BLANKS)).try_cast(data_type))


def infer_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``source_file`` and column of some text rows: ``position`` (from 1), ``column_name``, ``data_type`` and ``non_null_count``.

    A column without values is ``double``. Files without rows have no result.
    """
    flags = []
    for i, name in enumerate(columns):
        text = F.col(f"`{name}`")
        known = null_if_token(text).isNotNull()
        flags.append(F.count(F.when(known, 1)).alias(f"known_{i}"))
        flags += [F.count(F.when(known & typed_value(text, t).isNull(), 1)).alias(f"not_{t}_{i}") for t in TYPES]
    counts = rows.groupBy("source_file").agg(*flags)

    def chosen(i: int) -> Column:
        found = F.when(F.col(f"known_{i}") == 0, "double")
        for data_type in TYPES:
            found = found.when(F.col(f"not_{data_type}_{i}") == 0, data_type)
        return found.otherwise("string")

    found = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), chosen(i).alias("data_type"),
                      F.col(f"known_{i}").alias("non_null_count")) for i, name in enumerate(columns)]
    return counts.select(F.col("source_file").alias("file_name"), F.explode(F.array(*found)).alias("found")).select("file_name", "found.*")


def load_undeclared(spark: SparkSession, paths: list[str], target: str) -> DataFrame:
    """Store each CSV file as the table ``{target}/{file name}`` with inferred types; return their schemas.

    Columns are named by the header. A table loaded earlier from a file of the
    same name is replaced. Files with equal headers are inferred in one scan;
    those without rows get a table whose columns are all ``double``.
    """
    by_header: dict[tuple, list[str]] = {}
    for path in paths:
        columns = tuple(c for c in read_name_bound(spark, path).columns if c != "source_file")
        by_header.setdefault(columns, []).append(path)
    found = []
    for columns, files in by_header.items():
        types = {}
        for row in infer_types(read_name_bound(spark, files), list(columns)).collect():  # a row for each file and column
            types.setdefault(row["file_name"], {})[row["column_name"]] = (row["data_type"], row["non_null_count"])

        def store(job: tuple[int, str]) -> list[tuple]:
            turn, path = job
            name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".gz")
            own = types.get(name, dict.fromkeys(columns, ("double", 0)))
            typed = read_name_bound(spark, path).select(*[typed_value(F.col(f"`{c}`"), own[c][0]).alias(c) for c in columns])
            table = f"{target.rstrip('/')}/{name}"
            replace_table(typed, table, version=new_version(table, turn))
            return [(name, i + 1, c, *own[c]) for i, c in enumerate(columns)]

        for schema in side_by_side(spark, store, list(enumerate(files))):
            found += schema
    return spark.createDataFrame(found, "file_name string, position int, column_name string, data_type string, non_null_count bigint")
