"""Table profiles: shape, per-column types and non-NULL counts, chunk counts, previews.

Profiles are one aggregation pass each; per-column counts are computed side
by side in a single ``agg`` and unpivoted afterwards, so a table is scanned
once whatever its width. Types come from the schema, not from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.rowindex import chunk_counts, head_rows
from fareway.sources.tables import PROJECT_TABLES, read_table


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, columns and cells of a table."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(n_cols).cast("bigint").alias("column_count"),
        (F.col("row_count") * F.lit(n_cols)).cast("bigint").alias("cell_count"))


def columns_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type, non-NULL and NULL counts."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"__c{i}").alias("non_null_count")) for i, f in enumerate(fields)]
    long = counts.select("__rows", F.explode(F.array(*rows)).alias("c"))
    return long.select(F.col("c.position").cast("int").alias("position"), "c.column_name",
                       "c.data_type", "c.non_null_count",
                       (F.col("__rows") - F.col("c.non_null_count")).alias("null_count"))


def profile_table_shape(spark: SparkSession, folder: str, table: str = "green_trips") -> DataFrame:
    """Rows, columns and cells of one landed table (default: green trips)."""
    if table not in PROJECT_TABLES:
        raise ValueError(f"unknown table {table!r}")
    return shape(read_table(spark, folder, table), table)


def profile_table_columns(spark: SparkSession, folder: str, table: str = "green_trips") -> DataFrame:
    """Position, name, type and NULL counts of every column of one landed table."""
    if table not in PROJECT_TABLES:
        raise ValueError(f"unknown table {table!r}")
    return columns_profile(read_table(spark, folder, table))


PROFILE_TABLE_SHAPE_SQL = """
SELECT 'green_trips' AS table_name, COUNT(*) AS row_count, CAST(21 AS BIGINT) AS column_count,
       CAST(COUNT(*) * 21 AS BIGINT) AS cell_count FROM green_trips
"""


def chunk_rows(refresh_table: DataFrame, size: int = 100_000) -> DataFrame:
    """Rows of each fixed-size chunk of a refreshed monthly file, by file position."""
    return chunk_counts(refresh_table, size)


def preview(refresh_table: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a refreshed monthly file, in file order."""
    return head_rows(refresh_table, n)
