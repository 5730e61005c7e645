"""Row positions in file order, computed without a global sort or window.

``monotonically_increasing_id`` numbers rows within each task, and a file
split is read by one task in file order. Each row's position in its file is
its offset inside its split plus the row counts of the file's earlier splits.
Only the per-split counts are aggregated and joined back; the data rows never
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(scan: DataFrame, columns: list[Column], name: str = "index") -> DataFrame:
    """Project ``columns`` of a raw file scan and add each row's 0-based file position.

    ``scan`` must be the reader's output itself (before any projection or
    shuffle), so that ``_metadata`` resolves and splits are read in order.
    """
    tagged = scan.select(
        *columns,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    splits = (tagged.groupBy("__file", "__block")
                    .agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__rows")))
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select(
        "__file", "__block",
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    # One row per file split: the same order of size as the scan plan the
    # driver already holds, so broadcasting it is bounded by the input layout.
    out = tagged.join(F.broadcast(offsets), ["__file", "__block"], "inner")
    keep = [c for c in tagged.columns if not c.startswith("__")]
    return out.select((F.col("__mid") + F.col("__shift")).alias(name),
                      *[F.col(f"`{c}`") for c in keep])


def chunk_counts(indexed: DataFrame, size: int, index_col: str = "index") -> DataFrame:
    """Rows in each fixed-size chunk ``[k*size, (k+1)*size)`` of a numbered table."""
    if size <= 0:
        raise ValueError("chunk size must be positive")
    return (indexed.groupBy(F.floor(F.col(index_col) / F.lit(size)).cast("bigint").alias("chunk"))
                   .agg(F.count(F.lit(1)).alias("rows")))


def head_rows(indexed: DataFrame, n: int = 5, index_col: str = "index") -> DataFrame:
    """The first ``n`` rows in file order; the filter reaches the Parquet scan."""
    return indexed.where(F.col(index_col) < n).orderBy(index_col)
