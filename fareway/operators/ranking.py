"""Top-k and arg-max operators.

The answers rank a measure descending with NULL above every number (the
ordering a relational database gives ``DESC``), breaking ties by the label
ascending with NULL last. Per-group winners take the ``min`` of a struct
sort key -- one partial aggregation -- instead of a window that would
gather each group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, label: str, k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL first), ties by ``label`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own ``k`` best
    rows, so there is no full sort.
    """
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(label).asc_nulls_last()).limit(k)


def best_first_key(measure: Column, label: Column) -> Column:
    """A struct whose ascending order is ``measure DESC NULLS FIRST, label ASC NULLS LAST``."""
    return F.struct(
        measure.isNotNull().alias("k0"),
        (-measure).alias("k1"),
        label.isNull().alias("k2"),
        label.alias("k3"),
        measure.alias("m"),
    )


def winner_per_group(df: DataFrame, keys: list[str], measure: str, label: str) -> DataFrame:
    """Per group of ``keys``: the ``label`` with the largest ``measure`` (NULL first),
    ties to the smaller label with NULL last. Returns ``keys + [label, measure]``."""
    best = F.min(best_first_key(F.col(measure), F.col(label))).alias("__w")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("__w.k3").alias(label), F.col("__w.m").alias(measure))
