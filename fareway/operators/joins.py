"""Joins of trip facts to the zone dimension and of new rows to history.

The zone lookup is a dimension of a few hundred rows. Spark broadcasts it
while its size is below ``spark.sql.autoBroadcastJoinThreshold``; a larger
dimension is joined by a shuffle. ``broadcast_if_small`` is for derived tables,
whose size the planner can't estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived table (in rows) that is broadcast without asking the planner.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large table.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
                   prefix: str, columns: list[str]) -> DataFrame:
    """Inner equi-join of ``fact.fk`` to ``dim.pk``, adding ``columns`` as ``prefix + name``.

    Rows whose key is NULL or has no dimension row drop out. Several ids
    sharing one name stay separate rows here; grouping by the name merges them.
    """
    side = dim.select(F.col(pk).alias(f"{prefix}{pk}"),
                      *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return fact.join(side, F.col(fk) == F.col(f"{prefix}{pk}"), "inner").drop(f"{prefix}{pk}")


def join_roles(fact: DataFrame, dim: DataFrame, roles: dict[str, str], pk: str,
               columns: list[str]) -> DataFrame:
    """Join one dimension once per role, e.g. ``{"pu_": "PULocationID", "do_": "DOLocationID"}``."""
    out = fact
    for prefix, fk in roles.items():
        out = join_dimension(out, dim, fk, pk, prefix, columns)
    return out


def anti_join_new(source: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is absent from ``target_keys`` (the merge's NOT MATCHED set).

    ``target_keys`` is reduced to distinct keys first (a partial aggregation),
    so a key repeated many times in the target does not skew the join.
    """
    keys = target_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return source.join(keys, key, "left_anti")
