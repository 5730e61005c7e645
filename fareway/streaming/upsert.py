"""Upserting a streaming aggregation's changed groups into a keyed table.

A stateful aggregation in ``update`` mode emits, per micro-batch, the groups
whose totals changed, with their new totals. The target table keeps one row
per key: each batch writes a new snapshot version ``v{batch_id}-{attempt}``
made of the previous batch's snapshot rows for untouched keys plus the
changed rows. A replayed batch writes another attempt of the same batch, and
readers take the newest committed one; nothing is deleted.

The tables these jobs maintain are keyed by (day or hour, zone id), so a
snapshot grows with the calendar and the zone list, not with the trip count.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fareway.sinks.tables import committed_children


def _versions(spark: SparkSession, target: str) -> list[str]:
    """Committed snapshot names, oldest first (batch id, then attempt time)."""
    return committed_children(spark, target, "v")


def latest(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The newest committed snapshot of the table (empty if none yet)."""
    versions = _versions(spark, target)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{versions[-1]}")


def upsert(spark: SparkSession, changed: DataFrame, target: str, keys: list[str],
           schema: str, batch_id: int) -> None:
    """Write snapshot ``v{batch_id}``: the latest snapshot with ``changed`` rows replacing theirs.

    Keys compare NULL-safely, so a NULL day or zone id is a key of its own.
    """
    previous = [v for v in _versions(spark, target) if v < f"v{batch_id:012d}-"]
    base = (spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{previous[-1]}")
            if previous else spark.createDataFrame([], schema))
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    changed = changed.select(*cols)
    cond = None
    for k in keys:
        term = base[k].eqNullSafe(changed[k])
        cond = term if cond is None else cond & term
    kept = base.join(changed, cond, "left_anti")
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    kept.unionByName(changed).write.mode("errorifexists").parquet(
        f"{target.rstrip('/')}/v{batch_id:012d}-{attempt}")
