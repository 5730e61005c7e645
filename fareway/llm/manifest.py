"""A Merkle manifest of a table: one digest for everything, and a proof for each row.

Rows are the leaves of one tree per group, in order; the groups' roots are the
leaves of a last tree. Each node is labelled with the interval of leaf numbers
that it covers, so a node's ancestors are those whose intervals contain its
own. Nodes meet the level above them in a join on the interval's place in that
level. Within a parent, the intervals before and after a node's own are its
siblings, and their digests are the proof.

Leaves get their numbers from sorted ranges of rows, so no task has to see a
whole group. Texts are read once; afterwards only digests move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.stored import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``low``, their number from 0 in ascending order, nulls first.

    Only the sizes of the sorted ranges, one number per task, reach the driver.
    """
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).cast("int")
    sizes = sorted((r["part"], r["count"]) for r in dealt.groupBy(part.alias("part")).count().collect())
    begins, total = [], 0
    for number, size in sizes:
        begins.append((number, total))
        total += size
    begun = F.broadcast(rows.sparkSession.createDataFrame(begins, "part int, begun long"))
    return (dealt.withColumn("part", part).join(begun, "part")
            .withColumn("low", F.col("begun") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "begun", "at"))


def _is_top() -> Column:
    return F.col("high") - F.col("low") == F.col("end") - F.col("start")


def _place_above(width: int) -> Column:
    """Where the parent's interval begins, if parents cover ``width`` leaves."""
    return F.col("start") + F.floor((F.col("low") - F.col("start")) / width).cast("long") * width


def _levels(leaves: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """The trees' nodes, level by level from the leaves on; ``most`` is the size of the largest tree.

    A node has its tree's interval (``start``, ``end``), its own (``low``,
    ``high``), its ``digest`` and its ``parts``, the nodes below it.
    """
    levels, width = [leaves], 1
    while width < most:
        width *= fanout
        parts = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        above = (levels[-1].where(~_is_top()).withColumn("low_above", _place_above(width))
                 .groupBy("start", "end", "low_above").agg(parts.alias("parts")))
        levels.append(stored(above.select(
            "start", "end", F.col("low_above").alias("low"), F.least(F.col("low_above") + width, "end").alias("high"),
            F.sha2(F.array_join(F.transform("parts", lambda p: p["digest"]), ""), 256).alias("digest"), "parts")))
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``path`` and the further columns of ``tops``, which has a row for each tree, by ``start``."""
    extra = [c for c in tops.columns if c not in ("start", "path")]
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        done = nodes.where(_is_top()).join(tops, "start")
        if above is not None:
            parents = above.select(F.col("low").alias("p_low"), F.col("high").alias("p_high"), "parts", F.col("path").alias("p_path"), *extra)
            rest = nodes.where(~_is_top()).withColumn("bucket", _place_above(fanout ** (level + 1)))
            if "parts" in nodes.columns:
                rest = rest.withColumnRenamed("parts", "own_parts")
            inside = (F.col("bucket") == F.col("p_low")) & (F.col("low") >= F.col("p_low")) & (F.col("high") <= F.col("p_high"))
            met = rest.join(parents, inside)
            before = F.filter("parts", lambda p: p["high"] <= F.col("low"))
            after = F.filter("parts", lambda p: p["low"] >= F.col("high"))
            step = F.struct(*[F.array_join(F.transform(s, lambda p: p["digest"]), "").alias(n) for s, n in ((before, "before"), (after, "after"))])
            met = met.withColumn("path", F.concat(F.array(step), "p_path").cast(_PATH)).drop("parts", "p_low", "p_high", "p_path", "bucket")
            done = done.unionByName(met.withColumnRenamed("own_parts", "parts"))
        above = done
    return above


def merkle_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", order: str = "doc_id",
                    keep: tuple[str, ...] = (), fanout: int = FANOUT) -> DataFrame:
    """Per row its ``order`` and ``keep`` columns, ``leaf``, ``subroot`` of its group, ``root`` and ``path``.

    ``leaf`` is the :func:`row_digest` of ``fields``. Within a group, leaves
    ascend by ``order``, equal ones by digest; every ``fanout`` consecutive nodes
    become the SHA-256 of their digests (as hexadecimal text) until one remains.
    The groups' nodes, in the order of the groups, likewise give ``root``. A
    null group is one of its own and comes first, like a null ``order`` in its
    group. ``path`` has a step for each level, with the digests before and after
    the node's own; :func:`fold_path` leads back to the root. Repeated rows are leaves
    each; other columns are left out. An empty table gives no rows.
    """
    carried = [F.col(f"`{c}`").alias(f"keep_{i}") for i, c in enumerate((order, *keep))]
    leaves = stored(docs.select(F.col(f"`{group}`").alias("tree"), row_digest(*[F.col(f"`{c}`") for c in fields]).alias("digest"), *carried))
    leaves = stored(numbered(leaves, ["tree", "keep_0", "digest"]))
    trees = stored(leaves.groupBy("tree").agg(F.min("low").alias("start"), (F.max("low") + 1).alias("end")))
    most = trees.agg(F.max(F.col("end") - F.col("start")), F.count("*")).first()
    own = trees.withColumnRenamed("tree", "own")
    nodes = (leaves.join(own, F.col("tree").eqNullSafe(F.col("own"))).drop("tree", "own").withColumn("high", F.col("low") + 1))
    levels = _levels(nodes, most[0] or 0, fanout)

    subroots = reduce(DataFrame.unionByName, [level.where(_is_top()).select("start", "digest") for level in levels])
    ranked = numbered(subroots.withColumnRenamed("start", "place"), ["place"]).select(
        "place", "digest", "low", (F.col("low") + 1).alias("high"), F.lit(0).cast("long").alias("start"), F.lit(most[1]).cast("long").alias("end"))
    upper = _levels(stored(ranked), most[1], fanout)
    top = upper[-1].select("start", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = stored(_with_paths(upper, top, fanout).select(F.col("place").alias("start"), F.col("digest").alias("subroot"), "root", "path"))

    names = [F.col(f"keep_{i}").alias(c) for i, c in enumerate((order, *keep))]
    return _with_paths(levels, tops, fanout).select(*names, F.col("digest").alias("leaf"), "subroot", "root", "path")
