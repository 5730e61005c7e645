"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, followed by the same
queue again for every further time it may be used. A document's virtual finish
time is the words of its source up to and including it, divided by the source's
target. Taking documents in order of that time until the budget is used up
gives every source its share.

Running sums never put a source or the whole corpus into one task: documents
are dealt into buckets by their place in the order, bucket totals are summed
first, and only documents of one bucket are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text between white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Per ``source`` its ``source_size`` and ``target``, from rows with ``source`` and ``size``.

    Sources in order of their code points, null last, take the weights in turn
    and share ``budget`` times all sizes by weight. A target stops at
    ``repeats`` times its source's size; what is above goes to the others by
    weight, until none is above. One row per source is sorted in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * repeats).cast("double")
    filled = totals.withColumn("weight", weight).withColumn("most", most)
    # Sources reach their ceiling in order of ceiling / weight; all others get the same words per weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The level counts from the first source in this order that stays below its ceiling.
    ranked = filled.withColumn("level", level).withColumn("rank", F.row_number().over(order))
    below = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("rank"))
    common = F.coalesce(F.min_by("level", below).over(everything), F.lit(float("inf")))
    return ranked.select("source", "source_size", F.least("most", common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
                seed: int = 42, buckets: int = 1024, text: str = "text", source: str = "source") -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    Size is the number of words. ``weights``, ``budget`` and ``repeats`` are as
    in ``source_targets``. Documents are taken whole, so a source's words miss
    its target by a document or so. The order depends on the rows' contents
    and ``seed`` only, so reruns agree; rows equal in all columns are ordered
    anyhow. Documents without words have ``copies`` 0. Columns of the input
    named like a result are replaced by it.
    """
    result = {"size", "source_size", "target", "copies"}
    kept = [c for c in docs.columns if c.lower() not in result]
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source).alias("source"),
                       word_count(text).alias("size"), order.alias("place"))
    rows = rows.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).persist(StorageLevel.DISK_ONLY)
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("before", F.coalesce(F.sum("bucket_size").over(by_bucket), F.lit(0)))
    targets = source_targets(sums.withColumnRenamed("bucket_size", "size"), weights, budget, repeats)
    offsets = (offsets.alias("o").join(F.broadcast(targets.alias("t")), F.expr("o.source <=> t.source"))
               .select("o.source", "o.bucket", "o.before", "t.source_size", "t.target"))
    within = Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    queued = (rows.withColumn("upto", F.sum("size").over(within)).alias("q")
              .join(offsets.alias("o"), F.expr("q.source <=> o.source AND q.bucket = o.bucket"))
              .select("q.row", "q.size", "q.place", "o.source_size", "o.target",
                      (F.col("q.upto") + F.col("o.before")).alias("upto")))
    total = sums.agg(F.sum("bucket_size")).first()[0] or 0
    last = _last_taken(queued.drop("row"), total * budget, repeats, buckets)
    taken = sum((F.when(_taken(turn, last), 1).otherwise(0) for turn in range(repeats)), F.lit(0))
    copies = F.when(F.col("size") > 0, taken).otherwise(0).cast("int")
    return queued.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def _finish(turn: int) -> Column:
    """Virtual finish time of a document in its source's given turn."""
    return (F.col("upto") + F.col("source_size") * turn) / F.col("target")


def _taken(turn: int, last: tuple[float, int]) -> Column:
    time, place = last
    return (_finish(turn) < time) | ((_finish(turn) == time) & (F.col("place") <= place))


def _last_taken(queued: DataFrame, budget: float, repeats: int, buckets: int) -> tuple[float, int]:
    """Finish time and place of the last document within the budget, over all sources.

    Virtual time is cut into ranges. Their totals show in which range the
    budget ends; only that range's documents are sorted.
    """
    turns = queued.where("size > 0").select(
        "size", "place", F.explode(F.array(*[_finish(t) for t in range(repeats)])).alias("finish"))
    turns = turns.withColumn("range", F.floor(F.least(F.col("finish"), F.lit(float(repeats * 2))) * buckets))
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = turns.groupBy("range").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    end = ranges.where(F.col("upto") > budget).orderBy("range").first()
    if end is None:
        return float("inf"), 0
    order = Window.orderBy("finish", "place").rowsBetween(Window.unboundedPreceding, 0)
    inside = turns.where(F.col("range") == end["range"]).withColumn("sum", F.sum("size").over(order))
    last = (inside.where(F.col("sum") <= budget - (end["upto"] - end["words"]))
            .orderBy(F.desc("finish"), F.desc("place")).first())
    return (last["finish"], last["place"]) if last else (end["range"] / buckets, -(1 << 63))
