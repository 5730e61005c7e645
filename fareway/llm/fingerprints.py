"""Fingerprints of documents that follow edit distance, by order min-hashing.

A text's runs of three words are numbered by occurrence and hashed. The hashes
fall into ranges; from each range the two smallest are taken, put back into text
order and hashed together. Texts that share words in another order get other
fingerprints, unlike with plain min-hashing. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 3
RANGE_BITS = 6
PLACE_BITS = 24  # a run's place is kept in the lowest bits of its hash
DOCS_PER_BLOCK = 4096


def _hash_of(value: Column) -> Column:
    return F.shiftright(value, PLACE_BITS)


def _with_place(value: Column, place: Column) -> Column:
    return F.shiftleft(_hash_of(value), PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND((1 << PLACE_BITS) - 1))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """The rows with a fingerprint of a text column: an array of longs, empty where there is no word."""
    kept = [F.col(f"`{c}`") for c in rows.columns]
    words = F.split(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    step = rows.select(*kept, words.alias("_words"))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - RUN_WORDS, F.lit(0))), lambda i: _with_place(
        F.xxhash64(*[F.get("_words", i + j) for j in range(RUN_WORDS)]), i))
    step = step.select(*kept, F.sort_array(runs).alias("_runs"))

    def numbered(value: Column, i: Column) -> Column:
        # Equal hashes stand together; steps of halving length find where they begin.
        first = F.aggregate(F.array(*[F.lit(1 << b) for b in range(PLACE_BITS - 1, -1, -1)]), i, lambda at, by: F.when(
            (at >= by) & (_hash_of(F.get("_runs", at - by)) == _hash_of(value)), at - by).otherwise(at))
        again = (i > 0) & (_hash_of(F.get("_runs", i - 1)) == _hash_of(value))
        return F.when(again, _with_place(F.xxhash64(_hash_of(value), i - first), value)).otherwise(value)

    step = step.select(*kept, F.sort_array(F.transform("_runs", numbered)).alias("_runs"))

    def range_of(value: Column) -> Column:
        return F.shiftright(value, 64 - RANGE_BITS)

    smallest = F.filter("_runs", lambda v, i: (i < 2) | (range_of(F.get("_runs", i - 2)) != range_of(v)))
    step = step.select(*kept, smallest.alias("_least"))
    low = (1 << PLACE_BITS) - 1

    def joined(value: Column, i: Column) -> Column:
        after = F.get("_least", i + 1)
        paired = F.when(value.bitwiseAND(low) < after.bitwiseAND(low), F.xxhash64(_hash_of(value), _hash_of(after))
                        ).otherwise(F.xxhash64(_hash_of(after), _hash_of(value)))
        return (F.when((i > 0) & (range_of(F.get("_least", i - 1)) == range_of(value)), F.lit(None).cast("long"))
                .when(range_of(after) == range_of(value), paired).otherwise(F.xxhash64(_hash_of(value))))

    hashes = F.array_compact(F.transform("_least", joined))
    return step.select(*kept, F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), hashes)
                       .otherwise(F.array().cast("array<long>")).alias(name))


def likeness(left: Column, right: Column) -> Column:
    """Share of two fingerprints' hashes that both have; 1 if both are empty."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), "")


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """The rows with ``next``: these columns of the row that follows by ``order``; the last is followed by the first.

    ``order`` is a long without nulls. Rows are cut into blocks at values that
    occur, so a block's last row needs only the first rows of the next block,
    which are sent to both. Rows with equal ``order`` follow each other by contents.
    """
    n = docs.count()
    parts = max(1, min(10_000, n // DOCS_PER_BLOCK))
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.min(order), *([F.percentile_approx(order, shares, 100 * parts)] if shares else [])).first()
    starts = sorted({found[0] or 0, *(found[1] or [] if shares else [])})
    cuts = F.array(*[F.lit(s).cast("long") for s in starts])
    halves = F.array(*[F.lit(1 << b) for b in range(len(starts).bit_length(), -1, -1)])
    block = F.aggregate(halves, F.lit(0), lambda at, by: F.when(
        (at + by < len(starts)) & (F.get(cuts, at + by) <= F.col(order)), at + by).otherwise(at))
    placed = docs.select(F.struct("*").alias("row"), F.col(order).alias("place"), block.alias("block"))
    leads = F.get(cuts, F.col("block")) == F.col("place")
    home = F.struct(F.col("block").alias("block"), F.lit(0).alias("guest"))
    guest = F.struct(F.pmod(F.col("block") - 1, F.lit(len(starts))).alias("block"), F.lit(1).alias("guest"))
    dealt = placed.select("row", "place", F.explode(F.when(leads, F.array(home, guest)).otherwise(F.array(home))).alias("to"))
    sequence = Window.partitionBy("to.block").orderBy("to.guest", "place", F.xxhash64("row"))
    following = F.lead(F.struct(*[F.col(f"row.{c}").alias(c) for c in columns])).over(sequence)
    return dealt.withColumn("next", following).where("to.guest = 0").select("row.*", "next")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited ones, whose last quarter is the beginning of the next text.

    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint`` (arrays of longs), ``near_edited`` and
    ``near_next``: the likeness of a text's fingerprint to that of the edited and of the next text. A null text
    counts as empty, a null id as the largest. Repeated rows each give a row; further columns are left out.
    """
    largest = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(largest)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(rows, "text", "fingerprint"), "id", ["text", "fingerprint"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next.text"), F.lit(1), quarter))
    both = with_fingerprint(paired.select("id", n.cast("long").alias("n_chars"), "fingerprint",
                                          F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited")),
                            "edited", "edited_fingerprint")
    return both.select(F.when(F.col("id") != largest, F.col("id")).alias("doc_id"), "n_chars", "edited", "fingerprint",
                       "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
