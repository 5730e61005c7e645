"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Tokens are hashed n-grams. All sets are sorted in one order, rare tokens first,
and similar sets share tokens near the start of that order. How many tokens an
extended prefix takes depends on their class: a rare token is an index key by
itself; frequent ones are dealt into subclasses, and only pairs from the same
subclass are keys. A prefix is long enough that one of its keys must be shared,
however the allowed differences fall.

Documents that share a key are compared by short sketches of their sets, which
prove most of the unlike ones apart, and then exactly. Groups of copies can be
very large, so a key with many documents first links each to the nearest of a
few. Then only documents that are still in different groups are compared with
each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.bitmaps import bitmap_of, passes
from fareway.llm.rarity import FREQUENT, Rarity, measure_rarity
from fareway.llm.stored import stored
from fareway.llm.words import mix, shingle_sets, slices, words_of

HUBS = 32
HUB_ROUNDS = 2
NEAREST = 3  # hubs that a document is compared with exactly
FIRST_KEYS = 8
SKETCH_WORDS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
NO_ID = -(1 << 63)


def _subclasses(level: int, share: float) -> int:
    """Subclasses of frequent tokens for sets of 2**level tokens and more: about three prefix tokens each."""
    return max(1, int((1 - share) * 2 ** level / 3))


def _levels(n: int, share: float) -> range:
    """Levels at which a set of n tokens meets sets that are similar to it."""
    return range(n.bit_length() - 1, int(n / share + 1).bit_length())


class Prefixes:
    """Extended prefixes of token sets, for one similarity and one global order."""

    def __init__(self, percent: int, rarity: Rarity):
        self.percent, self.share, self.rarity = percent, percent / 100, rarity

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Single rare tokens, and pairs of frequent ones from one subclass, per level; tokens of one document are left out."""
        n = len(tokens)
        missing = n - -(-self.percent * n // 100)
        size = missing + 1 + max((_subclasses(v, self.share) for v in _levels(n, self.share)), default=0)
        classes = self.rarity.classes(tokens)
        first = np.argsort(classes, kind="stable")[:size]
        prefix, classes = tokens[first], classes[first]
        often = classes > 1
        out, many = [prefix[classes == 1]], np.sort(prefix[often])
        for level in _levels(n, self.share) if len(many) > 1 else ():
            subclass = mix(many) % np.uint64(_subclasses(level, self.share))
            order = np.argsort(subclass, kind="stable")
            members, own = many[order], subclass[order]
            for gap in range(1, len(members)):
                same = own[gap:] == own[:-gap]
                if not same.any():
                    break
                out.append(mix(members[:-gap][same] * np.uint64(3) + mix(members[gap:][same] + np.uint64(level + 1))))
        return np.concatenate(out)


def _map_sets(rows: DataFrame, words: int, schema: str, emit) -> DataFrame:
    """Per slice of documents ``emit(ids, sets)`` gives arrays for the columns of ``schema``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(words_of(batch.column("text"), lower=True), words)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in emit(batch.column("id").to_numpy(), sets)], names)

    return rows.mapInArrow(run, schema)


def _signed(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of tokens falls on it: two sets differ in as many tokens at least as in bits."""
    odd = np.bincount((tokens >> np.uint64(55)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the pairs with the few ``b`` that differ least."""
    near = F.slice(F.sort_array(F.collect_list(F.struct("apart", "b"))), 1, NEAREST)
    return pairs.groupBy("a").agg(near.alias("near")).select("a", F.explode("near").alias("near")).select("a", F.col("near.b").alias("b"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, by exact counts."""
    common = F.size(F.array_intersect("x.tokens", "y.tokens"))
    union = F.size("x.tokens") + F.size("y.tokens") - common
    tokens = sets.select("id", "tokens")
    return (pairs.join(tokens.alias("x"), F.col("a") == F.col("x.id")).join(tokens.alias("y"), F.col("b") == F.col("y.id"))
            .where(common * 100 >= union * percent).select("a", "b"))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for all nodes.

    Every round gives each id the smallest component around it and then that
    component's own, so paths shorten quickly. It ends when nothing changes.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.explode(ways).alias("way")).select("way.*").distinct())
    found = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    while True:
        near = (both.join(found, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        stepped = found.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("next"), "component")
        roots = stepped.select(F.col("id").alias("root"), F.col("next").alias("top"))
        after = (stepped.join(roots, F.col("next") == F.col("root"))
                 .select("id", F.least("next", "top").alias("component"), (F.least("next", "top") != F.col("component")).alias("moved"))
                 .checkpoint())
        found = after.select("id", "component")
        if not after.where("moved").head(1):
            break
    return nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, an ``id`` and its ``component`` each, after ``links`` have joined some: only links between different groups are followed."""
    ends = (links.join(groups.alias("x"), F.col("a") == F.col("x.id")).join(groups.alias("y"), F.col("b") == F.col("y.id"))
            .where("x.component != y.component").select(F.col("x.component").alias("a"), F.col("y.component").alias("b")))
    tops = components(groups.select(F.col("component").alias("id")).distinct(), ends)
    return stored(groups.alias("g").join(tops.alias("t"), F.col("g.component") == F.col("t.id")).select("g.id", "t.component"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, the size of its set of ``words``-grams, and ``component_id``.

    Two documents are linked if their sets' intersection has at least ``percent``
    percent of their union. ``component_id`` is the smallest id that links
    reach. Words are lower-cased in ASCII. A text with fewer words is one n-gram;
    one without words, or null, is linked with nothing. Ids are longs; rows with
    a null id are groups of their own, and rows that share an id share its group.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), body.alias("text"))
    sizes = stored(_map_sets(rows.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "text"), words,
        "id long, n long, content long, content2 long",
        lambda ids, sets: (ids, np.array([len(s) for s in sets]),
                           np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                           np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) for s in sets], dtype=np.uint64).view(np.int64))
    ))
    # Equal sets are one: the document with the smallest id stands for them.
    named = sizes.where((F.col("n") > 0) & (F.col("id") != NO_ID))
    equal = named.groupBy("n", "content", "content2").agg(F.min("id").alias("first"))
    same = stored(named.join(equal, ["n", "content", "content2"]).where("id != first")
                  .select(F.col("first").alias("a"), F.col("id").alias("b")))
    single = rows.where("id IS NOT NULL")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def tokens_of(texts: pa.Array) -> np.ndarray:
        return np.concatenate([*shingle_sets(words_of(texts, lower=True), words), np.zeros(0, np.uint64)])

    order = spark.sparkContext.broadcast(Prefixes(percent, measure_rarity(single, tokens_of, total)))

    def indexed(ids, sets):
        keys = [order.value.keys(s) for s in sets]
        owners = np.repeat(np.arange(len(sets)), [len(k) for k in keys])
        return _signed(keys), ids[owners], np.array([len(s) for s in sets], dtype=np.int64)[owners]

    entries = _map_sets(single, words, "key long, id long, n long", indexed)
    entries = stored(entries.join(same.select(F.col("b").alias("id")).distinct(), "id", "left_anti"))
    order.unpersist()
    buckets = entries.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    entries = stored(entries.join(buckets, "key"))
    likely = spark.sparkContext.broadcast(bitmap_of(entries, "id"))

    def chosen(ids, sets):
        keep = np.flatnonzero(passes(likely.value, ids.astype(np.int64).view(np.uint64)))
        sketches = np.array([_sketch(sets[i]) for i in keep], dtype=np.int64).reshape(-1, SKETCH_WORDS)
        return (ids[keep], np.array([len(sets[i]) for i in keep], dtype=np.int64), *sketches.T.copy(),
                pa.array([sets[i].view(np.int64) for i in keep], pa.list_(pa.int64())))

    sketch = ", ".join(f"{s} long" for s in SKETCH)
    candidates = stored(_map_sets(single, words, f"id long, n long, {sketch}, tokens array<long>", chosen)
                        .join(entries.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    likely.unpersist()

    entries = stored(entries.join(candidates.select("id", *SKETCH), "id"))
    few, many = entries.where(F.col("docs") <= FREQUENT), entries.where(F.col("docs") > FREQUENT)
    groups = stored(components(candidates.select("id"), _links(_pairs(few, few, F.col("x.id") < F.col("y.id"), percent), candidates, percent)))
    for _ in range(HUB_ROUNDS):
        to_hubs = _pairs(*_hubs(_still_apart(many, groups)), F.col("x.component") != F.col("y.component"), percent)
        groups = _merged(groups, _links(_nearest(to_hubs), candidates, percent))
    rest = stored(_with_first_keys(_still_apart(many, groups)))
    apart = (F.col("x.component") < F.col("y.component")) & _under_first_common_key()
    groups = _merged(groups, _links(_pairs(rest, rest, apart, percent), candidates, percent))
    known = sizes.where(F.col("id") != NO_ID).select("id").distinct()
    joined = groups.where("id != component").select(F.col("component").alias("a"), F.col("id").alias("b"))
    groups = components(known, joined.union(same))
    return (sizes.join(groups, "id", "left")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.col("component").alias("component_id")))


def _still_apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries under keys whose documents are in different groups, with their ``component``."""
    grouped = entries.join(groups, "id")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return grouped.join(mixed.select("key"), "key", "left_semi")


def _with_first_keys(entries: DataFrame) -> DataFrame:
    """Entries with ``first``, the smallest few keys of their document."""
    first = entries.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_KEYS).alias("first"))
    return entries.join(first, "id")


def _under_first_common_key() -> Column:
    """False under a key if two documents are sure to meet under a smaller one.

    Similar documents share hundreds of keys, and nearly always one of their
    smallest few. Where they share none of those, they meet under every key.
    """
    common = F.array_min(F.array_intersect("x.first", "y.first"))
    return common.isNull() | (F.col("x.key") <= common)


def _hubs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two entries of each document, and for each key a few documents that all others are compared with.

    Those with most keys are the likeliest centres; each stands for a share of the key's groups.
    """
    own = entries.groupBy("id", "n", "component", *SKETCH).agg(F.count("*").alias("keys"), F.min("key").alias("key"), F.max("key").alias("other"))
    spread = stored(own.withColumn("key", F.explode(F.array_distinct(F.array("key", "other")))).drop("other"))
    hubs = (spread.groupBy("key", F.pmod(F.xxhash64("component"), F.lit(HUBS)).alias("salt"))
            .agg(F.max(F.struct("keys", "id", "n", "component", *SKETCH)).alias("hub")).select("key", "hub.*"))
    return spread, hubs


def _pairs(x: DataFrame, y: DataFrame, different: Column, percent: int) -> DataFrame:
    """Distinct pairs ``a``, ``b`` under one key whose sizes and sketches allow a match, and ``apart``, the bits that differ."""
    apart = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    both = F.col("x.n") + F.col("y.n")
    alike = ((F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
             & ((both - apart) * 100 >= (both + apart) * percent))
    joined = x.alias("x").join(y.alias("y"), (F.col("x.key") == F.col("y.key")) & different & alike)
    return joined.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), apart.alias("apart")).distinct()
