"""Score texts with a language model that mixes bit predictions.

A text is coded byte by byte and each byte bit by bit. Several predictors give
the chance of the next bit, each from what followed a hashed context: the last
0 to 5 bytes of the word. A gated mixer adds their log odds with weights picked
by how well the longest context is known, and learns those weights online, some
bytes at a time. A last table refines the mixed chance from experience. The sum
of the bits' log chances is the probability of the text.

The contexts stay within a word, so a word always has the same score, and a
byte's score depends on that byte and the five before it: a gram. Spark counts
the distinct words of the corpus and deals their grams to parts by the last
three bytes of context. A part thus holds whatever its longer contexts need and
learns its own weights from all its grams. What was seen after shorter contexts,
at most 2**24 counts whatever the corpus, is sent to all parts. The number of
parts follows the corpus, so no task or driver holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.stored import stored
from fareway.llm.words import WHITE_SPACE, mix, slices, utf8_buffer, words_of

ORDERS = 6
SHORT_ORDERS = 3  # contexts of 0 to 2 bytes are counted for all parts together
GATES = 8
STEPS = 32  # of the refining table
LEARNED_AT_ONCE = 2048
RATE = 2.0
FORGET = 0.95
WORDS_PER_CHUNK = 1 << 16
GRAMS_PER_PART = 1 << 18
SLICE_BYTES = 2 << 20
WORD_END = 32
A_TO_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)


def _word_counts(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts: hashes, an occurrence of each, and counts with each text's weight."""
    words = words_of(texts, lower=True)
    keys, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    counts = np.bincount(inverse, weights[words.owners()], len(keys)).astype(np.int64)
    raw = A_TO_LOWER[utf8_buffer(texts)[0]].tobytes()
    return keys, [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], counts


def vocabulary(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Words of all texts with their ``hash`` and their ``count`` in rows where ``learn`` holds.

    White space characters stand for themselves, with hash 0.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts, weights = batch.column("text"), batch.column("learn").to_numpy(zero_copy_only=False).astype(np.float64)
            keys, found, counts = _word_counts(texts, weights)
            raw, at = utf8_buffer(texts)
            spaces = np.bincount(raw, np.repeat(weights, np.diff(at)), 256)[list(WHITE_SPACE)].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys.view(np.int64), np.zeros(len(spaces), np.int64)])),
                 pa.array(found + [bytes([c]) for c in WHITE_SPACE], pa.binary()),
                 pa.array(np.concatenate([counts, spaces]))], ["hash", "word", "count"])

    return (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
            .mapInArrow(counted, "hash long, word binary, count long")
            .groupBy("hash", "word").agg(F.sum("count").alias("count")))


def _packed(words: DataFrame) -> DataFrame:
    """The words in chunks of many: ``letters`` are their bytes, each word with its end."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, []

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            letters = b" ".join([*table.column("word").to_pylist(), b""])
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([table.column("hash").to_numpy().tobytes()]),
                 pa.array([table.column("count").to_numpy().tobytes()]), pa.array([letters])],
                ["chunk", "hashes", "counts", "letters"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= WORDS_PER_CHUNK:
                yield row()
                chunk, held = chunk + 1, []
        if sum(map(len, held)):
            yield row()

    return words.mapInArrow(pack, "chunk long, hashes binary, counts binary, letters binary")


def _grams(letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, itself in the lowest 8 bits and the bytes before it above; and where each word begins."""
    codes = np.frombuffer(letters, dtype=np.uint8).astype(np.uint64)
    ends = np.flatnonzero(codes == WORD_END)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(codes)) - np.repeat(starts, ends + 1 - starts)
    grams = codes.copy()
    for back in range(1, ORDERS):
        before = np.ones(len(codes), dtype=np.uint64)  # 1 stands for what lies before the word
        before[back:] = np.where(place[back:] >= back, codes[:-back], 1)
        grams |= before << np.uint64(8 * back)
    return grams, starts


def _dealt(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams by part, the place of each gram among them, and the parts with their bounds."""
    found, inverse = np.unique(grams, return_inverse=True)
    part = (mix((found >> np.uint64(8)) & np.uint64(0xFFFFFF)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    met, begins = np.unique(part[order], return_index=True)
    return found[order], rank[inverse], met, np.append(begins, len(order))


def _odds(ones: np.ndarray, seen: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.2) / (seen - ones + 0.2)).astype(np.float32)


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1) / 2, GATES - 1).astype(np.int64)


def _chance(mixed: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(mixed, -12, 12)))


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(mixed * 2 + STEPS / 2, 0, STEPS - 1).astype(np.int64)


def _bit(grams: np.ndarray, place: int) -> np.ndarray:
    return ((grams >> np.uint64(7 - place)) & np.uint64(1)).astype(np.float64)


def _after_context(source: np.ndarray, counts: np.ndarray, grams: np.ndarray, order: int, place: int) -> tuple[np.ndarray, np.ndarray]:
    """How often a one, and any bit, followed each gram's context of ``order`` bytes and the ``place`` bits before."""
    size = 1 << int(4 * len(source) + 255).bit_length()
    mask = np.uint64((1 << 8 * (order + 1)) - 1)

    def slots(of: np.ndarray) -> np.ndarray:
        return (mix(((of & mask) >> np.uint64(8 - place)) + np.uint64(1)) & np.uint64(size - 1)).astype(np.int64)

    there = slots(source)
    here = there if source is grams else slots(grams)
    return np.bincount(there, counts * _bit(source, place), size)[here], np.bincount(there, counts, size)[here]


def mix_bits(grams: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """Log10 chance of each gram's last byte after the others.

    ``grams`` are distinct; those with a count are learned from. While a gram is
    learned from, one occurrence is taken out of the counts, so that the weights
    suit text that the counts don't know.
    """
    learned = np.flatnonzero(counts > 0)
    learned = learned[np.argsort(mix(grams[learned]))]
    often = counts[learned]
    weights = np.full((ORDERS, GATES), 0.3)
    power = np.full(GATES, 50.0)  # of recent inputs; keeps steps small where a few frequent grams rule
    total = np.zeros(len(grams))
    for place in range(8):
        bits = _bit(grams, place)
        own = bits[learned]
        odds = np.empty((ORDERS, len(grams)), np.float32)
        others = np.empty((ORDERS, len(learned)), np.float32)
        for order in range(ORDERS):
            source = (short, short_counts) if order < SHORT_ORDERS else (grams, counts)
            ones, seen = _after_context(*source, grams, order, place)
            odds[order] = _odds(ones, seen)
            others[order] = _odds(np.maximum(ones[learned] - own, 0), np.maximum(seen[learned] - 1, 0))
        gate, other_gate = _gate(seen), _gate(np.maximum(seen[learned] - 1, 0))
        for begin in range(0, len(learned), LEARNED_AT_ONCE):
            some = slice(begin, begin + LEARNED_AT_ONCE)
            inputs, gates = others[:, some], other_gate[some]
            error = often[some] * (own[some] - _chance((weights[:, gates] * inputs).sum(axis=0)))
            power = FORGET * power + np.bincount(gates, often[some] * (inputs * inputs).sum(axis=0), GATES) + 1
            for order in range(ORDERS):
                weights[order] += RATE * np.bincount(gates, error * inputs[order], GATES) / power
        trust = np.full(GATES * STEPS, 50.0)
        hits = trust * np.tile(_chance((np.arange(STEPS) + 0.5 - STEPS / 2) / 2), GATES)
        met = other_gate * STEPS + _step((weights[:, other_gate] * others).sum(axis=0))
        refined = (hits + np.bincount(met, often * own, len(hits))) / (trust + np.bincount(met, often, len(hits)))
        mixed = (weights[:, gate] * odds).sum(axis=0)
        chance = (refined[gate * STEPS + _step(mixed)] + _chance(mixed)) / 2
        total += np.log10(np.where(bits > 0, chance, 1 - chance))
    return total


def score_words(words: DataFrame) -> DataFrame:
    """``hash``, ``count`` and ``score`` of a ``vocabulary``'s words: the log10 chance of each with its end."""
    chunks = stored(_packed(words.where("hash != 0")))
    letters = chunks.agg(F.coalesce(F.sum(F.length("letters")), F.lit(0))).first()[0]
    parts = -(-letters // GRAMS_PER_PART) or 1

    def weighed(row: dict) -> tuple[np.ndarray, np.ndarray]:
        grams, starts = _grams(row["letters"])
        return grams, np.repeat(np.frombuffer(row["counts"], np.int64), np.diff(np.append(starts, len(grams)))).astype(np.float64)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts = weighed(row)
                found, inverse = np.unique(grams & np.uint64(0xFFFFFF), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(np.bincount(inverse, counts))],
                                                 ["gram", "count"])

    short = (chunks.select("counts", "letters").mapInArrow(shortened, "gram long, count double")
             .groupBy("gram").agg(F.sum("count").alias("count")).where("count > 0").toArrow().sort_by("gram"))
    shared = words.sparkSession.sparkContext.broadcast(
        (short.column("gram").to_numpy().astype(np.uint64), short.column("count").to_numpy()))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts = weighed(row)
                found, places, met, bounds = _dealt(grams, parts)
                sums = np.bincount(places, counts, len(found))
                spans = list(zip(bounds[:-1], bounds[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(met), pa.array(np.full(len(met), row["chunk"])), pa.array([found[a:b].tobytes() for a, b in spans]),
                     pa.array([sums[a:b].tobytes() for a, b in spans])], ["part", "chunk", "grams", "counts"])

    def answered(asked: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_py(), np.uint64) for x in asked.column("grams")]
        found, inverse = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([np.frombuffer(x.as_py()) for x in asked.column("counts")]))
        scores = mix_bits(found, counts, *shared.value).astype(np.float32)[inverse]
        cuts = np.cumsum([0] + [len(x) for x in lists])
        return pa.table({"part": asked.column("part"), "chunk": asked.column("chunk"),
                         "scores": pa.array([scores[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])})

    def joined(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        grams, starts = _grams(row["letters"])
        scores = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in answers.sort_by("part").column("scores")])
        each = scores[_dealt(grams, parts)[1]].astype(np.float64)
        return pa.table({"hash": np.frombuffer(row["hashes"], np.int64), "count": np.frombuffer(row["counts"], np.int64),
                         "score": np.add.reduceat(each, starts)})

    answers = (chunks.select("chunk", "counts", "letters").mapInArrow(asked, "part long, chunk long, grams binary, counts binary")
               .groupBy("part").applyInArrow(answered, "part long, chunk long, scores binary"))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(joined, "hash long, count long, score double")


def _frequent(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes, counts and scores of the most frequent words, at most ``most``; and the count that all of them reach."""
    ranks = words.groupBy("count").agg(F.count("*").alias("words")).toArrow().sort_by([("count", "descending")])
    fit = int(np.searchsorted(np.cumsum(ranks.column("words").to_numpy()), most, side="right"))
    least = ranks.column("count")[fit - 1].as_py() if fit else (1 << 62)
    table = words.where(F.col("count") >= least).select("hash", F.col("score").cast("float"), "count").toArrow()
    keys = table.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("count").to_numpy()[order], table.column("score").to_numpy()[order], least


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text",
                frequent: int = 1 << 16) -> DataFrame:
    """Per document its scores under what the rows where ``learn`` holds teach.

    ``n_tokens``: words and one end. ``n_known``: those that the learned rows have.
    ``train_tokens``: all their tokens. ``base_score``: log10 chance by
    single-token frequencies, each raised by 0.1. ``score``: log10 chance of the
    text under the bit mixer; ``bits_per_byte`` is the same by length. The
    ``frequent`` most frequent words are sent to all tasks, others are joined. A
    null text counts as empty. Repeated rows each give a row; further columns are
    left out. An empty table gives no rows.
    """
    words = stored(vocabulary(docs, learn, text))
    n_docs = docs.where(learn).count()
    values = stored(score_words(words))
    sums = values.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v")).first()
    n_all, distinct = sums["n"] + n_docs, sums["v"] + (1 if n_docs else 0)
    floor = float(np.log10(n_all + 0.1 * (distinct + 1)))
    spaces = {r["word"][0]: r["count"] for r in words.where("hash = 0").collect()}
    shares = np.array([spaces.get(c, 0) + 0.5 for c in WHITE_SPACE])
    separators = np.zeros(256)
    separators[list(WHITE_SPACE)] = np.log10(shares / shares.sum())
    keys, counts, scores, least = _frequent(values, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((keys, np.log10(counts + 0.1).astype(np.float64) - floor, counts > 0, scores))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    names = ["row", "hash", "tokens", "known", "base", "score", "doc_id", "bytes"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, chances, learned, scores = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", SLICE_BYTES):
            texts, n = batch.column("text"), len(batch)
            words = words_of(texts, lower=True)
            owners = words.owners()
            raw, at = utf8_buffer(texts)
            gaps = np.concatenate([[0.0], np.cumsum(separators[raw])])
            found, inverse = np.unique(words.hashes, return_inverse=True)
            place = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
            common = keys[place] == found if len(keys) else np.zeros(len(found), bool)

            def summed(of: np.ndarray) -> np.ndarray:
                each = np.zeros(len(found))
                each[common] = of[place[common]]
                return np.bincount(owners, each[inverse], n)

            ids = row + np.arange(n)
            row += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(mix(ids.astype(np.uint64)).view(np.int64)), pa.array(np.diff(words.bounds) + 1),
                 pa.array(summed(learned).astype(np.int64) + (n_docs > 0)), pa.array(summed(chances) + np.log10(n_docs + 0.1) - floor),
                 pa.array(summed(scores) + gaps[at[1:]] - gaps[at[:-1]]), batch.column("doc_id"), pa.array(np.diff(at))], names)
            rare = ~common[inverse]
            if rare.any():
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), batch.column("doc_id").type, pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owners[rare]]), pa.array(words.hashes[rare].view(np.int64)),
                     *[pa.nulls(int(rare.sum()), kind) for kind in kinds]], names)

    tokens = rows.mapInArrow(scored, f"row long, hash long, tokens long, known long, base double, score double, doc_id {key}, bytes long")
    others = values.where(F.col("count") < least).select("hash", "count", F.col("score").alias("word_score"))
    joined = tokens.join(others, "hash", "left").select(
        "row", F.coalesce("base", F.log10(F.col("count") + F.lit(0.1)) - floor).alias("base"),
        F.coalesce("known", (F.col("count") > 0).cast("long")).alias("known"), F.coalesce("score", "word_score").alias("score"),
        "tokens", "doc_id", "bytes")
    return (joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("tokens").alias("n_tokens"),
                                      F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
                                      F.sum("score").alias("score"), F.max("bytes").alias("bytes"))
            .select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score",
                    (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte")))
