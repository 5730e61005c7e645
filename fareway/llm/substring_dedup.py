"""Remove passages that stand earlier in the corpus, by relative Lempel-Ziv factors.

The reference of a document is all text before it. Its index holds every window
of ``window`` words that may repeat, with the first document that has it. A
document is parsed into factors: the longest stretches whose windows all stand
in the same earlier document. A factor has at least ``window`` words, and each
window is looked up by itself, also across the boundary of two factors, so no
repeated passage is lost between them.

Most windows occur once. To keep them out of the shuffle, each window is
represented by its smallest run of a few words: equal windows have equal
smallest runs. Only windows whose smallest run occurs twice or more in the
corpus are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.rarity import measure_rarity
from fareway.llm.words import Words, mix, runs_of, slices, words_of

ANCHOR_WORDS = 6
BYTES_PER_SLOT = 8  # about four slots for each anchor


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbours, in steps that double."""
    done, step = values, 1
    while step < size:
        by = min(step, size - step)
        done = pick(done[:-by], done[by:])
        step += by
    return done


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each window, its anchor, and all places' anchors, one for each occurrence."""
    hashes, starts = runs_of(words, window)
    if not len(starts):
        return hashes, starts, hashes, hashes
    short = min(ANCHOR_WORDS, window)
    runs, places = runs_of(words, short)
    at = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    at[places] = runs
    least = _sliding(at, window - short + 1, np.minimum)
    anchors = least[starts]
    # A run is an anchor where it is the smallest of some window around it.
    reach = window - short
    valid = np.zeros(len(at) + reach, dtype=np.uint64)
    valid[starts + reach] = anchors
    most = _sliding(valid, reach + 1, np.maximum)
    occurrences = at[places][most[places] == at[places]]
    return hashes, starts, anchors, occurrences


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """Per document (``id``, ``text_hash``) its windows that stand earlier: lists of ``start`` and ``source``."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shared = rows.sparkSession.sparkContext.broadcast(
        measure_rarity(rows, lambda texts: mix(window_anchors(words_of(texts), window)[3]), size // BYTES_PER_SLOT))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            hashes, starts, anchors, _ = window_anchors(words, window)
            likely = shared.value.classes(mix(anchors)) > 0  # anchors are small hashes; mixed, they spread over all slots
            hashes, starts = hashes[likely], starts[likely]
            owners = np.searchsorted(words.bounds, starts, side="right") - 1
            # Within one document the first of equal windows is known at once.
            order = np.lexsort((starts, hashes, owners))
            same = np.zeros(len(order), dtype=bool)
            same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
            again = np.zeros(len(order), dtype=bool)
            again[order] = same
            take = pa.array(owners)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array((starts - words.bounds[owners]).astype(np.int32)),
                 batch.column("id").take(take), batch.column("text_hash").take(take), pa.array(again)],
                ["window", "start", "id", "text_hash", "again"])

    # What differs from row to row comes first, so that the rest compresses as one run in the shuffle.
    places = rows.mapInArrow(indexed, "window long, start int, id long, text_hash long, again boolean")
    first = places.groupBy("window").agg(F.min("id").alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = places.join(first, "window").where("source < id OR again")
    return earlier.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", F.least("source", "id").alias("source"))).alias("windows"))


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept`` (the words left, one space between) and ``factors``.

    A word goes if any window of ``window`` words around it stands earlier: in a
    document with a smaller id, or further up in the same one. Windows are
    judged on the input. ``factors`` lists the removed passages: ``start`` (a
    word's number from 0), ``words``, and the ``source`` document. A null text
    has no words; a null id counts as the largest. Rows with the same id don't
    count as earlier than each other. Further columns are left out.
    """
    largest = (1 << 63) - 1
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(largest)).alias("id"),
                       body.alias("text"), F.xxhash64(body).alias("text_hash"))
    joined = rows.join(repeated_windows(rows, window), ["id", "text_hash"], "left").select("id", "text", "windows")
    factor = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("source", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            words = words_of(batch.column("text"))
            windows = batch.column("windows")
            raw = batch.column("text").to_pylist()
            for i, body in enumerate(raw):
                low, high = words.bounds[i], words.bounds[i + 1]
                found = windows[i].values
                if found is None:
                    out.append((high - low, 0, " ".join(_split(body)), []))
                    continue
                starts, sources = (found.field(k).to_numpy() for k in range(2))
                order = np.argsort(starts)
                factors = _factors(starts[order], sources[order], window)
                gone = np.zeros(high - low + 1, dtype=np.int64)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
                kept = np.cumsum(gone)[:-1] == 0
                left = " ".join(w for w, k in zip(_split(body), kept) if k) if kept.any() else ""
                out.append((high - low, int((~kept).sum()), left, factors))
            n_words, n_removed, left, factors = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(left, pa.string()), pa.array(factors, pa.list_(factor))],
                ["id", "n_words", "n_removed", "kept", "factors"])

    done = joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept string, "
                                  "factors array<struct<start: long, words: long, source: long>>")
    return done.select(F.when(F.col("id") != largest, F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept", "factors")


_WHITE = {c: " " for c in range(0x09, 0x0E)}


def _split(text: str) -> list[str]:
    """Words between ASCII white space only; other spaces belong to words."""
    return [w for w in text.translate(_WHITE).split(" ") if w]


def _factors(starts: np.ndarray, sources: np.ndarray, window: int) -> list[dict]:
    """Longest stretches of neighbouring windows from one source."""
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(sources) != 0)) + 1
    firsts, lasts = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(starts)]]) - 1
    return [{"start": int(starts[a]), "words": int(starts[b] - starts[a]) + window, "source": int(sources[a])}
            for a, b in zip(firsts, lasts)]
