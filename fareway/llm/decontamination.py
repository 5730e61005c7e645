"""Find benchmark items, also edited ones, in documents.

Item-sized windows of a document are compared with the items by edit distance
in words. A random walk over the words (the CGK embedding) turns edit distance
into Hamming distance: at every step it writes a word, then moves on or stays
by a coin that depends on step and word. A window and an item whose walks wrote
the same words at a few sampled steps are candidates. Several walks with samples
of their own miss few pairs, and an exact alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import mix, runs_of, slices, words_of

# Words are letters, digits and all beyond ASCII.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
WALKS = 32
SAMPLED = 2  # steps of a walk that make its key
DEPTH = 0.75  # of a window's size: the steps to sample from, as fewer edits stand before early ones
GROWTH = 1.15  # between sizes of windows
BLOCK_ITEMS = 50_000
WINDOWS = 4096  # walked at a time
PLACES = 1 << 20  # candidates at a time


def window_size(length: int) -> int:
    """The largest window, of sizes about ``GROWTH`` apart, that an item of so many words fills."""
    size = 1
    while (longer := max(size + 1, int(size * GROWTH))) <= length:
        size = longer
    return size


class Benchmark:
    """Items indexed by the sampled words of their walks."""

    def __init__(self, ids: list, texts: pa.Array, edits: float):
        words = words_of(texts, lower=True, separators=SEPARATORS)
        self.ids = ids
        self.items = np.split(words.hashes, words.bounds[1:-1])
        self.lengths = np.diff(words.bounds)
        self.most = (edits * self.lengths + 1e-9).astype(np.int64)
        self.vocabularies = [set(i.tolist()) for i in self.items]
        self.pairs = np.unique(runs_of(words, 2)[0])
        sizes = np.array([window_size(n) if n else 0 for n in self.lengths.tolist()], dtype=np.int64)
        # An edit breaks two word pairs at most. Pairs of one word repeated don't count: junk is full of them.
        self.least_pairs = np.array([int((np.diff(i[:n]) != 0).sum()) for i, n in zip(self.items, sizes)], dtype=np.int64) - 2 * self.most
        self.index = {}
        for size in sorted(set(sizes[sizes > 0].tolist())):
            own = np.flatnonzero(sizes == size)
            keys = walk_keys(np.stack([self.items[i][:size] for i in own]))
            order = np.argsort(keys, axis=1, kind="stable")
            self.index[size] = (np.take_along_axis(keys, order, axis=1), own[order])

    def hits(self, texts: pa.Array) -> list[list[dict]]:
        """Per text the items that it holds: where, and with how many edits."""
        found: list[dict] = [{} for _ in range(len(texts))]
        words = words_of(texts, lower=True, separators=SEPARATORS)
        runs, places = runs_of(words, 2)
        known = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        if len(runs) and len(self.pairs):
            near = np.minimum(np.searchsorted(self.pairs, runs), len(self.pairs) - 1)
            known[places + 1] = (self.pairs[near] == runs) & (words.hashes[places] != words.hashes[places + 1])
        known = np.cumsum(known)
        for size, (keys, items) in self.index.items():
            self._search(words, known, size, keys, items, found)
        return [sorted(f.values(), key=lambda h: (h["start"], h["item"])) for f in found]

    def _search(self, words, known, size, keys, items, found) -> None:
        """Walk the windows with enough word pairs of the benchmark; align those with an item's key.

        A text may end before its window does, by as many words as an item may lack.
        """
        own = items[0]
        n = len(words.hashes)
        ends = np.minimum(np.arange(n) + size, n)
        starts = np.flatnonzero(known[ends] - known[:n] >= self.least_pairs[own].min())
        owners = np.searchsorted(words.bounds, starts, side="right") - 1
        ends = np.minimum(starts + size, words.bounds[owners + 1])
        fit = ends - starts >= size - self.most[own].max()
        starts, ends, owners = starts[fit], ends[fit], owners[fit]
        shared = known[ends] - known[starts]
        kept = []
        for begin in range(0, len(starts), WINDOWS):
            part = slice(begin, begin + WINDOWS)
            at = starts[part, None] + np.arange(size)
            windows = np.where(at < ends[part, None], words.hashes[np.minimum(at, n - 1)], np.uint64(0))
            for own_keys, own_items, row in zip(keys, items, walk_keys(windows)):
                low = np.searchsorted(own_keys, row, side="left")
                for window, entry in _entries(low, np.searchsorted(own_keys, row, side="right")):
                    item, window = own_items[entry], window + begin
                    near = shared[window] >= self.least_pairs[item]
                    kept.append(np.stack([owners[window[near]], item[near], starts[window[near]]]))
        if kept:
            owner, item, start = np.unique(np.concatenate(kept, axis=1), axis=1)
            # Windows of one item close together are compared once.
            apart = (np.diff(owner) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.most[item[1:]])
            firsts = np.flatnonzero(np.append(True, apart)[:len(owner)])
            lasts = np.flatnonzero(np.append(apart, True)[:len(owner)])
            for o, i, a, b in zip(owner[firsts].tolist(), item[firsts].tolist(), start[firsts].tolist(), start[lasts].tolist()):
                self._align(words, o, i, a, b, found[o])

    def _align(self, words, owner: int, item: int, first: int, last: int, found: dict) -> None:
        """Compare an item with the text around the places ``first`` to ``last``, where it may begin."""
        wanted, most, before = self.items[item], int(self.most[item]), found.get(item)
        if before and before["edits"] == 0:
            return
        low = max(int(words.bounds[owner]), first - most)
        high = min(int(words.bounds[owner + 1]), last + len(wanted) + most)
        known = self.vocabularies[item]
        if len(known.intersection(words.hashes[low:high].tolist())) < len(known) - most:
            return  # each edit takes one word away at most
        edits, begin, end = best_alignment(wanted, words.hashes[low:high])
        if edits <= most and (not before or edits < before["edits"]):
            found[item] = {"item": self.ids[item], "start": low + begin - int(words.bounds[owner]), "words": end - begin,
                           "edits": edits}


def _entries(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All numbers from ``low`` up to ``high`` of each window, with the window's number, in parts of bounded size."""
    windows = np.flatnonzero(high > low)
    low, sizes = low[windows], (high - low)[windows]
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(windows):
        done = ends[begin] - sizes[begin]
        end = max(begin + 1, int(np.searchsorted(ends, done + PLACES, side="right")))
        part = slice(begin, end)
        within = np.arange(ends[end - 1] - done) - np.repeat(ends[part] - sizes[part] - done, sizes[part])
        yield np.repeat(windows[part], sizes[part]), np.repeat(low[part], sizes[part]) + within
        begin = end


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """For each walk, a key of each window (a row of word hashes, 0 past its end) from the words written at sampled steps."""
    n, size = windows.shape
    ended = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1).ravel()
    first = np.arange(n) * (size + 1)
    last = first + size
    out = np.zeros((WALKS, n), dtype=np.uint64)
    for walk in range(WALKS):
        random = np.random.default_rng(walk)
        sampled = set(random.choice(int(DEPTH * size) + 1, min(SAMPLED, size), replace=False).tolist())
        coins = random.integers(1, 1 << 63, size + 1, dtype=np.uint64) | np.uint64(1)
        at = first.copy()
        for step in range(max(sampled) + 1):
            word = ended.take(at)
            if step in sampled:
                out[walk] = mix(out[walk] + word + np.uint64(step + 1))
            at += ((word * coins[step]) >> np.uint64(63)).view(np.int64)
            np.minimum(at, last, out=at)
    return out


def best_alignment(wanted: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edits that turn some stretch of the text into the wanted words, and that stretch."""
    n = len(text)
    steps = np.arange(n + 1)
    costs, begins = np.zeros(n + 1, dtype=np.int64), steps.copy()
    for i, word in enumerate(wanted, 1):
        change = np.concatenate([[i], costs[:-1] + (text != word)])
        moved = np.concatenate([[0], begins[:-1]])
        drop = costs + 1
        best, origin = np.where(change <= drop, change, drop), np.where(change <= drop, moved, begins)
        # A word of the text may be left out: the least cost so far, plus one for each step since.
        slack = best - steps
        least = np.minimum.accumulate(slack)
        source = np.maximum.accumulate(np.where(slack == least, steps, 0))
        costs, begins = least + steps, origin[source]
    end = int(np.argmin(costs))
    return int(costs[end]), int(begins[end]), end


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents with ``leaks``: benchmark items in their text, with up to ``edits`` edits per word of the item.

    Each leak has ``item``, ``start`` and ``words`` (its place, in words) and
    ``edits``. Words ignore case and punctuation; an item without words is in no
    text. Items are sent to all tasks in blocks of about ``block_items``; a larger
    benchmark takes several passes. A null text has no leaks, and an empty table
    gives no rows. An input column named ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    blocks = -(-items.count() // block_items)
    kept = [c for c in docs.columns if c.lower() != "leaks"]
    marked = docs.select([F.col(f"`{c}`") for c in kept]).withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        marked = _marked(marked, Benchmark(table.column("item").to_pylist(), table.column("text").combine_chunks(), edits), text)
    return marked


LEAKS = "array<struct<item: bigint, start: int, words: int, edits: int>>"
_LEAK = pa.struct([("item", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("edits", pa.int32())])


def _marked(docs: DataFrame, items: Benchmark, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = shared.value.hits(batch.column(text))
            known = batch.column("leaks").to_pylist()
            leaks = [k + [{n: h[n] for n in ("item", "start", "words", "edits")} for h in f] for k, f in zip(known, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, pa.list_(_LEAK))], batch.schema.names)

    return docs.mapInArrow(searched, docs.schema)
