"""How often each token of a corpus occurs, roughly, in bounded memory.

Sending every token through a shuffle would cost more than the texts themselves.
Only rough classes are needed, so tokens are cut to a few bits more than it takes
to tell them apart, sorted, and sent as the gaps between them: about two bytes
each. Each range of tokens is counted in one place. What comes back are two
tables of at most ``2 ** MOST_BITS`` slots, however large the corpus is: which
tokens occur more than once, and how frequent the frequent ones are. A token may
share a slot with a more frequent one and then counts as that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareway.llm.words import slices

FREQUENT = 8  # a token that occurs more often is frequent
MOST_BITS = 30
SPARE_BITS = 6  # more bits of a token that are sent than its slot has
TOKENS_AT_ONCE = 1 << 21
TOKENS_PER_RANGE = 1 << 22


@dataclass
class Rarity:
    """``repeated`` has ``2 ** bits`` slots of a bit each; ``levels`` has 64 times fewer, of a byte each."""

    bits: int
    repeated: np.ndarray
    levels: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        """0 for tokens that occur once, 1 for rare ones, and above that the rounded logarithm of their number."""
        slots = (tokens >> np.uint64(64 - self.bits)).astype(np.int64)
        repeated = self.repeated[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        levels = self.levels[(tokens >> np.uint64(64 - self.bits - SPARE_BITS)).astype(np.int64) & (len(self.levels) - 1)]
        return np.where(repeated == 1, np.maximum(levels, 1), 0).astype(np.uint8)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then the next ones, and so on, as many as the largest needs."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(-1, n)
    return sum(plane.astype(np.uint64) << np.uint64(8 * i) for i, plane in enumerate(planes))


def measure_rarity(rows: DataFrame, tokens_of: Callable[[pa.Array], np.ndarray], total: int) -> Rarity:
    """Classes of the tokens that ``tokens_of`` finds in the ``text`` of ``rows``, about ``total`` in all: 64-bit hashes, repeats included."""
    bits = min(MOST_BITS, max(12, int(total).bit_length()))
    ranges = max(0, (int(total) // TOKENS_PER_RANGE).bit_length())
    sent = bits + SPARE_BITS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            held.append(tokens_of(batch.column("text")))
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE:
                yield passed_on(held)
                held, size = [], 0
        yield passed_on(held)

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate([*held, np.zeros(0, np.uint64)]) >> np.uint64(64 - sent)
        tokens, counts = np.unique(tokens, return_counts=True)
        part = (tokens >> np.uint64(sent - ranges)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(part))
        gaps = [np.diff(tokens[a:b], prepend=np.uint64(0)) for a, b in zip(starts, ends)]
        return pa.RecordBatch.from_arrays(
            [pa.array(part[starts].astype(np.int32)), pa.array((ends - starts).astype(np.int64)), pa.array(list(map(_packed, gaps)), pa.binary()),
             pa.array([_packed(counts[a:b] - 1) for a, b in zip(starts, ends)], pa.binary())], ["part", "n", "gaps", "more"])

    def merged(group: pa.Table) -> pa.Table:
        tokens, counts = [], []
        for n, gaps, more in zip(*(group.column(c).to_pylist() for c in ("n", "gaps", "more"))):
            tokens.append(np.cumsum(_unpacked(gaps, n), dtype=np.uint64))
            counts.append(_unpacked(more, n).astype(np.int64) + 1)
        tokens, counts = np.concatenate(tokens), np.concatenate(counts)
        order = np.argsort(tokens)
        tokens, counts = tokens[order], counts[order]
        first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        tokens, counts = tokens[first], np.add.reduceat(counts, first)
        repeated = np.zeros(1 << (bits - ranges), dtype=np.uint8)
        repeated[(tokens[counts > 1] >> np.uint64(SPARE_BITS)).astype(np.int64) & (len(repeated) - 1)] = 1
        often = counts > FREQUENT
        found = np.stack([tokens[often].astype(np.int64), np.log2(counts[often]).astype(np.int64)])
        return pa.table({"part": group.column("part")[:1], "repeated": pa.array([np.packbits(repeated, bitorder="little").tobytes()]),
                         "frequent": pa.array([found.tobytes()])})

    kinds = "part int, n long, gaps binary, more binary"
    table = (rows.select("text").mapInArrow(counted, kinds).groupBy("part")
             .applyInArrow(merged, "part int, repeated binary, frequent binary").toArrow())
    repeated, levels = np.zeros(1 << max(0, bits - 3), dtype=np.uint8), np.zeros(1 << (bits - SPARE_BITS), dtype=np.uint8)
    size = len(repeated) >> ranges
    for part, own, frequent in zip(*(column.to_pylist() for column in table.columns)):
        repeated[part * size:(part + 1) * size] = np.frombuffer(own, dtype=np.uint8)
        tokens, level = np.frombuffer(frequent, dtype=np.int64).reshape(2, -1)
        np.maximum.at(levels, tokens & (len(levels) - 1), level.astype(np.uint8))
    return Rarity(bits, repeated, levels)
