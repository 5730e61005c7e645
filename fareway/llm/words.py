"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive as Arrow batches. A slice of a batch is one UTF-8 buffer, so words
are found and hashed for all its documents together, without a Python object
per word. Two different words share a hash with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return powers(_BASE), powers(_BASE_INVERSE)


class Words:
    """The words of some texts: ``hashes`` of all, ``bounds[i]:bounds[i + 1]`` are text i's."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.hashes, self.bounds, self.starts, self.ends = hashes, bounds, starts, ends

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words_of(texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Words are the longest runs of bytes that are not separators; with ``lower``, A-Z count as a-z."""
    raw, at = utf8_buffer(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none)
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    inside = in_word[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = max(SLICE_BYTES, 1 << int(len(raw)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[raw] * up[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends)


def runs_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``length`` words within a text, and the place of its first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        total += words.hashes[j:j + n] * np.uint64(pow(_STEP, j + 1, 1 << 64))
    owners = words.owners()
    places = np.flatnonzero(owners[:n] == owners[length - 1:])
    return mix(total[places]), places


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Per text, its sorted distinct runs of ``length`` words; a shorter text is one run, none if empty."""
    runs, places = runs_of(words, length)
    cuts = np.searchsorted(places, words.bounds)
    out = []
    for i in range(len(words)):
        low, high = words.bounds[i], words.bounds[i + 1]
        if high - low >= length:
            out.append(np.unique(runs[cuts[i]:cuts[i + 1]]))
        elif high > low:
            steps = np.array([pow(_STEP, j + 1, 1 << 64) for j in range(high - low)], dtype=np.uint64)
            out.append(mix((words.hashes[low:high] * steps).sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that a slice's texts have about ``most`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset:lengths.offset + len(lengths) + 1]
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
