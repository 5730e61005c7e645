"""Group words with their spelling variants: words that one edit turns into each other.

A word is a point whose coordinates say how often it has each letter. One edit
moves the point by two steps at most: a replaced letter takes one away and adds
another, an inserted one only adds. K-d trees, one for each word length, divide
the points into boxes. A search passes over all boxes that the steps left can't
reach, and the words in the others are compared letter by letter.

The upper part of the trees is made from a sample and deals the words to tasks;
each task builds the lower part for its own box. The sample only decides how
even the boxes are: every word is in one box and searched for in all boxes near
it. Boxes that come out too large are cut into blocks, and each is searched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.stored import stored

SAMPLE_WORDS = 200_000
BOX_WORDS = 1 << 15
LEAF_WORDS = 48
COUNTED_WORDS = 1 << 18  # held by a task before it passes their counts on
PAIRS_AT_ONCE = 1 << 22
AXES = 32

# In Latin-1, each letter is one byte. All other characters become blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Each letter from a to z has an axis of its own; the others share the last six.
_AXIS = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def letter_runs(text: str) -> list[bytes]:
    """The longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1, with A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Words (:func:`letter_runs`) of ``shortest`` letters or more with ``n``, how often they occur, if ``least`` times."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(letter_runs(body.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on(counts)
                    counts = Counter()
        yield passed_on(counts)

    def passed_on(counts: Counter) -> pa.RecordBatch:
        long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    return (docs.select(F.col(f"`{text}`")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def as_matrix(words: list[bytes]) -> np.ndarray:
    """Words of one length, a row of letters each."""
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """The points: per word how many letters fall on each axis."""
    places = _AXIS[letters] + np.arange(len(letters))[:, None] * AXES
    return np.bincount(places.ravel(), minlength=len(letters) * AXES).reshape(-1, AXES).astype(np.int32)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The axis, and its last value on the lower side, that cut the points most evenly; None if all are equal."""
    best = None
    for axis in np.flatnonzero(points.min(axis=0) < points.max(axis=0)):
        upto = np.cumsum(np.bincount(points[:, axis]))[:-1]
        at = int(np.argmin(np.abs(upto * 2 - len(points))))
        uneven = abs(int(upto[at]) * 2 - len(points))
        if 0 < upto[at] < len(points) and (best is None or uneven < best[0]):
            best = (uneven, int(axis), at)
    return best and best[1:]


class Boxes:
    """The upper part of a k-d tree: cuts down to boxes numbered from ``first``."""

    def __init__(self, points: np.ndarray, most: float, first: int):
        cut = best_cut(points) if len(points) > most else None
        self.first, self.size, self.cut = first, 1, cut
        if cut:
            low = points[:, cut[0]] <= cut[1]
            self.low = Boxes(points[low], most, first)
            self.high = Boxes(points[~low], most, first + self.low.size)
            self.size = self.low.size + self.high.size

    def reach(self, points: np.ndarray, rows: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the ``rows`` that reach it by at most ``more`` added and ``less`` removed letters."""
        if not len(rows):
            return
        if not self.cut:
            yield self.first, rows
            return
        for side, *near in divide(points, self.cut, rows, more, less):
            yield from (self.low if side == 0 else self.high).reach(points, *near)


def divide(points: np.ndarray, cut: tuple[int, int], rows: np.ndarray, more: np.ndarray, less: np.ndarray):
    """For both sides of a cut, the rows whose searches go there, and the letters that each may still add or remove."""
    value = points[rows, cut[0]]
    into_low, into_high = (value == cut[1] + 1) & less, (value == cut[1]) & more
    low, high = (value <= cut[1]) | into_low, (value > cut[1]) | into_high
    yield 0, rows[low], more[low], (less & ~into_low)[low]
    yield 1, rows[high], (more & ~into_high)[high], less[high]


def _signature(points: np.ndarray) -> np.ndarray:
    """Two bits for each axis: whether it has a letter, and another. Words differ by as many letters at least as bits."""
    bits = np.concatenate([points >= 1, points >= 2], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Row by row, whether one replaced letter, or one inserted into ``words``, gives the other word."""
    length = words.shape[1]
    differ = words != others[:, :length]
    if others.shape[1] == length:
        return differ.sum(axis=1) == 1
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return ((words == others[:, 1:]) | (np.arange(length) < first[:, None])).all(axis=1)


def near_pairs(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a row of ``words``, a row of ``others``) one edit apart; others are as long, or longer by one."""
    points, boxes = letter_counts(words), letter_counts(others)
    marks, other_marks = _signature(points), _signature(boxes)
    steps = 1 if others.shape[1] > words.shape[1] else 2
    everyone, may = np.arange(len(words)), np.ones(len(words), dtype=bool)
    open_, found = [(np.arange(len(others)), everyone, may, may & (steps == 2))], [np.zeros((2, 0), dtype=np.int64)]
    while open_:
        inside, rows, more, less = open_.pop()
        if not len(rows) or not len(inside):
            continue
        cut = best_cut(boxes[inside]) if len(inside) > LEAF_WORDS else None
        if cut:
            low = boxes[inside, cut[0]] <= cut[1]
            open_ += [(inside[low] if side == 0 else inside[~low], *near) for side, *near in divide(points, cut, rows, more, less)]
            continue
        at_once = max(1, PAIRS_AT_ONCE // len(inside))
        for begin in range(0, len(rows), at_once):
            some = rows[begin:begin + at_once]
            row, other = np.nonzero(np.bitwise_count(marks[some][:, None] ^ other_marks[inside][None, :]) <= steps)
            row, other = some[row], inside[other]
            by = max(1, PAIRS_AT_ONCE * 4 // others.shape[1])
            for part in range(0, len(row), by):
                a, b = row[part:part + by], other[part:part + by]
                near = one_edit_apart(words[a], others[b])
                found.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(found, axis=1))


_NEAR = "word string, n_near long, near string, near_n long"


def _best_near(words: list[bytes], others: list[bytes], counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Per word of the pairs: how many others are near it, and the most frequent of them."""
    owner, other = pairs
    rank = np.empty(len(others), dtype=np.int64)
    rank[np.argsort(np.array(others, dtype=object), kind="stable")] = np.arange(len(others))
    order = np.lexsort((rank[other], -counts[other], owner))
    owner, other = owner[order], other[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    sizes = np.diff(np.append(first, len(owner)))
    return pa.table({"word": pa.array([words[i].decode("latin-1") for i in owner[first]], pa.string()), "n_near": pa.array(sizes, pa.int64()),
                     "near": pa.array([others[i].decode("latin-1") for i in other[first]], pa.string()), "near_n": pa.array(counts[other[first]], pa.int64())})


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, box_words: int = BOX_WORDS) -> DataFrame:
    """Per word (``word``, ``n``) that has near ones: parts of their number ``n_near``, and in each part the most frequent."""
    spark = words.sparkSession
    total = words.count()
    share = min(1.0, sample_words / max(total, 1))
    dealt = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    lengths = {}
    for word in words.where(dealt).select("word").toArrow().column("word").to_pylist():
        lengths.setdefault(len(word), []).append(word.encode("latin-1"))
    trees, boxes = {}, 0
    for length, sampled in sorted(lengths.items()):
        trees[length] = Boxes(letter_counts(as_matrix(sampled)), box_words * share, boxes)
        boxes += trees[length].size
    shared = spark.sparkContext.broadcast((trees, boxes))

    def by_length(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            listed, lengths = [w.encode("latin-1") for w in batch.column("word").to_pylist()], {}
            for i, word in enumerate(listed):
                lengths.setdefault(len(word), []).append(i)
            for length, rows in lengths.items():
                yield length, batch.take(pa.array(rows)), letter_counts(as_matrix([listed[i] for i in rows]))

    def tree_of(length: int) -> Boxes:
        """Lengths that the sample lacks have a box each, numbered from the end of the others."""
        trees, boxes = shared.value
        return trees.get(length) or Boxes(np.zeros((0, AXES)), 1, boxes + length)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch, points in by_length(batches):
            rows, none = np.arange(len(points)), np.zeros(len(points), dtype=bool)
            for box, inside in tree_of(length).reach(points, rows, none, none):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(inside), box)), *batch.take(pa.array(inside)).columns], ["box", "word", "n"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch, points in by_length(batches):
            rows, may = np.arange(len(points)), np.ones(len(points), dtype=bool)
            for longer in (0, 1):
                for box, near in tree_of(length + longer).reach(points, rows, may, may & (longer == 0)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), box)), *batch.take(pa.array(near)).columns], ["box", "word", "n"])

    owned = stored(words.select("word", "n").mapInArrow(placed, "box long, word string, n long"))
    # Only boxes that the sample left too large are listed; each is cut into blocks, and searches go to all of them.
    large = stored(owned.groupBy("box").count().where(F.col("count") > 2 * box_words)
                   .select("box", F.ceil(F.col("count") / box_words).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    owned = owned.join(large, "box", "left").select("box", block.alias("block"), F.lit(True).alias("owned"), "word", "n")
    wanted = (words.select("word", "n").mapInArrow(searched, "box long, word string, n long").join(large, "box", "left")
              .select("box", blocks.alias("block"), F.lit(False).alias("owned"), "word", "n"))

    def compared(group: pa.Table) -> pa.Table:
        inside = group.column("owned").to_numpy()
        listed = np.array([w.encode("latin-1") for w in group.column("word").to_pylist()], dtype=object)
        counts = group.column("n").to_numpy()
        others, other_counts, out = listed[inside].tolist(), counts[inside], []
        words, counts = listed[~inside], counts[~inside]
        if others:
            lengths = np.array([len(w) for w in words], dtype=np.int64)
            for length in np.unique(lengths).tolist():
                some, some_counts = words[lengths == length].tolist(), counts[lengths == length]
                pairs = near_pairs(as_matrix(some), as_matrix(others))
                out.append(_best_near(some, others, other_counts, pairs))
                if length < len(others[0]):
                    out.append(_best_near(others, some, some_counts, pairs[::-1]))
        return pa.concat_tables(out) if out else _best_near([], [], np.zeros(0, np.int64), (np.zeros(0, np.int64),) * 2)

    return owned.unionByName(wanted).groupBy("box", "block").applyInArrow(compared, _NEAR)


def follow_forms(forms: DataFrame) -> DataFrame:
    """Per ``word`` with a ``form`` also ``root``, where its forms end. Each round doubles the steps taken."""
    found = stored(forms.select("word", "form", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while found.where("moved").head(1):
        after = found.select(F.col("word").alias("at"), F.col("root").alias("next"))
        found = stored(found.join(after, F.col("root") == F.col("at"), "left")
                       .select("word", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return found.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, times: int = 2,
                      box_words: int = BOX_WORDS) -> DataFrame:
    """Per word of the texts: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased)
    with at least ``shortest`` letters that occur ``least`` times or more,
    ``n`` times in all. ``n_near`` words are one inserted, deleted or replaced
    letter away. The most frequent of them (the first in code-point order, if
    several are) is the word's ``form`` if it occurs ``times`` as often as the word
    or more, else null; ``times`` is above 1, so forms never lead back. ``root`` is
    where the forms end, the word itself if it has none. A null text has no
    words; other columns don't matter. Tables without such words give no rows.
    """
    words = stored(count_words(docs, text, shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(words, box_words=box_words).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    joined = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                             F.when(-F.col("best.minus") >= F.col("n") * times, F.col("best")).alias("best")))
    forms = follow_forms(joined.where("best IS NOT NULL").select("word", F.col("best.near").alias("form")))
    return joined.join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                      (-F.col("best.minus")).alias("form_n"))
