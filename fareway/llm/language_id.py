"""Predict the language of texts.

A text is the average of embeddings of its subwords: runs of a few bytes,
hashed into a table of fixed size. A linear softmax reads the language off that
average. Both are trained together by stochastic gradient descent in numpy, on
a bounded sample of labelled documents whose subword counts Spark gathers.
Confidence is calibrated on a part of the sample that training does not see,
so that a prediction with score 0.9 is right about nine times in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import slices, utf8_buffer

UNKNOWN = "und"
SUBWORD_LENGTHS = (2, 4)
TABLE_BITS = 16
SUMMED_AT_ONCE = 1 << 18  # subwords whose scores are in memory together

_SPACE = 32
# A-Z as a-z; everything in ASCII that is no letter as one space.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else _SPACE for c in range(256)],
                    dtype=np.uint32)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of subword: the hashed subwords of all texts, and where each text's begin and end."""
    raw, at = utf8_buffer(texts)
    codes = _LETTERS[raw]
    for length in SUBWORD_LENGTHS:
        n = max(0, len(codes) - length + 1)
        hashed = np.zeros(n, dtype=np.uint32)
        for j in range(length):
            hashed = hashed * np.uint32(0x01000193) + codes[j:j + n]
        hashed = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
        yield hashed, np.stack([np.minimum(at[:-1], n), np.clip(at[1:] - length + 1, np.minimum(at[:-1], n), n)])


@dataclass
class LanguageModel:
    """``scores``: per subword and language, its embedding times the softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the language's number and its calibrated probability; 0 and 0 if no language was learned."""
        if not self.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts))
        for hashed, (begin, end) in subwords(texts):
            for low in range(0, len(hashed), SUMMED_AT_ONCE):
                part = self.scores[hashed[low:low + SUMMED_AT_ONCE]]
                first, last = np.clip(begin - low, 0, len(part)), np.clip(end - low, 0, len(part))
                filled = np.flatnonzero(last > first)
                if len(filled):
                    edges = np.stack([first[filled], last[filled]], axis=1).ravel()
                    padded = np.concatenate([part, np.zeros((1, part.shape[1]), part.dtype)])
                    total[filled] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
            seen += end - begin
        logits = total / np.maximum(seen, 1)[:, None] + self.bias
        chance = _softmax(logits / self.temperature)
        return chance.argmax(axis=1), chance.max(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _sample(docs: DataFrame, per_language: int) -> pa.Table:
    """Languages and subword counts of about ``per_language`` documents of each language, spread by their ids."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(dealt < share[F.col("lang")] if counts else F.lit(False)).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts = [[] for _ in range(len(batch))]
            for hashed, (begin, end) in subwords(batch.column("text")):
                for i, part in enumerate(parts):
                    part.append(hashed[begin[i]:end[i]])
            pairs = [np.unique(np.concatenate(p), return_counts=True) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([k.astype(np.int32) for k, _ in pairs], pa.list_(pa.int32())),
                 pa.array([(c / max(1, c.sum())).astype(np.float32) for _, c in pairs], pa.list_(pa.float32()))],
                ["lang", "subwords", "shares"])

    return chosen.mapInArrow(counted, "lang string, subwords array<int>, shares array<float>").toArrow()


def train_language_model(docs: DataFrame, per_language: int = 800, width: int = 16, epochs: int = 6,
                         rate: float = 20.0, seed: int = 7, doc_id: str = "doc_id", text: str = "text",
                         lang: str = "lang") -> LanguageModel:
    """Learn from about ``per_language`` documents of each language; that bounds what the driver gets.

    Without any document that has a text and a language, the model tells none.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    model = _fit(_sample(named, per_language), width, epochs, rate, seed)
    pa.default_memory_pool().release_unused()  # what the sample took stays with the driver otherwise
    return model


def _fit(table: pa.Table, width: int, epochs: int, rate: float, seed: int) -> LanguageModel:
    """Train on sampled subword counts and calibrate on a part that training does not see."""
    table = table.sort_by("lang")
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    labels = np.searchsorted(languages, names)
    subword_lists, share_lists = (table.column(c).combine_chunks() for c in ("subwords", "shares"))
    del table
    cuts = subword_lists.offsets.to_numpy()
    keys, shares = subword_lists.values.to_numpy(), share_lists.values.to_numpy()
    rows = [(keys[a:b], shares[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held = order[:len(rows) // 5]
    learned = order[len(rows) // 5:] if len(rows) >= 10 else order
    embeddings = (random.standard_normal((1 << TABLE_BITS, width)) / width).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += random.standard_normal(weights.shape).astype(np.float32) * 0.1
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learned):
            keys, shares = rows[i]
            mean = shares @ embeddings[keys]
            error = _softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= 0.05 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            embeddings[keys] -= step * shares[:, None] * back
    scores = embeddings @ weights
    model = LanguageModel([str(x) for x in languages], scores, bias, 1.0)
    checked = held if len(held) else learned
    logits = np.array([rows[i][1] @ scores[rows[i][0]] + bias for i in checked])
    # Calibration: the temperature at which the true languages of unseen documents are likeliest.
    heats = np.geomspace(0.05, 20, 60)
    chances = [np.log(_softmax(logits / t)[np.arange(len(checked)), labels[checked]] + 1e-9).mean() for t in heats]
    model.temperature = float(heats[int(np.argmax(chances))])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
                       least_score: float = 0.0) -> DataFrame:
    """Per document ``lang_pred`` and ``score``, the calibrated probability that it is right.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter,
    and ``und`` with the score kept where that is under ``least_score``. Repeated
    rows each give a row; further columns are left out. An empty table gives no rows.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.when(has_letter, F.col(text)).alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in slices(batches, "text"):
            best, score = known.predict(batch.column("text"))
            empty = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            best[empty | (score < least_score)] = len(known.languages)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.where(empty, 0.0, score))],
                ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predicted, f"doc_id {key}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language is told with ``least_score`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(shared.value.predict(batch.column(text))[1] >= least_score))

    return docs.where(F.col(text).rlike(r"\p{L}")).mapInArrow(kept, docs.schema)
