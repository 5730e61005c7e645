"""Exact token counts of texts of any length.

A SentencePiece BPE encoder slows down and takes more memory as a text grows,
so a long text is encoded in overlapping chunks. In each overlap the two
encodings are spliced at a token boundary that both have and that is proven
stable: no piece of the vocabulary holds the two characters around it side by
side, so no merge can ever cross it, and the tokens on either side do not
depend on the other. If an overlap has no such boundary, it is widened, in the
end to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fareway.llm.words import slices

CHUNK_BYTES = 1000
OVERLAP_BYTES = 48
SPACE_MARK = "▁"


class ChunkedCounter:
    """Counts tokens as ``SentencePieceProcessor.encode`` of the whole text would."""

    def __init__(self, model_file: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.chunk_bytes, self.overlap_bytes = chunk_bytes, overlap_bytes
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        surfaces = [p.piece.replace(SPACE_MARK, " ") for p in model.pieces]
        self.lengths = [1 if p.type == kinds.BYTE else len(s.encode()) for p, s in zip(model.pieces, surfaces)]
        self.joined = {s[i:i + 2] for s in surfaces for i in range(len(s) - 1)}
        spec = model.normalizer_spec
        # Chunks can only be spliced if the encoder takes characters as they are and merges pairs.
        self.can_splice = (model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
                           and spec.name == "identity" and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
                           and not model.trainer_spec.treat_whitespace_as_suffix
                           and not any(p.type == kinds.USER_DEFINED for p in model.pieces))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts, open_texts, overlap = [0] * len(texts), list(range(len(texts))), self.overlap_bytes
        raws = [t.encode("utf-8") for t in texts]
        while open_texts:
            cuts = [self._cuts(raws[i], overlap) for i in open_texts]
            tokens = self.encoder.encode([raws[i][a:b].decode() for i, c in zip(open_texts, cuts) for a, b in c], num_threads=1)
            left, at = [], 0
            for i, c in zip(open_texts, cuts):
                found = self._spliced(raws[i], c, tokens[at:at + len(c)])
                at += len(c)
                if found is None:
                    left.append(i)
                else:
                    counts[i] = found
            open_texts, overlap = left, overlap * 4
        return counts

    def _cuts(self, raw: bytes, overlap: int) -> list[tuple[int, int]]:
        """Where chunks begin and end; one chunk if the text is short, if the overlap has
        outgrown many chunks, or if the text has the character that stands for a space in pieces."""
        size = self.chunk_bytes + overlap
        if len(raw) <= size or not self.can_splice or overlap > 64 * self.chunk_bytes or SPACE_MARK.encode() in raw:
            return [(0, len(raw))]
        cuts, begin = [], 0
        while True:
            end = _char_start(raw, min(begin + size, len(raw)))
            cuts.append((begin, end))
            if end == len(raw):
                return cuts
            begin = max(begin + 1, _char_start(raw, end - overlap))

    def _spliced(self, raw: bytes, cuts: list[tuple[int, int]], tokens: list[list[int]]) -> int | None:
        """Tokens of the whole text, or nothing if two chunks have no proven boundary in common."""
        total, lengths = len(tokens[0]), self.lengths
        for i in range(1, len(cuts)):
            begin, end = cuts[i][0], cuts[i - 1][1]
            ends, place = {}, begin - 1  # the encoder puts a space before each chunk
            for n, token in enumerate(tokens[i], 1):
                place += lengths[token]
                if place >= end:
                    break
                ends[place] = n
            place = end
            for n, token in enumerate(reversed(tokens[i - 1]), 1):
                place -= lengths[token]
                if place <= begin:
                    return None
                if place in ends and self._stable(raw, place):
                    total += len(tokens[i]) - ends[place] - n
                    break
        return total

    def _stable(self, raw: bytes, place: int) -> bool:
        left = raw[_char_start(raw, place - 1):place].decode("utf-8", "ignore")
        right = raw[place:place + 4].decode("utf-8", "ignore")
        return bool(left and right) and left[-1] + right[0] not in self.joined


def _char_start(raw: bytes, place: int) -> int:
    """The place itself or the start of the character that it splits."""
    while 0 < place < len(raw) and raw[place] & 0xC0 == 0x80:
        place -= 1
    return place


def count_tokens(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``model_file`` is a SentencePiece model that every executor can read at that
    path. No begin, end or other special tokens are added. A null text counts
    as empty: no bytes, no tokens. Repeated rows each give a row; further
    columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model_file)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counts = rows.mapInArrow(counted, f"doc_id {key}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
