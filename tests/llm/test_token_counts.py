"""Chunked token counts equal those of whole texts."""

from __future__ import annotations

import os

import pytest

from fareway.llm.token_counts import ChunkedCounter


def test_chunks_count_as_whole_texts():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    counter = ChunkedCounter(os.path.join(folder, "piece_bpe_32k.model"), chunk_bytes=100, overlap_bytes=8)
    texts = ["", "a" * 2000, " " * 3000, "some words and more " * 90, "日本語 " * 500, "▁ x" * 400, "\n\t a" * 600, "<s> </s>" * 99]
    assert counter.count(texts) == [len(t) for t in counter.encoder.encode(texts)]
