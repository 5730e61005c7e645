"""Spelling variants against brute force over all pairs. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fareway.llm.spelling import as_matrix, near_pairs, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict:
    counts = Counter(w.translate(LOWER) for t in texts for w in RUN.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    forms = {}
    for w in counts:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return out


def made_up_texts(seed: int, letters: str, n: int) -> list[str | None]:
    draw = random.Random(seed)
    stems = ["".join(draw.choices(letters, k=draw.randrange(4, 9))) for _ in range(n)]
    texts = []
    for _ in range(n):
        words = []
        for stem in draw.choices(stems, [1 / (i + 1) for i in range(n)], k=60):
            at = draw.randrange(len(stem))
            words.append(draw.choice([stem, stem, stem.title(), stem[:at] + stem[at + 1:], stem[:at] + draw.choice(letters) + stem[at:]]))
        texts.append(draw.choice([" ", ", ", "1", "一"]).join(words))
    return texts + [None, "", "x" * 5000 + " " + "x" * 4999, "12 34"] + ["x" * 5000 + " y"] * 3 + ["x" * 4999] * 7


@pytest.mark.parametrize("letters, box_words", [("abcé", 1 << 15), ("aàÀbÿ×", 40), ("abcdefgh", 10)])
def test_variants_equal_brute_force(spark, letters, box_words):
    texts = made_up_texts(len(letters) + box_words, letters, 150)
    found = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n long"), box_words=box_words).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected(texts)
    assert len(found) > 100


def test_pairs_of_words_with_the_same_letters():
    draw = random.Random(2)
    words = sorted({"".join(draw.sample("aaabbc", 6)) for _ in range(300)} | {"".join(draw.choices("abc", k=6)) for _ in range(300)})
    longer = sorted({"".join(draw.choices("abc", k=7)) for _ in range(400)})
    for others in (words, longer):
        rows, places = near_pairs(as_matrix([w.encode() for w in words]), as_matrix([w.encode() for w in others]))
        found = sorted(zip(rows.tolist(), places.tolist()))
        assert found == [(i, j) for i, a in enumerate(words) for j, b in enumerate(others) if one_edit(a, b)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("abcde abcde",)], "text string")).count() == 0
