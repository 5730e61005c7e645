"""Find licence notices and evaluate licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
text, as whole words. After an identifier tag stands an expression such as
``(MIT OR GPL-2.0-only) AND BSD-3-Clause``; a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import slices

# Notice phrases, as lower-case words, and the licence that each one names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

# How freely a text under each licence may be used, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.2
EXCEPTION_GAIN = 0.2  # an exception (``WITH``) grants more than its licence alone

_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_TAG_LINE = re.compile(r"(?i)spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)")
_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_WORD_TABLE = bytes(32 if c in _OTHER else c + 32 if 65 <= c <= 90 else c for c in range(256))


def license_family(identifier: str) -> str:
    """``GPL-2.0-or-later`` is ``gpl``: the longest known name that the identifier begins with."""
    name = identifier.lower()
    known = [f for f in FREEDOM if name == f or name.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=name)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences that an expression names and how free its text is; nothing if it can't be read.

    ``OR`` leaves the choice, so the freer side counts; ``AND`` binds to both, so
    the stricter side does; ``WITH`` binds most tightly and adds an exception.
    Reading stops where the expression can't go on, as at the end of a comment.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + EXCEPTION_GAIN)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    wants_value = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wants_value:
            if token == "(":
                waiting.append(token)
            elif token == ")" or word in _BINDING:
                return None
            else:
                family = license_family(token)
                values.append(({family}, FREEDOM.get(family, UNKNOWN_FREEDOM)))
                wants_value = False
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[word]:
                apply()
            waiting.append(word)
            wants_value = True
        else:
            break
    if wants_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**phrases, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Per document the notices found in its whole text.

    ``n_words``: words (runs of ASCII letters, digits and characters beyond
    ASCII). ``places``: phrase, its first word's number (from 0) and licence, in
    text order. ``expressions``: what stands after identifier tags. ``labels``:
    all licences named either way, sorted. ``score``: the freedom that the
    strictest notice or expression leaves (1: free use, 0: none); without any,
    that of an unknown licence. A null text counts as empty. Repeated rows each give a row; further
    columns are left out.
    """
    phrases = phrases or PHRASES
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    place = pa.struct([("phrase", pa.string()), ("word", pa.int64()), ("label", pa.string())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in slices(batches, "text"):
            out = [_scan(t, automaton, phrases) for t in batch.column("text").to_pylist()]
            n_words, places, expressions, labels, scores = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(expressions, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())),
                 pa.array(scores, pa.float64())],
                ["doc_id", "n_words", "places", "expressions", "labels", "score"])

    return rows.mapInArrow(scanned, f"doc_id {key}, n_words long, places array<struct<phrase: string, word: long, "
                                    "label: string>>, expressions array<string>, labels array<string>, score double")


def _scan(text: str, automaton: ahocorasick.Automaton, phrases: dict[str, str]):
    words = text.encode("utf-8").translate(_WORD_TABLE).split()
    spaced = f" {b' '.join(words).decode('latin-1')} "
    places, expressions, tagged, counted, at = [], [], False, 0, 0
    for end, phrase in automaton.iter(spaced):
        begin = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
            continue
        if begin < at:  # a longer phrase may end later but begin earlier
            counted, at = 0, 0
        counted, at = counted + spaced.count(" ", at, begin), begin
        places.append({"phrase": phrase, "word": counted, "label": phrases[phrase]})
    labels, scores = {p["label"] for p in places}, [FREEDOM.get(p["label"], UNKNOWN_FREEDOM) for p in places]
    for line in _TAG_LINE.findall(text) if tagged else ():
        if value := evaluate(line):
            expressions.append(line.strip())
            labels |= value[0]
            scores.append(value[1])
    places.sort(key=lambda p: (p["word"], p["phrase"]))
    return len(words), places, expressions, sorted(labels), min(scores, default=UNKNOWN_FREEDOM)
