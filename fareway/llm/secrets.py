"""Find credentials in texts with column expressions only.

Strong patterns count wherever they stand. Weak ones, such as a bare string of
40 characters or a service address, are common in clean text; they are linked
to the other parts of a credential: an interval join within each document pairs
them with access identifiers whose scope, the characters around them, they
overlap. An address must have an identifier and a key near it. Only weak
candidates with all their partners are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kinds of strong spans, in the order in which spans at the same place are listed.
STRONG = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
# Parts that mean little alone, and the kinds of spans that must all stand near.
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", ["access"]),
    "endpoint": (r"(?:https?://|s3://)[A-Za-z0-9._~:/?#@!$&'()*+,;=%-]+", ["access", "key"]),
}
KINDS = [*STRONG, *WEAK]
LEAST_VALUE = 12  # characters of an assigned value
SCOPE = 300  # characters around an access identifier
BLOCK = 256  # matches whose places are summed at a time

SPAN = "array<struct<start: int, kind: int, end: int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(lengths: Column) -> Column:
    """Where each part begins when parts of these lengths stand end to end.

    The sums grow in blocks: one long list that takes an item at a time is copied each time.
    """
    def sums(parts: Column, begin: Column) -> Column:
        return F.aggregate(parts, F.array(begin), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part)))

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, part: total + part))
        return _with(sums(totals, F.lit(0)), lambda begins: F.flatten(
            F.transform(blocks, lambda b, i: F.slice(sums(b, F.get(begins, i)), 1, F.size(b)))))

    return _with(lengths, lambda all_parts: _with(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(all_parts) / BLOCK).cast("int")), lambda i: F.slice(all_parts, i * BLOCK + 1, BLOCK)),
        of_blocks))


def _spans(text: str, kind: str, pattern: str) -> Column:
    """Places of all matches: what stands between them tells where each begins."""
    column = F.col(text)
    found = F.regexp_extract_all(column, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(column, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("length"),
        (F.length(F.regexp_extract(match, pattern, 2)) >= LEAST_VALUE if kind == "assign" else match.isNotNull()).alias("valid")))

    def placed(steps: Column) -> Column:
        spans = F.zip_with(steps, _places(F.transform(steps, lambda s: s["gap"] + s["length"])), lambda s, at: F.when(s["valid"], F.struct(
            (at + s["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (at + s["gap"] + s["length"]).alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull()).cast(SPAN)

    return F.when(column.rlike(pattern), _with(steps, placed)).otherwise(F.array().cast(SPAN))


def _near(part: Column, partner: Column) -> Column:
    """Whether a part overlaps its partner's scope without lying in the partner itself."""
    return ((part["start"] < partner["end"] + SCOPE) & (part["end"] > partner["start"] - SCOPE)
            & ((part["start"] >= partner["end"]) | (part["end"] <= partner["start"])))


def _linked(candidates: Column, partner: str) -> Column:
    """The candidates that overlap the scope of any partner."""
    return F.filter(candidates, lambda c: F.exists(partner, lambda p: _near(c, p)))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``secrets``: ``start``, ``kind`` (a number in ``KINDS``) and ``end`` of each span.

    Places count characters (code points) from 0; the end is exclusive. A null
    text has none. Spans are sorted by start, then kind, and may overlap. An
    input column named ``secrets`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() != "secrets"]
    packed = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    strong = packed.select("row", "text", *[_spans("text", k, p).alias(k) for k, p in STRONG.items()])
    linked = strong
    for kind, (pattern, partners) in WEAK.items():
        candidates = F.when(F.least(*[F.size(p) for p in partners], F.lit(1)) > 0, _spans("text", kind, pattern)).otherwise(F.array().cast(SPAN))
        for partner in partners:
            candidates = _linked(candidates, partner)
        linked = linked.withColumn(kind, candidates)
    return linked.select("row.*", F.array_sort(F.concat(*KINDS)).alias("secrets"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mask``; other texts stay as they are."""
    found = find_secrets(docs, text)
    column = F.col(f"`{text}`")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        before = F.when(span["start"] >= state["at"], F.concat(
            state["done"], F.substring(column, state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), before.otherwise(state["done"]).alias("done"))

    masked = F.aggregate("secrets", begin, cut, lambda s: F.concat(s["done"], F.substring(column, s["at"] + 1, F.length(column))))
    return found.select(*[(F.when(F.size("secrets") > 0, masked).otherwise(column).alias(c) if c == text
                           else F.col(f"`{c}`")) for c in docs.columns if c.lower() != "secrets"])
