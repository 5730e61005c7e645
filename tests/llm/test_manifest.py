"""The Merkle manifest against the same trees built in plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fareway.llm.manifest import fold_path, merkle_manifest, path_digest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root over some nodes, and for each the siblings on its way up."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = place // fanout * fanout
            paths[i] += "".join(nodes[run:place] + nodes[place + 1:run + fanout])
            places[i] = place // fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append((row[0] is not None, row[0] or 0, leaf(row)))
    trees = [sorted(groups[key]) for key in sorted(groups)]
    climbed = [climb([x[2] for x in tree], fanout) for tree in trees]
    root, upper = climb([c[0] for c in climbed], fanout)
    return sorted((i if known else -1, own, subroot, root, sha(path + above))
                  for tree, (subroot, paths), above in zip(trees, climbed, upper) for (known, i, own), path in zip(tree, paths))


@pytest.mark.parametrize("fanout, langs", [(8, ["en", "de", None]), (3, [None, "", "é", "z", "en", "A", "b", "c", "d", "e"])])
def test_trees_equal_plain_python(spark, fanout, langs):
    draw = random.Random(fanout)
    rows = [(i, draw.choice(["Text é", "", None, "long " * 3000]), langs[0] if i % 3 else draw.choice(langs), draw.choice(["web", None]), i, "clash")
            for i in range(150)]
    rows += [rows[7], rows[7], (None, "no id", "en", None, None, None), (999, "alone", "only one", None, 5, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = merkle_manifest(docs.repartition(5), fanout=fanout).select("*", path_digest(F.col("path")).alias("proof"),
                                                                       fold_path(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == expected(rows, fanout)
    assert all(r["folded"] == r["root"] for r in found)


def test_one_row_and_none(spark):
    one = (5, "x", None, None, 1, None)
    found = merkle_manifest(spark.createDataFrame([one], COLUMNS), keep=("text",)).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(one) and found["path"] == [] and found["text"] == "x"
    assert merkle_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
