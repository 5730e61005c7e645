"""Loads that check first: safe refreshes, mirrored files, inferred types, questions on loaded tables (made-up files)."""

from __future__ import annotations

import gzip
import itertools
import os

import pytest
from fareway.sinks.tables import read_current
from fareway.sources import inference
from fareway.sources.inference import load_undeclared
from fareway.sources.mirror import RecordCounter, mirror_files, request_for
from tests.helpers import meeting, write_csv


def mirrored(spark, scratch, *sources) -> dict:
    rows = spark.createDataFrame([(name, f"file://{path}") for name, path in sources], "file_name string, url string")
    return {r["file_name"]: (r["outcome"], r["data_rows"]) for r in mirror_files(rows, f"{scratch}/landing").collect()}


def test_changed_sources_replace_their_copies(spark, scratch):
    text = 'a,b\n1,"x\ny"\n2,"say ""hi"""\n3,z'
    plain, packed = f"{scratch}/plain.csv", f"{scratch}/packed"
    for path, content in ((plain, text.encode()), (packed, gzip.compress(b"h\n") + gzip.compress(b"1\n"))):
        with open(path, "wb") as out:
            out.write(content)
    sources = [("p.csv", plain), ("q.csv", packed)]
    assert mirrored(spark, scratch, *sources) == {"p.csv": ("replaced", 3), "q.csv": ("replaced", 1)}
    with open(packed, "wb") as out:
        out.write(gzip.compress(b"h\n1\n", 1))
    assert mirrored(spark, scratch, *sources) == {"p.csv": ("unchanged", 3), "q.csv": ("unchanged", 1)}
    with open(packed, "wb") as out:
        out.write(gzip.compress(b"h\n2\n"))
    assert mirrored(spark, scratch, *sources)["q.csv"] == ("replaced", 1)
    with open(f"{scratch}/landing/p.csv") as stored:
        assert stored.read() == text


def test_a_broken_source_leaves_the_copy_whole(spark, scratch):
    path = f"{scratch}/s.gz"
    with open(path, "wb") as out:
        out.write(gzip.compress(b"h\n1\n"))
    mirrored(spark, scratch, ("s.csv", path))
    with open(path, "wb") as out:
        out.write(gzip.compress(os.urandom(5000))[:3000])
    for broken in (path, f"{scratch}/missing"):
        with pytest.raises(Exception, match="EOFError|URLError|Compressed file ended|No such file"):
            mirrored(spark, scratch, ("s.csv", broken))
    with open(f"{scratch}/landing/s.csv") as stored:
        assert stored.read() == "h\n1\n" and os.listdir(f"{scratch}/landing") == ["s.csv"]


def test_requests_carry_headers():
    request = request_for("https://example.org/x.csv", {"User-Agent": "loader", "Accept": "text/csv"})
    assert dict(request.header_items()) == {"User-agent": "loader", "Accept": "text/csv"}
    assert request_for("https://example.org/x.csv", None).header_items() == []


def test_records_are_counted_across_blocks():
    text = b'a,b\n"1\n\n",2\n"""",3\n'
    for cut in range(1, len(text)):
        counter = RecordCounter()
        counter.add(text[:cut])
        counter.add(text[cut:])
        assert counter.data_rows() == 2


def test_types_come_from_all_values(spark, scratch):
    columns = {"whole": ["1", " -2 ", "NA", None], "late": ["1", "2", "3", "4.5"], "exponent": ["1e3", ".5", "+7", "nan"], "huge": ["1", "9" * 19, "9" * 20, "2"],
               "flag": ["True", "false", "TRUE", "N/A"], "mixed": ["true", "1", None, "x"], "nothing": [None, "", "NULL", "n/a"],
               "time": ["2021-01-01 00:00:00", None, None, None], "text": [" a ", "", "é\nb", "1x"]}
    expected = {"whole": ("bigint", 2), "late": ("double", 4), "exponent": ("double", 3), "huge": ("double", 4), "flag": ("boolean", 3),
                "mixed": ("string", 3), "nothing": ("double", 0), "time": ("string", 1), "text": ("string", 3)}
    rows = list(zip(*columns.values()))
    for order in itertools.islice(itertools.permutations(rows), 0, 24, 11):
        path = write_csv(f"{scratch}/some.csv", list(columns), [list(r) for r in order], compress=False)
        found = load_undeclared(spark, [path], f"{scratch}/tables").orderBy("position").collect()
        assert {r["column_name"]: (r["data_type"], r["non_null_count"]) for r in found} == expected
        assert [r["position"] for r in found] == list(range(1, 10)) and {r["file_name"] for r in found} == {"some.csv"}
    table = read_current(spark, f"{scratch}/tables/some.csv")
    assert [t for _, t in table.dtypes] == [t for t, _ in expected.values()] and table.count() == 4
    assert {r[0] for r in table.select("text").collect()} == {" a ", None, "é\nb", "1x"}


def test_files_with_equal_headers_have_their_own_types(spark, scratch):
    paths = [write_csv(f"{scratch}/{name}.csv.gz", ["id", "a b"], rows) for name, rows in (("x", [["1", "2"]]), ("y", [["1.0", "z"]]), ("none", []))]
    found = {(r["file_name"], r["column_name"]): r["data_type"] for r in load_undeclared(spark, paths, f"{scratch}/t").collect()}
    assert found == {("x.csv", "id"): "bigint", ("x.csv", "a b"): "bigint", ("y.csv", "id"): "double", ("y.csv", "a b"): "string",
                     ("none.csv", "id"): "double", ("none.csv", "a b"): "double"}


def test_undeclared_files_are_stored_at_the_same_time(spark, scratch, monkeypatch):
    paths = [write_csv(f"{scratch}/{name}.csv.gz", ["id"], [[name]]) for name in ("x", "1")]
    monkeypatch.setattr(inference, "replace_table", meeting(inference.replace_table, 2))
    assert [r["data_type"] for r in load_undeclared(spark, paths, f"{scratch}/t").collect()] == ["string", "bigint"]
    assert [read_current(spark, f"{scratch}/t/{name}.csv").first()[0] for name in ("x", "1")] == ["x", 1]
