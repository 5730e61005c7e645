"""Archives of web pages, written and read back. All pages are made up."""

from __future__ import annotations

import base64
import hashlib
import random

import zstandard

from fareway.llm.warc import DICTIONARY_FRAME, read_archives, unpack, write_archives


def pages_of(n: int) -> list[tuple]:
    draw = random.Random(3)
    return [(i, f"http://example.org/{i}", "<html><head><title>page</title></head><body class='main'>" + " ".join(
        draw.choice(["alpha", "beta", "gamma", "dé", "日本"]) + str(draw.randrange(99)) for _ in range(150)) + "</body></html>") for i in range(n)]


def test_round_trip(spark, scratch):
    rows = pages_of(400)
    rows += [(500, "http://example.org/a b\r\nx: y", rows[3][2]), (501, None, rows[3][2]), (502, "u", None), (503, "u", ""), (504, "u", "é\r\n\r\n" * 30000),
             (3, "again", rows[3][2]), (None, "no id", rows[9][2])]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), f"{scratch}/archives", archive_bytes=1 << 17)
    found = read_archives(spark, f"{scratch}/archives").collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, _, html in rows:
        body, own = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = i != own
        expected.append(("" if i is None else str(i), "revisit" if again else "response", str(own) if again else None, len(body), digest,
                         None if again else body))
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"]))
           for r in found]
    assert sorted(map(repr, got)) == sorted(repr((*e[:5], e[5] or (b"" if e[1] == "response" else None))) for e in expected)
    assert {r["url"] for r in found if r["record_id"] == "500"} == {"http://example.org/a%20b%0D%0Ax:%20y"}


def test_records_are_frames_behind_a_dictionary(spark, scratch):
    write_archives(spark.createDataFrame(pages_of(600), "page_id long, url string, html string").coalesce(1), f"{scratch}/one")
    files = spark.read.format("binaryFile").load(f"{scratch}/one").collect()
    content = bytes(files[0]["content"])
    size = int.from_bytes(content[4:8], "little")
    assert len(files) == 1 and int.from_bytes(content[:4], "little") == DICTIONARY_FRAME
    learned = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(content[8:8 + size]))
    first = zstandard.ZstdDecompressor(dict_data=learned).decompressobj().decompress(content[8 + size:])
    assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1") == 1
    assert len(list(unpack(content))) == 600


def test_small_payloads_are_not_revisited(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archives(rows, f"{scratch}/small", least_bytes=4)
    assert {r["record_id"]: r["refers_to"] for r in read_archives(spark, f"{scratch}/small").collect()} == {"1": None, "2": None, "3": None, "4": "3"}


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
