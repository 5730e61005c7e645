"""Write web pages as WARC archives with Zstandard dictionaries, and read them.

Pages of one site share most of their mark-up, but each record has to be
compressed by itself so that it can be read alone. So every archive gets a
dictionary, learned from its own records. It stands in a skippable frame at the
start, and each record is a frame of its own behind it (the ``.warc.zst``
format). Zstandard tools need the dictionary to unpack the records.

An archive is one file, written by Spark's text writer. Its end-of-line mark is
an empty skippable frame, which readers pass over. So archives land on any
storage that Spark can write, whole or not at all, even if an executor is lost.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.stored import stored

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
ARCHIVE_BYTES = 64 << 20  # of records, before compression
DICTIONARY_BYTES = 64 << 10
LEARN_BYTES = 8 << 20
RECORD_PREFIX = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, "
           "payload binary")


def record_of(record_id: str, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the page's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_PREFIX}{quote(record_id)}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=URI_CHARACTERS)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_PREFIX}{quote(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


URI_CHARACTERS = "!#$&'()*+,/:;=?@[]~%"


def learn_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread evenly over the archive, about ``LEARN_BYTES`` of them; None if they are too few."""
    step = max(1, sum(map(len, records)) // LEARN_BYTES)
    try:
        return zstandard.train_dictionary(size, records[::step], k=200, d=8)
    except zstandard.ZstdError:
        return None


def pack(records: list[bytes]) -> bytes:
    """An archive: the dictionary in a skippable frame, then a frame for each record."""
    learned = learn_dictionary(records)
    if learned is None:
        compressor = zstandard.ZstdCompressor()
        return b"".join(map(compressor.compress, records))
    stated = zstandard.ZstdCompressor(level=19).compress(learned.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=learned)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(stated)), stated, *map(compressor.compress, records)])


def unpack(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header and block of each record."""
    learned = None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_FRAME:
        stated = archive[8:8 + struct.unpack_from("<I", archive, 4)[0]]
        learned = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(stated))
    packed = zstandard.ZstdDecompressor(dict_data=learned).stream_reader(archive, read_across_frames=True)
    with io.BufferedReader(packed, 1 << 20) as lines:
        while lines.readline():
            header = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(": ")
                header[name] = value
            yield header, lines.read(int(header["Content-Length"]))
            lines.read(4)


def _id_in(reference: str | None) -> str | None:
    return None if reference is None else unquote(reference[len(RECORD_PREFIX) + 1:-1])


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: datetime | None = None) -> None:
    """Write a record per page into archives under ``path``, a new folder.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits of it, which
    don't repeat the payload; rows that repeat that id are responses too. A null
    text is an empty payload, a null address is left out, and a null id is
    written as an empty one, which revisits others but is never revisited.
    ``date`` is when the pages were captured, now by default. An empty table
    gives a folder without records.
    """
    moment = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Few pages are copies, so the list of copied payloads is often small enough for Spark to send it to all tasks.
    copied = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    refers = F.when(F.col("id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    marked = rows.join(copied, "digest", "left").select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
                                                        "digest", refers.cast("string").alias("refers_to"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for name, address, body, digest, first in zip(*(column.to_pylist() for column in batch.columns)):
                records.append(record_of(name, address, body, base64.b32encode(digest).decode(), moment, first))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(records)], pa.binary())], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([pack(records)], pa.binary())], ["archive"])

    (marked.mapInArrow(archived, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with ``payload`` null for revisits.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the page's
    full payload, also for revisits. A payload that doesn't match its digest
    fails the job.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for header, block in unpack(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    kind, digest = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record {header['WARC-Record-ID']}")
                    rows.append((_id_in(header["WARC-Record-ID"]), kind, _id_in(header.get("WARC-Refers-To")), header.get("WARC-Target-URI"),
                                 length, digest, payload if kind == "response" else None))
                    size += len(block)
                    if size >= ARCHIVE_BYTES // 4:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORDS)


_KINDS = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_KINDS)
    names = [c.split()[0] for c in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, _KINDS)], names)
