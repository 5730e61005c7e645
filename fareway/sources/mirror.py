"""Keep copies of source files current.

Every source is fetched and unpacked beside its stored copy, and takes its place
in one step if the contents differ. So a stored file is always whole: the old
one until the new one is, whatever fails in between.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import urllib.request
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
GZIP_START = b"\x1f\x8b"
WAIT_SECONDS = 60


def request_for(url: str, headers: dict[str, str] | None) -> urllib.request.Request:
    return urllib.request.Request(url, headers=dict(headers or {}))


class RecordCounter:
    """Counts the records of a CSV file as it passes by: lines, but for line breaks inside quotes."""

    def __init__(self):
        self.records, self.quotes, self.open_line = 0, 0, False

    def add(self, block: bytes) -> None:
        codes = np.frombuffer(block, dtype=np.uint8)
        quotes = self.quotes + np.cumsum(codes == ord('"'))
        ends = (codes == ord("\n")) & (quotes % 2 == 0)
        self.records += int(ends.sum())
        self.quotes, self.open_line = int(quotes[-1]), not ends[-1]

    def data_rows(self) -> int:
        """Records after the header."""
        return max(0, self.records + self.open_line - 1)


def content_of(path: str) -> str:
    """A hash of a file's bytes."""
    with open(path, "rb") as stored:
        return hashlib.file_digest(stored, "sha256").hexdigest()


def refresh_copy(url: str, headers: dict[str, str] | None, target: str, wait: float = WAIT_SECONDS) -> tuple[str, int]:
    """Fetch one source into ``target``; return ``replaced`` or ``unchanged``, and its data rows.

    Gzip sources are known by their first bytes, whatever their name.
    """
    temporary, counter, seen = f"{target}.part-{uuid.uuid4().hex}", RecordCounter(), hashlib.sha256()
    try:
        with urllib.request.urlopen(request_for(url, headers), timeout=wait) as response, open(temporary, "xb") as out:
            source = io.BufferedReader(response, BLOCK)
            if source.peek(2)[:2] == GZIP_START:
                source = gzip.GzipFile(fileobj=source)
            while block := source.read(BLOCK):
                out.write(block)
                seen.update(block)
                counter.add(block)
        if os.path.exists(target) and content_of(target) == seen.hexdigest():
            return "unchanged", counter.data_rows()
        os.replace(temporary, target)
        return "replaced", counter.data_rows()
    finally:
        if os.path.exists(temporary):
            os.remove(temporary)


def mirror_files(sources: DataFrame, landing: str, wait: float = WAIT_SECONDS) -> DataFrame:
    """Bring the copies in ``landing`` up to date with ``sources``: ``file_name``, ``url`` and, if needed, ``headers``.

    Per file: ``outcome``, ``replaced`` if its content differs from the stored
    copy (or none was stored), else ``unchanged``, and ``data_rows`` after the
    header. ``headers`` is a map that goes with the request. Files are fetched in
    parallel into a folder that all executors mount. A failed request, a source
    silent for ``wait`` seconds or a broken gzip stream fails the job; files that
    arrived before stay. The files are fetched once, before this returns.
    """
    folder = landing.rstrip("/").removeprefix("file:")
    headers = F.map_entries("headers") if "headers" in sources.columns else F.lit(None)
    listed = sources.select("file_name", "url", headers.cast("array<struct<key: string, value: string>>").alias("headers"))
    files = listed.groupBy("file_name").agg(F.min(F.struct("url", "headers")).alias("source")).select("file_name", "source.*")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            for name, url, pairs in zip(batch["file_name"], batch["url"], batch["headers"]):
                wanted = {p["key"]: p["value"] for p in pairs} if pairs is not None else None
                outcome, rows = refresh_copy(url, wanted, f"{folder}/{name}", wait)
                yield pd.DataFrame({"file_name": [name], "outcome": [outcome], "data_rows": [rows]})

    many = max(1, min(files.count(), 4096))  # one row for each file
    report = "file_name string, outcome string, data_rows bigint"
    done = files.repartition(many, "file_name").mapInPandas(fetch, report).collect()
    return sources.sparkSession.createDataFrame(done, report)
