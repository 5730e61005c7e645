"""Writing small monthly CSV files for tests (made-up trip rows)."""

from __future__ import annotations

import gzip
import threading

from fareway.schemas import GREEN, YELLOW


def field(v) -> str:
    if v is None:
        return ""
    if v == "":
        return '""'
    if any(ch in v for ch in ',"\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def write_csv(path: str, header: list[str], rows: list[list], compress: bool = True) -> str:
    text = ",".join(header) + "\n" + "".join(",".join(field(v) for v in r) + "\n" for r in rows)
    if compress:
        with gzip.open(path, "wt", newline="") as fh:
            fh.write(text)
    else:
        with open(path, "w", newline="") as fh:
            fh.write(text)
    return path


def yellow_row(vendor="1", pickup="2021-01-01 00:30:10", dropoff="2021-01-01 00:36:12", passengers="1",
               distance="2.1", pu="142", do="43", fare="8.0", tip="1.0", total="10.8", flag="N") -> list:
    return [vendor, pickup, dropoff, passengers, distance, "1", flag, pu, do, "1", fare, "0.5", "0.5",
            tip, "0.0", "0.3", total, "2.5"]


def green_row(vendor="2", pickup="2025-11-03 10:00:00", dropoff="2025-11-03 10:12:00", pu="97", do="43",
              distance="1.5", fare="9.0", tip="2.0", total="12.8") -> list:
    return [vendor, pickup, dropoff, "N", "1", pu, do, "1", distance, fare, "0.0", "0.5", tip, "0.0",
            None, "0.3", total, "1", "1", "0.0"]


YELLOW_HEADER = YELLOW.names
GREEN_HEADER = GREEN.names


def meeting(job, parties: int):
    """``job``, each call of which goes on only once ``parties`` calls have begun."""
    barrier = threading.Barrier(parties, timeout=60)

    def met(*args, **kwargs):
        barrier.wait()
        return job(*args, **kwargs)
    return met
