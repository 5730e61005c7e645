"""Shared rides, revised revenue, zone versions and changing columns, against brute force or made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareway.plans import revisions, sharing
from fareway.plans.combined import unify
from fareway.plans.evolving import EvolvingHistory
from fareway.plans.zoneversions import load_zone_lookup, trips_by_zone_version, zone_versions
from fareway.sources.tables import green_trips, landed_files, taxi_zones, yellow_trips


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def most_pairs(times: list[dt.datetime], wait: dt.timedelta) -> int:
    """Pair each trip, earliest first, with the next one if that starts in time."""
    pairs, i = 0, 0
    while i + 1 < len(times):
        fits = times[i + 1] - times[i] <= wait
        pairs, i = pairs + fits, i + 1 + fits
    return pairs


@pytest.mark.parametrize("minutes", [5, 600, 3000])
def test_sharing_equals_brute_force(spark, folder, minutes):
    trips = unify(yellow_trips(spark, folder), green_trips(spark, folder))
    zones = taxi_zones(spark, folder)
    known = {r["LocationID"] for r in zones.collect() if r["Borough"] not in (None, "Unknown")}
    routes, wait = defaultdict(list), dt.timedelta(minutes=minutes)
    for r in {tuple(r) for r in trips.select(*sharing.SAME_TRIP).collect()}:
        if r[2] and r[4] in known and r[5] in known:
            routes[r[0], r[4], r[5]].append(r[2])
    wanted = defaultdict(lambda: [0, 0, 0])
    for (dataset, zone, _), times in routes.items():
        times.sort()
        near = [b - a <= wait for a, b in zip(times, times[1:])]
        counts = wanted[dataset, zone]
        counts[0] += len(times)
        counts[1] += sum(a or b for a, b in zip([False, *near], [*near, False]))
        counts[2] += most_pairs(times, wait)
    found = sharing.sharing_potential(trips, zones, minutes).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == wanted and len(found) == len(wanted)


def test_revisions_equal_brute_force(spark, folder):
    trips, landed = unify(yellow_trips(spark, folder), green_trips(spark, folder)), landed_files(spark, folder)
    arrived = {}
    for r in landed.collect():
        arrived[r["file_name"]] = min(r["arrived_at"], arrived.get(r["file_name"], r["arrived_at"]))
    months = defaultdict(list)
    for r in trips.select(*revisions.SAME_TRIP, "source_file", "total_amount").collect():
        if r["source_file"] in arrived:
            months[r[0], r[2] and r[2].date().replace(day=1)].append((tuple(r[:8]), r[8], Decimal(str(round(r[9] or 0, 2)))))
    wanted = set()
    for (dataset, month), rows in months.items():
        last = None
        for name in sorted({r[1] for r in rows}, key=lambda n: (arrived[n], n)):
            there = [r for r in rows if (arrived[r[1]], r[1]) <= (arrived[name], name)]
            newest = {}
            for key, file, _ in there:
                newest[key] = max(file, newest.get(key, file))
            counting = [r[2] for r in there if newest[r[0]] == r[1]]
            wanted.add((dataset, month, name, arrived[name], len(counting), float(sum(counting)), None if last is None else float(sum(counting) - last)))
            last = sum(counting)
    found = revisions.revenue_revisions(trips, landed).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_zone_versions(spark, small, scratch):
    def lookup(*rows):
        return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")

    jan, may, sep = (dt.date(2025, m, 1) for m in (1, 5, 9))
    first, second = lookup((1, "Q", "Park", None), (2, None, "B", "x")), lookup((1, "Q", "park", None), (3, "Q", "C", "x"))
    path = f"{scratch}/zones"
    for zones, day in ((first, jan), (second, may), (second, may), (first, sep), (first, dt.date(2025, 10, 1))):
        load_zone_lookup(zones, day, path)
    with pytest.raises(ValueError, match="2025-09-01"):
        load_zone_lookup(second, may, path)
    trips = green_trips(spark, small).limit(1).select(
        F.explode(F.array(*[F.lit(d).cast("timestamp_ntz") for d in ("2024-12-31 23:59:59", "2025-04-30 23:59:59", "2025-05-01 00:00:00")]))
        .alias("lpep_pickup_datetime"), F.lit(1).alias("PULocationID"), F.lit(0.1).alias("total_amount"))
    found = sorted(tuple(r) for r in trips_by_zone_version(trips, zone_versions(spark, path)).collect())
    assert found == [(1, jan, may, "Q", "Park", None, 1, 0.1), (1, may, sep, "Q", "park", None, 1, 0.1), (1, sep, None, "Q", "Park", None, 0, 0.0),
                     (2, jan, may, None, "B", "x", 0, 0.0), (2, sep, None, None, "B", "x", 0, 0.0), (3, may, sep, "Q", "C", "x", 0, 0.0)]


def test_files_with_other_columns(spark, scratch):
    files = {"a": spark.createDataFrame([(1.0, 2)], "n double, Zone int"), "b": spark.createDataFrame([(5, 3, 0.75)], "zONE int, n int, fee double"),
             "c": spark.createDataFrame([(7,), (7,)], "n int")}
    declared = spark.createDataFrame([], "source_file string, n bigint, zone bigint").schema
    for turn, order in enumerate(("abcb", "cba")):
        history = EvolvingHistory(declared, f"{scratch}/history{turn}")
        for name in order:
            history.load(files[name], name)
        assert history.read(spark).columns == ["source_file", "n", "zone", "fee"]
        assert sorted(map(tuple, history.read(spark).collect())) == [("a", 1, 2, None), ("b", 3, 5, 0.75), ("c", 7, None, None), ("c", 7, None, None)]
