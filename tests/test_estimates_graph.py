"""Estimates within their bounds and graph iterations against brute force."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from fareway.plans import network
from tests.conftest import duck


def _edges(folder):
    return duck(folder).execute(
        "SELECT PULocationID, DOLocationID, COUNT(*) FROM green_trips "
        "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2").fetchall()


def _nodes(folder):
    return sorted(r[0] for r in duck(folder).execute(
        "SELECT PULocationID FROM green_trips WHERE PULocationID IS NOT NULL UNION "
        "SELECT DOLocationID FROM green_trips WHERE DOLocationID IS NOT NULL").fetchall())


def test_pagerank_matches_power_iteration(spark, small):
    ids = _nodes(small)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for u, v, w in _edges(small):
        m[ix[u], ix[v]] += w
    out = m.sum(1, keepdims=True)
    p = np.where(out > 0, 0.85 * m / np.maximum(out, 1) + 0.15 / n, 1.0 / n)
    r = np.ones(n) / n
    for _ in range(3000):
        r = r @ p
    got = {row["LocationID"]: row["rank"] for row in network.zone_flow_pagerank(spark, small).collect()}
    assert set(got) == set(ids)
    assert max(abs(got[i] - r[ix[i]]) for i in ids) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark, small):
    parent = {i: i for i in _nodes(small)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in _edges(small):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    expected = {i: min(g) for g in members.values() for i in g}
    got = {r["LocationID"]: r["component"] for r in network.zone_flow_components(spark, small).collect()}
    assert got == expected


def test_hops_match_bfs(spark, small):
    adj = defaultdict(set)
    for u, v, _ in _edges(small):
        adj[u].add(v)
    starts = [r[0] for r in duck(small).execute(
        "SELECT LocationID FROM taxi_zones WHERE Zone = 'East Harlem North'").fetchall()]
    dist = {s: 0 for s in starts}
    queue = deque(starts)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r["LocationID"]: r["hops"] for r in network.zone_reachability_hops(spark, small).collect()}
    assert got == dist


def test_components_follow_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "PULocationID long, DOLocationID long")
    assert {r["component"] for r in network.components(chain).collect()} == {0}
