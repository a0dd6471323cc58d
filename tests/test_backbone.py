"""Betweenness, core numbers and connecting links against plain searches on small networks."""

import math
import os
import random
import time
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from lexiroute.operators import backbone
from lexiroute.operators.graph import PropertyGraph
from lexiroute.plans import network_jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=[(12, 30), (25, 40), (9, 60), (5, 0)], ids=str)
def network(spark, request):
    n, m = request.param
    rng = random.Random(n)
    # Two airports share a place, one has none, and routes repeat, loop and lead to unknown airports.
    places = [(i * 7 % 101, rng.choice([10.0, -33.5, 80.0]) + i // 2, rng.uniform(-179, 179)) for i in range(n)]
    places[1] = (places[1][0], *places[0][1:])
    places[-1] = (places[-1][0], 95.0, 0.0)
    ids = [i for i, _, _ in places]
    routes = [(rng.choice([*ids, 999, None]), rng.choice(ids)) for _ in range(m)]
    return (PropertyGraph(spark.createDataFrame(places, "id bigint, latitude double, longitude double"),
                          spark.createDataFrame(routes + routes[:5], "src bigint, dst bigint")),
            places, {(a, b) for a, b in routes if a in ids and a != b})


def test_betweenness(network):
    g, places, edges = network
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    hops, count = {}, {}
    for s, _, _ in places:
        hops[s, s], count[s, s], queue = 0, 1, deque([s])
        while queue:
            v = queue.popleft()
            for w in out[v]:
                if (s, w) not in hops:
                    hops[s, w], count[s, w] = hops[s, v] + 1, 0
                    queue.append(w)
                if hops[s, w] == hops[s, v] + 1:
                    count[s, w] += count[s, v]
    want = {v: sum(count[s, v] * count[v, t] / count[s, t] for s, t in hops
                   if len({s, t, v}) == 3 and (s, v) in hops and (v, t) in hops and hops[s, v] + hops[v, t] == hops[s, t])
            for v, _, _ in places}
    got = {r.id: r.betweenness for r in backbone.betweenness(g).collect()}
    assert got == pytest.approx(want)


def test_betweenness_of_a_larger_network(spark):
    """Two million pairs of airports; all routes lead through one hub, which lies on every path between two others."""
    n = 1500
    spokes = spark.range(1, n).select(F.col("id").alias("src"), F.lit(0).cast("bigint").alias("dst"))
    routes = spokes.unionByName(spokes.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    began = time.monotonic()
    got = {r.id: r.betweenness for r in backbone.betweenness(PropertyGraph(spark.range(n), routes)).collect()}
    assert got == {i: 0.0 if i else (n - 1) * (n - 2) for i in range(n)}
    assert time.monotonic() - began < 20


def test_core_numbers(network):
    g, places, edges = network
    want, left, k = {}, {i for i, _, _ in places}, 0
    while left:
        near = {v: sum((v, w) in edges or (w, v) in edges for w in left) for v in left}
        weak = {v for v in left if near[v] <= k}
        want |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    assert {r.id: r.core for r in backbone.core_numbers(g).collect()} == want


def test_shortest_connecting_links(network):
    g, places, edges = network
    at = {i: (math.radians(lat), math.radians(lon)) for i, lat, lon in places if abs(lat) <= 90}

    def metres(a, b):
        (p, x), (q, y) = at[a], at[b]
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return round(2 * 6371000 * math.asin(math.sqrt(h)))

    group, want = {i: i for i in at}, []
    for length, a, b in sorted({(metres(a, b), min(a, b), max(a, b)) for a, b in edges if a in at and b in at}):
        if group[a] != group[b]:
            want.append((a, b, length))
            low, high = sorted((group[a], group[b]))
            group = {i: low if c == high else c for i, c in group.items()}
    total = defaultdict(int)
    for a, _, length in want:
        total[group[a]] += length
    got = {tuple(r) for r in backbone.shortest_connecting_links(g).collect()}
    assert got == {(a, b, length, group[a], total[group[a]]) for a, b, length in want}


def test_jobs_list_every_airport(spark):
    tables = os.path.join(data_root(), "odd")
    n = spark.read.parquet(f"{tables}/airports.parquet").count()
    assert network_jobs.airport_betweenness(spark, tables).count() == n
    assert network_jobs.airport_core_numbers(spark, tables).count() == n
