"""Iterative graph jobs against brute-force computations on the odd tables."""

import os
from collections import Counter, deque

import numpy as np
import pytest

from lexiroute.operators import graph as gr
from lexiroute.operators import graph_iterative as gi
from lexiroute.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def network(spark):
    d = os.path.join(data_root(), "odd")
    g = gr.PropertyGraph(read_table(spark, d, "airports"), read_table(spark, d, "routes"))
    ids = sorted({r.id for r in g.vertices.select("id").collect()})
    known = set(ids)
    edges = [(r.src, r.dst) for r in g.edges.select("src", "dst").collect()
             if r.src in known and r.dst in known]
    iata = {r.id: r.iata for r in g.vertices.select("id", "iata").collect()}
    return g, ids, edges, iata


def _reach(start, adj):
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def _adj(edges, reverse=False):
    adj = {}
    for a, b in edges:
        if reverse:
            a, b = b, a
        adj.setdefault(a, set()).add(b)
    return adj


def test_connected_components(network):
    g, ids, edges, _ = network
    und = _adj(edges + [(b, a) for a, b in edges])
    want = {i: min(_reach(i, und)) for i in ids}
    assert {r.id: r.component for r in gi.connected_components(g).collect()} == want


def test_strongly_connected_components(network):
    g, ids, edges, _ = network
    fwd, rev = _adj(edges), _adj(edges, reverse=True)
    want = {}
    for i in ids:
        both = set(_reach(i, fwd)) & set(_reach(i, rev))
        want[i] = min(both)
    assert {r.id: r.component for r in gi.strongly_connected_components(g).collect()} == want


def test_hops_from_hub_and_landmarks(network):
    g, ids, edges, iata = network
    fwd, rev = _adj(edges), _adj(edges, reverse=True)
    hub = [i for i in ids if iata.get(i) == "VQX"]
    want = {}
    for h in hub:
        for v, d in _reach(h, fwd).items():
            want[v] = min(d, want.get(v, d))
    start = g.vertices.where("iata = 'VQX'").select("id")
    assert {r.id: r.hops for r in gi.hops_from(g, start).collect()} == want
    targets = gi.landmark_targets(g.vertices, ["VQX", "JRB", "KZD"])
    want2 = {}
    for i in ids:
        if iata.get(i) in ("VQX", "JRB", "KZD"):
            for v, d in _reach(i, rev).items():
                k = (v, iata[i])
                want2[k] = min(d, want2.get(k, d))
    assert {(r.id, r.landmark): r.hops for r in gi.hops_to_targets(g, targets).collect()} == want2


def test_pagerank_within_tolerance(network):
    g, ids, edges, _ = network
    n = len(ids)
    pos = {v: i for i, v in enumerate(ids)}
    m = np.zeros((n, n))
    for a, b in edges:
        m[pos[b], pos[a]] += 1.0
    out = m.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = x[out == 0].sum()
        x = 0.15 / n + 0.85 * (m @ np.where(out > 0, x / np.where(out > 0, out, 1), 0) + dangling / n)
    got = {r.id: r.pagerank for r in gi.pagerank(g).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in ids:
        assert abs(got[v] - x[pos[v]]) <= 1e-3 * x[pos[v]]


def test_label_propagation_labels_are_vertices(network):
    g, ids, _, _ = network
    rows = gi.label_propagation(g).collect()
    assert sorted(r.id for r in rows) == ids
    assert {r.community for r in rows} <= set(ids)


def test_triangle_estimate_of_the_network(network):
    g, _, _, _ = network
    exact = gr.global_triangle_count(g).first().n_triangles
    assert abs(gi.approx_triangle_count(g).first().est_triangles - exact) <= 0.1 * exact


def test_label_propagation_settles(network):
    g, ids, edges, _ = network
    nbrs = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    label = {r.id: r.community for r in gi.label_propagation(g).collect()}
    for v in ids:
        near = Counter(label[u] for u in nbrs[v])
        assert near[label[v]] == max(near.values(), default=0)
    assert len(set(label.values())) < len(ids)


def test_label_propagation_separates_groups(spark):
    # Two groups of four, all linked within, with one edge between them.
    pairs = [(a + s, b + s) for s in (0, 10) for a in range(4) for b in range(a)] + [(0, 10)]
    g = gr.PropertyGraph(spark.createDataFrame([(i + s,) for s in (0, 10) for i in range(4)], "id long"),
                         spark.createDataFrame(pairs, "src long, dst long"))
    label = {r.id: r.community for r in gi.label_propagation(g).collect()}
    assert len({label[i] for i in range(4)}) == len({label[i + 10] for i in range(4)}) == 1
