"""The sampling paths of the approximate jobs, on inputs large enough to take them."""

import itertools
import random

from pyspark.sql import functions as F

from lexiroute.operators import graph as gr
from lexiroute.operators import graph_iterative as gi
from lexiroute.operators import mining


def test_sampled_itemsets_meet_the_support_bounds(spark):
    rnd = random.Random(5)
    probs = {"a": 0.99, "b": 0.97, "c": 0.93, "d": 0.88, "e": 0.5}
    baskets = [sorted(w for w, p in probs.items() if rnd.random() < p) for _ in range(60_000)]
    df = spark.createDataFrame([("c", b) for b in baskets], "collection string, items array<string>")
    rows = mining.sampled_top_itemsets(df, 0.5, 12).collect()
    n = len(baskets)
    true = {}
    for size in range(1, 6):
        for combo in itertools.combinations(sorted(probs), size):
            true[combo] = sum(1 for b in baskets if set(combo) <= set(b)) / n
    assert sorted(r.rank for r in rows) == list(range(1, 13)) and all(11_000 < r.n_sample < 13_000 for r in rows)
    assert all(abs(r.est_support - true[tuple(r["items"])]) <= r.error_bound < 0.02 for r in rows)


def test_wedge_sampled_triangle_estimate(spark):
    rnd = random.Random(9)
    n = 300
    pairs = {(a, b) for a in range(n) for b in range(a + 1, n) if rnd.random() < 0.15}
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(sorted(pairs), "src long, dst long")
    g = gr.PropertyGraph(v, e)
    exact = gr.global_triangle_count(g).first().n_triangles
    for samples in (20_000, 1_000_000):
        assert abs(gi.approx_triangle_count(g, samples).first().est_triangles - exact) <= 0.1 * exact
    # A star has wedges but no triangle.
    star = gr.PropertyGraph(v, spark.range(1, n).selectExpr("0L as src", "id as dst"))
    assert gi.approx_triangle_count(star).first().est_triangles == 0.0
    empty = gr.PropertyGraph(v, e.where(F.col("src") < 0))
    assert gi.approx_triangle_count(empty).first().est_triangles == 0.0


def test_few_triangles_in_a_large_graph_are_found(spark):
    # Made-up network: four hubs with 400 neighbours each in common, of which only 30 pairs are linked.
    edges = [(h, 100 + k) for h in range(4) for k in range(400)] + [(100 + 2 * k, 101 + 2 * k) for k in range(30)]
    g = gr.PropertyGraph(spark.range(500), spark.createDataFrame(edges, "src long, dst long"))
    assert abs(gi.approx_triangle_count(g, 50).first().est_triangles - 120) <= 12
