"""Property checks on generated inputs: degree sums, pruned top-k mining, and results
that do not depend on how the input is partitioned."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiroute.operators import graph as gr
from lexiroute.operators import mining, text

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

edge_lists = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 6))),
                      min_size=1, max_size=30)


@SLOW
@given(edges=edge_lists)
def test_degree_sums(spark, edges):
    e = spark.createDataFrame(edges, "src long, dst long")
    g = gr.PropertyGraph(spark.createDataFrame([(i,) for i in range(7)], "id long"), e)
    assert sum(r.in_degree for r in gr.in_degrees(g).collect()) == len(edges)
    assert sum(r.out_degree for r in gr.out_degrees(g).collect()) == len(edges)
    assert sum(r.degree for r in gr.degrees(g).collect()) == 2 * len(edges)


basket_lists = st.lists(st.sets(st.sampled_from("abcdefg"), max_size=6), min_size=1, max_size=12)


@SLOW
@given(baskets=basket_lists, k=st.integers(1, 6))
def test_pruned_top_k_equals_full_mining(spark, baskets, k):
    df = spark.createDataFrame([("c", sorted(b)) for b in baskets], "collection string, items array<string>")
    full = mining.top_itemsets(mining.frequent_itemsets(df, 0.3), k).orderBy("rank").collect()
    pruned = mining.top_frequent_itemsets(df, 0.3, k).orderBy("rank").collect()
    assert [(r.items, r.freq) for r in full] == [(r.items, r.freq) for r in pruned]
    # brute force over all subsets
    need = -(-0.3 * len(baskets) // 1)
    counts = {}
    for size in range(1, 8):
        for combo in itertools.combinations("abcdefg", size):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f >= need and f > 0:
                counts[combo] = f
    want = sorted(counts.items(), key=lambda kv: (-kv[1], len(kv[0]), kv[0]))[:k]
    assert [(tuple(r.items), r.freq) for r in full] == want


@SLOW
@given(lines=st.lists(st.text(alphabet="abé É-’1 œç", max_size=30), min_size=1, max_size=15))
def test_counts_do_not_depend_on_partitioning(spark, lines):
    df = spark.createDataFrame([(i, "c", 1, t) for i, t in enumerate(lines)],
                               "file_id long, collection string, line_no int, text string")
    one = sorted(tuple(r) for r in text.word_counts(text.tokenize(df.repartition(1))).collect())
    many = sorted(tuple(r) for r in text.word_counts(text.tokenize(df.repartition(7))).collect())
    assert one == many
    ranked = text.rank_words(text.word_counts(text.tokenize(df.repartition(5))))
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, len(one) + 1))
    assert ranked.where(F.col("rank") == 1).count() == (1 if one else 0)
