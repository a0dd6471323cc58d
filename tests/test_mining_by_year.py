"""The best itemsets of small groups, in which nearly every set of words is frequent."""

from collections import Counter
from itertools import combinations
from math import ceil

import pytest

from lexiroute.operators.mining import closed_itemsets, cooccurring_pairs, sampled_closed_itemsets, top_frequent_itemsets
from lexiroute.plans import mining_jobs


def brute_force(baskets, min_support, k):
    freq = Counter(c for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    need = ceil(min_support * len(baskets))
    kept = sorted((-f, len(i), i) for i, f in freq.items() if f >= need)[:k]
    return [(rank, list(i), -f) for rank, (f, _, i) in enumerate(kept, 1)]


@pytest.mark.parametrize("min_support, k", [(0.5, 40), (0.2, 7), (1.0, 20), (0.0, 3)])
def test_top_itemsets_match_a_full_count(spark, min_support, k):
    groups = {"x": ["abcdefgh", "abcdefg", "abcde", "abxyz", ""], "y": ["abcdefghij"], "z": [""]}
    df = spark.createDataFrame([(g, sorted(b)) for g, bs in groups.items() for b in bs], "collection string, items array<string>")
    rows = top_frequent_itemsets(df, min_support, k).collect()
    for g, baskets in groups.items():
        assert sorted((r.rank, r["items"], r.freq) for r in rows if r.collection == g) == brute_force(baskets, min_support, k)


def test_every_year_is_answered(spark, sf_check):
    rows = mining_jobs.top_itemsets_by_year(spark, sf_check).collect()
    assert len({(r.collection, r.year) for r in rows}) > 20 and max(r.rank for r in rows) == 20


def closed_by_brute_force(baskets, min_support):
    """All intersections of enough baskets, with the number of baskets that contain them."""
    sets = [frozenset(b) for b in baskets]
    shared = {frozenset.intersection(*some) for n in range(max(1, ceil(min_support * len(sets))), len(sets) + 1)
              for some in combinations(sets, n)}
    return sorted((sorted(x), sum(x <= b for b in sets)) for x in shared if x)


@pytest.mark.parametrize("min_support", [0.0, 0.4, 0.7, 1.0])
def test_closed_itemsets_match_all_intersections(spark, min_support):
    groups = {"x": ["abcdefgh", "abcdefg", "abcde", "abxyz", "abcdefgh"], "y": ["abcdefghij"], "z": [""], "e": ["abc", "", "bcd", "cde", "ace", "abcde"]}
    df = spark.createDataFrame([(g, sorted(b)) for g, bs in groups.items() for b in bs], "collection string, items array<string>")
    rows = closed_itemsets(df, min_support).collect()
    for g, baskets in groups.items():
        assert sorted((r["items"], r.freq) for r in rows if r.collection == g) == closed_by_brute_force(baskets, min_support)


def test_sampled_closed_itemsets(spark):
    baskets = [["a", "b"] if i % 50 else ["a"] for i in range(2001)]
    df = spark.createDataFrame([("x", b) for b in baskets], "collection string, items array<string>")
    rows = {tuple(r["items"]): r for r in sampled_closed_itemsets(df, 0.9).collect()}
    assert set(rows) == {("a",), ("a", "b")} and {r.n_sampled for r in rows.values()} == {401}
    assert rows["a",].est_support == 1.0 and abs(rows["a", "b"].est_support - 0.98) < rows["a", "b"].max_error < 0.09


def test_a_year_with_one_file_has_one_closed_set(spark, sf_check):
    rows = mining_jobs.frequent_itemsets_by_year(spark, sf_check).collect()
    assert len({(r.collection, r.year) for r in rows}) > 20 and max(len(r["items"]) for r in rows) > 100


def test_pairs_of_each_year_match_a_full_count(spark):
    groups = {2020: ["abc", "abd", "", "b", "acd", "cd"], 2021: ["xyz"], 2022: [""]}
    df = spark.createDataFrame([("c", year, 10 * year + i, sorted(b)) for year, bs in groups.items() for i, b in enumerate(bs)],
                               "collection string, year int, file_id long, items array<string>")
    expected = []
    for year, baskets in groups.items():
        words = Counter(w for b in baskets for w in b)
        for (a, b), both in Counter(p for x in baskets for p in combinations(sorted(x), 2)).items():
            if both >= ceil(0.2 * len(baskets)):
                expected.append(("c", year, a, b, both, words[a], words[b], len(baskets), both / (words[a] + words[b] - both)))
    assert sorted(map(tuple, cooccurring_pairs(df, 0.2, ("collection", "year")).collect())) == sorted(expected)
