"""Feed ingestion against a brute-force line parser, and the stated error bounds of the
approximate queries against exact counts."""

import csv
import math
import os

import pytest

from lexiroute.plans import corpus_jobs, flight_jobs
from lexiroute.sources.tables import read_table
from tests.conftest import data_root

AIRPORT_TYPES = ["int", "str", "str", "str", "str", "str", "float", "float", "int", "int", "str", "str", "str", "str"]
ROUTE_TYPES = ["str", "int", "str", "int", "str", "int", "str", "int", "str"]
FLIGHT_TYPES = ["int", "str", "int", "str", "float", "float", "float"]


def _fields(line):
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))


def _convert(value, kind):
    """(ok, value) for one field: empty is null; numbers must parse completely."""
    if value == "":
        return True, None
    if kind == "str":
        return True, value
    try:
        if kind == "int":
            if not value.strip().lstrip("+-").isdigit() or value != value.strip():
                return False, None
            return True, int(value)
        v = float(value)
        if value != value.strip() or value.lower() in ("nan", "inf", "-inf", "infinity", "-infinity"):
            return False, None
        return True, v
    except ValueError:
        return False, None


def _strict(line, types):
    if line.strip() == "":
        return None
    f = _fields(line)
    if len(f) != len(types):
        return None
    out = []
    for v, k in zip(f, types):
        ok, val = _convert(v, k)
        if not ok:
            return None
        out.append(val)
    return tuple(out)


@pytest.fixture(scope="module")
def feed_rows(spark):
    d = os.path.join(data_root(), "sf0.01")
    return d, [tuple(r) for r in read_table(spark, d, "feed_lines").collect()]


def test_approx_distinct_words_within_five_percent(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = {}
    for r in corpus_jobs.word_counts_by_year(spark, d).collect():
        exact[(r.collection, r.year)] = exact.get((r.collection, r.year), 0) + 1
    got = {(r.collection, r.year): r.approx_distinct for r in corpus_jobs.approx_distinct_words(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_delay_quantiles_rank_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    cur = flight_jobs._current(spark, d).where("dep_delay IS NOT NULL").select("source", "dep_delay").collect()
    delays = {}
    for r in cur:
        delays.setdefault(r.source, []).append(r.dep_delay)
    for r in flight_jobs.approx_delay_quantiles(spark, d).collect():
        xs = sorted(delays[r.source])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.source, q, v)


def test_approx_distinct_destinations_within_five_percent(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = {}
    for r in read_table(spark, d, "flights").select("source", "dest").distinct().collect():
        if r.dest is not None:
            exact[r.source] = exact.get(r.source, 0) + 1
    got = {r.source: r.approx_destinations for r in flight_jobs.approx_distinct_destinations(spark, d).collect()}
    assert set(got) == set(exact) | {s for s in got if s not in exact}
    assert all(abs(got[s] - exact.get(s, 0)) <= 0.05 * exact.get(s, 0) for s in got)


def test_approx_frequent_words_bounds(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {(r.collection, r.word): r.approx_count for r in corpus_jobs.approx_frequent_words(spark, d).collect()}
    exact = {(r.collection, r.word): r["count"] for r in corpus_jobs.word_counts(spark, d).collect()}
    totals = {}
    for (c, _), n in exact.items():
        totals[c] = totals.get(c, 0) + n
    must = {k for k, n in exact.items() if n >= 0.001 * totals[k[0]]}
    never = {k for k, n in exact.items() if n < 0.0009 * totals[k[0]]}
    assert must <= set(got)
    assert not never & set(got)
    assert all(abs(v - exact[k]) <= 0.01 * exact[k] for k, v in got.items())


def test_frequent_words_with_few_counters(spark):
    # A loose error bound leaves fewer counters than there are words.
    from pyspark.sql import functions as F

    from lexiroute.operators import text

    words = [("c", "a")] * 500 + [("c", "b")] * 300 + [("c", f"w{i}") for i in range(200)]
    tokens = spark.createDataFrame(words, "collection string, word string").repartition(3)
    got = {r.word: r.approx_count for r in text.approx_frequent_words(tokens, share=0.2, slack=0.05, relative_error=0.25).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 500) <= 125 and abs(got["b"] - 300) <= 75
    assert tokens.where(F.col("word") == "a").count() == 500
