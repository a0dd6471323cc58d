"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexiroute.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def score_all(docs, items, k):
    counts = {d: Counter(terms(t)) for d, t in docs if d is not None and terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        ranked = []
        for d, c in counts.items():
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score:
                ranked.append((-score, d))
        found |= {(item, r, d, -s) for r, (s, d) in enumerate(sorted(ranked)[:k], 1)}
    return found


@pytest.mark.parametrize("sizes", [(4096, 64, 500), (50, 4, 3)], ids=["one index", "many small ones"])
def test_equals_scoring_all(spark, monkeypatch, sizes):
    for name, value in zip(("SLICE_DOCUMENTS", "BLOCK_DOCUMENTS", "QUERIES_AT_ONCE"), sizes):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(1)
    words = [f"{c}{i}" for c in "aÉß" for i in range(40)]
    # Made-up texts: few topics, so that blocks of similar documents exist; with ties, nulls and long texts.
    docs = [(i, " ".join(rng.choices(words[(at := rng.randrange(6) * 20): at + 25] + words[:3], k=rng.choice([1, 5, 30, 300])))) for i in range(600)]
    docs += [(i + 1000, t.upper()) for i, t in docs[:50]] + [(2000, None), (2001, ""), (2002, "?! --"), (None, "a1 a2")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(8)]
    items += [(8, None), (9, ""), (10, "unknown"), (3, "a1 more-a2"), (None, "a5")]
    got = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"), 20)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == score_all(docs, items, 20)


def test_blocks_are_skipped():
    """Documents of another topic are not scored once better ones are known."""
    row, term = np.repeat(np.arange(2000), 2), np.tile([0, 1, 0, 2], 1000)
    count = np.where(term == 1, 5, 1)
    weights = lexical_search.Weights(np.array([10, 500, 400]), 2000, 4000)
    index = lexical_search.SliceIndex(np.full(2000, 2), row, term, count, weights)
    scored, plain = [], index.scores
    index.scores = lambda rows, *a: scored.append(len(rows)) or plain(rows, *a)
    empty = np.zeros(0, np.int64)
    best = index.search(np.array([0, 1]), weights.terms[:2], np.arange(2000), (empty, empty), 10)
    assert (best[1] % 2 == 0).all() and sum(scored) < 1500


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_documents(empty, items).count() == 0
    assert lexical_search.ranked_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).count() == 0
