import math
from collections import Counter, defaultdict

from lexiroute.llm.mixing import mix_sources
from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, documents


def docs_of(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, "ten words are in this text, it has no more", "en", source, 41))
            i += 1
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_repetition_limit_and_shares(spark):
    sizes = {"big": 4000, "mid": 1000, "small": 250}
    rows = mix_sources(docs_of(spark, sizes), repetition_limit=4.0).collect()
    uses = defaultdict(Counter)
    for r in rows:
        uses[r.source][r.doc_id] += 1
    assert {s: len(c) for s, c in uses.items()} == sizes
    assert max(max(c.values()) for c in uses.values()) == 4
    # 16 times smaller and repeated 4 times: exponent 1/2, so the middle source is used twice.
    share = {s: sum(c.values()) / len(rows) for s, c in uses.items()}
    weight = {r.source: r.mix_weight for r in rows}
    assert math.isclose(sum(weight.values()), 1)
    assert all(abs(share[s] - weight[s]) < 0.01 for s in sizes)
    assert abs(weight["mid"] / weight["big"] - 0.5) < 1e-6
    assert abs(weight["small"] / weight["big"] - 0.25) < 1e-6


def test_target_entropy(spark):
    rows = mix_sources(docs_of(spark, {"a": 900, "b": 100}), target_entropy=0.6).collect()
    weight = {r.source: r.mix_weight for r in rows}
    assert abs(-sum(w * math.log(w) for w in weight.values()) - 0.6) < 1e-6


def test_sources_interleave_through_the_mixture(spark):
    rows = mix_sources(docs_of(spark, {"a": 3000, "b": 1000}), repetition_limit=2.0).collect()
    halves = Counter((r.source, r.mix_place < 0.5) for r in rows)
    assert all(0.85 < halves[s, True] / halves[s, False] < 1.15 for s in "ab")


def test_odd_rows_stay(spark):
    docs = documents(spark, ODD_TEXTS, ["a", None, "b"])
    mixed = mix_sources(docs.withColumn("passes", docs.n_chars).withColumn("_0", docs.n_chars))
    assert mixed.columns[:7] == docs.columns + ["passes", "_0"]
    assert {r.doc_id for r in mixed.collect()} == set(range(len(ODD_TEXTS)))
    assert mix_sources(docs.limit(0)).count() == 0
    empty = documents(spark, ["", None])
    assert mix_sources(empty).count() == 2
