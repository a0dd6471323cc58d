import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from lexiroute.llm import similarity_join
from lexiroute.llm.similarity_join import components, divide_skip, similar_documents
from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, documents


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def expected(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def made_up_texts(seed=0):
    """Chains of edited copies, shared passages and unrelated texts."""
    rng = np.random.default_rng(seed)
    word = lambda: "w" + str(rng.integers(0, 5000))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for size in (3, 6, 12, 40, 120, 400):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(8):
                texts.append(" ".join(base))
                base = list(base)
                for _ in range(max(1, size // 60)):
                    base[rng.integers(0, size)] = word()
        texts.append(passage + " " + texts[-1])
        texts.append(passage)
    return texts


def test_components_match_all_pairs(spark):
    texts = made_up_texts() + ODD_TEXTS
    docs = documents(spark, texts)
    docs = docs.repartition(3).withColumn("row", docs.text).withColumn("n", docs.text)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    want = expected(texts)
    assert got == want and len({c for *_, c in want}) < len(texts) - 50


def test_large_groups_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "DOCS_PER_SEARCH", 5)
    texts = made_up_texts(1)
    rows = similar_documents(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected(texts)
    assert set(Counter(r.component_id for r in rows if r.representative).values()) == {1}
    assert {r.component_id for r in rows} == {r.component_id for r in rows if r.representative}


def test_large_groups_are_searched_at_once(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "ALL_PAIRS_FROM", 2)
    texts = made_up_texts(2)
    rows = similar_documents(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected(texts)


def test_overlaps_of_short_and_long_lists():
    rng = np.random.default_rng(3)
    has = rng.random((300, 500)) < np.linspace(0.001, 0.9, 500)
    which, docs = np.nonzero(has.T)
    both = similarity_join.overlaps(docs, np.searchsorted(which, np.arange(501)), 300)
    want = has.astype(int) @ has.T.astype(int)
    assert (both == want)[~np.eye(300, dtype=bool)].all()


def test_a_group_of_edited_copies_takes_little_time():
    """Copies that differ too much to be linked must all be compared, here two million pairs."""
    rng = np.random.default_rng(4)
    base = np.arange(400)
    sets = [np.unique(np.where(rng.random(400) < 0.2, rng.integers(400, 1 << 40, 400), base)) for _ in range(2000)]
    group = pa.table({"node": pa.array(range(2000), pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()), "shingles": pa.array(sets)})
    began = time.process_time()
    assert not similarity_join._links(group).num_rows
    assert time.process_time() - began < 6


def test_divide_skip_counts_occurrences():
    rng = np.random.default_rng(5)
    for least in (1, 2, 5, 9):
        lists = [np.unique(rng.integers(0, 40, rng.integers(1, 40))) for _ in range(9)]
        times = Counter(int(v) for x in lists for v in x)
        assert divide_skip(lists, least).tolist() == sorted(v for v, t in times.items() if t >= least)
    assert not len(divide_skip([np.array([1])], 2))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}


def test_empty_table_null_and_repeated_ids(spark):
    rows = [(4, "one two three four five six", "en", "a", 1)] * 2 + [(None, "One two three four five six", None, None, 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    got = similar_documents(docs).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in got) == [(0, 0), (2, 4), (2, 4), (2, 4)]
    assert sum(r.representative for r in got) == 2
    assert similar_documents(docs.limit(0)).count() == 0
