"""Closed word sequences against a count of all subsequences."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lexiroute.operators import sequences
from lexiroute.operators.sequences import closed_sequences


def contains(long, short):
    rest = iter(long)
    return all(w in rest for w in short)


def by_counting(texts, share):
    found = set()
    for group in {g for g, _ in texts}:
        own = [words for g, words in texts if g == group]
        count = Counter(s for words in own for s in {c for k in range(1, len(words) + 1) for c in combinations(words, k)})
        count = {s: n for s, n in count.items() if n >= max(2, math.ceil(share * len(own)))}
        found |= {(group, s, n) for s, n in count.items() if not any(m == n and len(t) > len(s) and contains(t, s) for t, m in count.items())}
    return found


@pytest.mark.parametrize("letters,share", [("ab", 0.2), ("abcd", 0.1), ("abcdefgh", 0.0)])
def test_equals_counting_all(spark, letters, share):
    rng = random.Random(len(letters))
    texts = [(rng.choice(["cf", "cp"]), [rng.choice(letters) for _ in range(rng.randrange(0, 8))]) for _ in range(60)]
    texts += [("cf", list("abab"))] * 4 + [("one", ["a", "b"])]
    df = spark.createDataFrame(texts, "collection string, words array<string>")
    rows = [(r.collection, tuple(r.words), r.support) for r in closed_sequences(df, share).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_counting([(g, tuple(w)) for g, w in texts], share)


def test_long_repeated_texts(spark):
    """A text of 30 words in every place has 2^30 parts, but is the only closed sequence."""
    texts = [("cf", [f"w{i}" for i in range(30)])] * 5
    rows = closed_sequences(spark.createDataFrame(texts, "collection string, words array<string>"), 0.5).collect()
    assert [(len(r.words), r.support) for r in rows] == [(30, 5)]


@pytest.mark.parametrize("held", [0, 1 << 18])
def test_tasks_add_up_texts(monkeypatch, held):
    """What leaves a task depends on the number of sequences and words, not on that of texts."""
    monkeypatch.setattr(sequences, "SUMS_HELD", held)
    texts = [[1, 3, 2, 4], [1, 2, 5]] * 500
    batch = pa.RecordBatch.from_pydict({"group": [0] * 1000, "found": pa.array([[1, 2]] * 1000, pa.list_(pa.int32())), "n": [2] * 1000,
                                        "words": pa.array(texts, pa.list_(pa.int32())), "end": [3, 2] * 500})
    out = [r for b in sequences._around(iter([batch, batch])) for r in b.to_pylist()]
    sums = Counter()
    for r in out:
        sums[r["kind"], r["gap"], r["word"]] += r["n"]
    assert sums == {(sequences.ITSELF, 0, 0): 4000, (sequences.AFTER, 0, 4): 2000, (sequences.AFTER, 0, 5): 2000}
    assert len(out) == (3 if held else 6)
