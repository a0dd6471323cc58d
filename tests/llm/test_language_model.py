import math
import re
from collections import Counter
from itertools import count

import numpy as np
import pytest

from lexiroute.llm import language_model, tables
from lexiroute.llm.language_model import pair_keys, scored, spelling_log10, spelling_model, train
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), "\n"]


def made_up_texts(n, seed):
    rng = np.random.default_rng(seed)
    parts = ["ta", "ri", "mo", "ne", "sul"]
    words = ["".join(parts[i] for i in rng.integers(0, 5, k)) for k in rng.integers(1, 5, 400)]
    return [" ".join(words[i] for i in np.minimum(rng.zipf(1.3, 60) - 1, 399)) for _ in range(n)]


def test_base_scores_match_direct_counts(spark):
    seen, unseen = made_up_texts(40, 1) + ODD_TEXTS, made_up_texts(5, 2) + ["never seen", None, "a"]
    model = train(documents(spark, seen))
    counts = Counter(w for t in seen for w in tokens(t))
    n, v = counts.total(), len(counts)
    assert (model.n_tokens, model.n_words) == (n, v)
    docs = documents(spark, seen + unseen)
    rows = {r.doc_id: r for r in scored(docs.withColumn("row", docs.text).withColumn("key", docs.text), model).collect()}
    assert len(rows) == len(seen + unseen)
    for i, t in enumerate(seen + unseen):
        own = tokens(t)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert rows[i].score < 0


def test_model_beats_add_one_frequencies_on_new_texts(spark):
    texts = made_up_texts(300, 3)
    rows = scored(documents(spark, texts[250:] + ["tamone risul moritane sulsulta"]), train(documents(spark, texts[:250]))).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_preceding_words_count(spark):
    rng = np.random.default_rng(5)
    words = made_up_texts(1, 6)[0].split()[:20]
    texts = [" ".join(words[(k + i) % len(words)] for i in range(30)) for k in rng.integers(0, len(words), 60)]
    shuffled = [" ".join(rng.permutation(t.split())) for t in texts[50:]]
    model = train(documents(spark, texts[:50]))
    score = {r.doc_id: r.score for r in scored(documents(spark, texts[50:] + shuffled), model).collect()}
    assert all(score[i] > score[i + 10] + 5 for i in range(10))


def test_probabilities_after_each_word_sum_to_one(spark):
    texts = made_up_texts(20, 7) + [None]
    model = train(documents(spark, texts))
    words = {r.key: r for r in model.vocabulary.collect()}
    gain = {r.key: r.gain for r in model.pairs.collect()}
    keys = np.array(list(words), np.int64)
    p = np.array([10 ** words[k].log10_word for k in keys.tolist()])
    assert math.isclose(p.sum() + 10 ** model.log10_new, 1, rel_tol=1e-6)
    for context in keys.tolist():
        likelier = [10 ** gain.get(k, 0.0) for k in pair_keys(np.full(len(keys), context), keys).tolist()]
        assert math.isclose(10 ** words[context].log10_left * (p @ likelier + 10 ** model.log10_new), 1, rel_tol=1e-6)


def test_pairs_of_rare_words_are_found_in_parts_of_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 40)
    monkeypatch.setattr(language_model, "PART", 300)
    texts = made_up_texts(20, 9) + [None]
    model = train(documents(spark, texts))
    words = {r.key: r for r in model.vocabulary.collect()}
    gain = {r.key: r.gain for r in model.pairs.collect()}
    assert 0 < len(model.frequent) <= 40 < len(words)
    assert model.parts > 3 and model.pair_parts.count() <= 2 * model.parts < len(gain)
    keys = np.array(list(words), np.int64)
    p = np.array([10 ** words[k].log10_word for k in keys.tolist()])
    for context in keys.tolist():
        likelier = [10 ** gain.get(k, 0.0) for k in pair_keys(np.full(len(keys), context), keys).tolist()]
        assert math.isclose(10 ** words[context].log10_left * (p @ likelier + 10 ** model.log10_new), 1, rel_tol=1e-6)
    score = {r.doc_id: r.score for r in scored(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        context, word, _ = language_model._neighbours([text and text.encode()], model.frequent)
        own = sum(words[k].log10_word + words[k].log10_left for k in word.tolist())
        assert math.isclose(score[i], own + sum(gain[k] for k in pair_keys(context, word).tolist()), rel_tol=1e-5)


def test_spelling_probabilities_sum_to_one():
    codes = np.unique(np.random.default_rng(4).integers(97, 123, (500, 3)) @ [65536, 256, 1])
    model = spelling_model(codes, np.arange(1.0, len(codes) + 1) ** 2)
    assert np.allclose((10.0 ** model.table.astype(float)).sum(1), 1, atol=1e-4)
    data = np.frombuffer(b"abc", np.uint8)
    a, b, end = (spelling_log10(model, data, np.array([i]), np.array([j]))[0] for i, j in ((0, 3), (0, 1), (3, 3)))
    both = spelling_log10(model, data, np.array([0, 0, 3]), np.array([3, 1, 3]))
    assert np.allclose(both, [a, b, end])


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    model = train(docs.limit(0))
    row = scored(docs, model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score <= 0
    assert scored(docs.limit(0), model).count() == 0


def test_only_tables_of_the_model_stay(spark, tmp_path, monkeypatch):
    number = count()
    monkeypatch.setattr(tables, "scratch_path", lambda _, purpose: str(tmp_path / f"{purpose}-{next(number)}"))
    (tmp_path / "other").mkdir()
    docs = documents(spark, made_up_texts(30, 8))
    model = train(docs)
    assert {p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()} == {"other", "seats", "pairs"} and len(list(tmp_path.iterdir())) == 3
    assert scored(docs, model).count() == 30


def test_long_texts_are_counted_in_bounded_batches(spark, monkeypatch):
    limit = 1.5 * tables.BATCH_BYTES

    def first_batch(batches):
        raise ValueError("small" if next(iter(batches)).nbytes < limit else "large")

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(language_model, "_word_counts", first_batch)
    with pytest.raises(Exception, match="ValueError: small"):
        train(documents(spark, ["some words " * 50_000] * 24).coalesce(1))
