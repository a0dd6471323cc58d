"""Language prediction: subwords against a plain count, accuracy and calibration on texts not trained on."""

import os
from collections import Counter

import numpy as np

from lexiroute.llm import language_id
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents


def test_subwords_stay_within_words_and_texts():
    texts = [b"Ab cde, f", b"", b"x", b"--", b"cde"]
    buckets, n = language_id.subwords(texts)
    # " ab", "ab ", " ab ", " cd", "cde", "de ", " cde", "cde ", " f " and so on.
    assert n.tolist() == [9, 0, 1, 0, 5]
    assert Counter(buckets[-5:].tolist()) <= Counter(buckets[:9].tolist())
    alone = np.concatenate([language_id.subwords([t])[0] for t in texts])
    assert sorted(alone.tolist()) == sorted(buckets.tolist())


def test_held_out_accuracy(spark):
    tables = os.path.join(data_root(), "sf0.01")
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language_id.document_languages(spark, tables).collect()
    assert {r.doc_id for r in rows} == true.keys() and len(rows) == len(true)
    held = [r for r in rows if r.held_out and r.lang_pred != "und" and true[r.doc_id]]
    right = np.array([r.lang_pred == true[r.doc_id] for r in held])
    assert right.mean() > 0.95
    assert abs(np.mean([r.score for r in held]) - right.mean()) < 0.05
    assert right[[r.reliable for r in held]].mean() >= right.mean()


def test_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = language_id.identified(docs, language_id.train(docs)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert 0 <= r.language.score <= 1
        assert (r.language.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert language_id.identified(docs, language_id.train(docs.limit(0))).where("language.lang <> 'und'").count() == 0
