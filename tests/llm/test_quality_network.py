import numpy as np

from lexiroute.llm.quality_network import CHUNK, WIDTH, Network, chunks_of, probabilities, responses, scored, train
from tests.llm.rows import ODD_TEXTS, documents


def made_up_texts(n, seed):
    """Plain words, or the same with shouting marks between them."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, n)
    text = lambda good: (" " if good else "!! ").join("".join(rng.choice(list("abcdeimnorst"), 5)) for _ in range(rng.integers(3, 400)))
    return [text(y) for y in labels], labels.tolist()


def test_chunks_cover_every_window():
    texts = [b"", b"abc", bytes(range(97, 123)) * 60, b"z" * (CHUNK + 1), None]
    chunks, n = chunks_of(texts)
    for text, own in zip(texts, np.split(chunks, np.cumsum(n)[:-1])):
        windows = {bytes(c[i: i + WIDTH]) for c in own for i in range(CHUNK - WIDTH + 1)}
        assert {text[i: i + WIDTH] for i in range(len(text or b"") - WIDTH + 1)} <= windows if text else len(own) == 1


def test_responses_match_direct_sums():
    rng = np.random.default_rng(1)
    filters = rng.normal(size=(WIDTH, 256, 3)).astype(np.float32)
    chunks = rng.integers(0, 256, (5, CHUNK)).astype(np.uint8)
    direct = sum(filters[k][chunks[:, k: k + CHUNK - WIDTH + 1]] for k in range(WIDTH))
    best, where = responses(filters, chunks, places=True)
    assert np.allclose(best, direct.max(1), atol=1e-5) and (where == direct.argmax(1)).all()


def test_held_out_accuracy_and_odd_texts(spark):
    texts, labels = made_up_texts(500, 2)
    docs = documents(spark, texts + ODD_TEXTS)
    rows = [(i, y) for i, y in enumerate(labels[:350])] + [(3, labels[3]), (400, None), (None, 1), (99999, 0)]
    net = train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
    got = {r.doc_id: r.quality_score for r in scored(docs.withColumn("score", docs.n_chars), net).collect()}
    assert len(got) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] > 0.5) == labels[i] for i in range(350, 500)]) > 0.95
    assert scored(docs.limit(0), net).count() == 0


def test_without_labels_scores_stay_defined(spark):
    docs = documents(spark, ["a", None])
    net = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert isinstance(net, Network) and ((probabilities(net, [b"a", None]) >= 0) & (probabilities(net, [b"a"]) <= 1)).all()
