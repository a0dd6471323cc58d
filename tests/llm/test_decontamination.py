import numpy as np

from lexiroute.llm import decontamination
from lexiroute.llm.bytewords import split_words, word_hashes
from lexiroute.llm.decontamination import THRESHOLD, ItemIndex, benchmark_matches
from tests.llm.rows import ODD_TEXTS, documents


def made_up(n_items=150, seed=0):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(1, 9))) for _ in range(3000)]
    text = lambda n: " ".join(words[i] for i in rng.integers(0, 3000, n))
    return [text(rng.integers(12, 40)) for _ in range(n_items)], text, rng


def test_retrieval_matches_scoring_all_items():
    items, text, _ = made_up()
    index = ItemIndex(list(range(len(items))), [t.encode() for t in items])
    for query in [text(60) for _ in range(40)] + items:
        terms = set(word_hashes(split_words([query.encode()])).tolist())
        for threshold in (0.2, THRESHOLD):
            want = {}
            for t in terms & index.postings.keys():
                for i, w in zip(index.postings[t].items, index.postings[t].weights):
                    want[i] = want.get(i, 0) + w
            got = dict(index.retrieve(sorted(terms), threshold))
            assert got.keys() == {i for i, w in want.items() if w >= threshold - 1e-9}


def test_items_without_their_last_quarter_are_found(spark):
    items, text, _ = made_up(40, 5)
    texts = [f"{text(50)} {' '.join(i.split()[: -(len(i.split()) // 4)])} {text(50)}" for i in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = benchmark_matches(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(40)}
    assert all(r.question_overlap > 0.9 and r.answer_overlap < 0.5 for r in rows)


def test_copies_are_found_wherever_they_start(spark):
    items, text, rng = made_up(60, 3)
    texts, planted = [], set()
    for i, item in enumerate(items):
        words = item.split()
        words[len(words) // 3] = "changed"
        texts.append(f"{text(rng.integers(0, 300))} {' '.join(words).upper()} {text(rng.integers(0, 300))}")
        planted.add((i, i))
    texts += [text(400) for _ in range(30)] + ODD_TEXTS
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(900, None), (901, " "), (None, "x y")], "item_id long, text string")
    rows = benchmark_matches(documents(spark, texts), bench).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert planted <= found and all(d < len(items) for d, _ in found) and len(found) == len(rows)
    assert all(r.question_overlap >= 0.5 and r.answer_overlap >= 0.5 for r in rows)
    assert benchmark_matches(documents(spark, texts), bench.limit(0)).count() == 0
    assert benchmark_matches(documents(spark, texts).limit(0), bench).count() == 0


def test_scores_do_not_depend_on_the_size_of_an_index(spark, monkeypatch):
    items, text, _ = made_up(60, 7)
    texts = [f"{text(40)} {item} {text(i)}" for i, item in enumerate(items)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    scores = []
    for size in (1000, 10):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", size)
        rows = benchmark_matches(documents(spark, texts), bench).collect()
        scores.append({(r.doc_id, r.item_id): (round(r.score, 9), r.question_overlap, r.answer_overlap) for r in rows})
    assert scores[0] == scores[1] and len(scores[0]) >= 60


def test_prefilter_keeps_every_passage_with_an_item():
    """Against scoring all pairs of neighbouring stretches of each text."""
    items, text, rng = made_up(80, 9)
    index = ItemIndex(list(range(len(items))), [t.encode() for t in items])
    texts = [" ".join([text(int(rng.integers(0, 90))), items[i], text(int(rng.integers(0, 90)))]) for i in range(80)] + [text(200)]
    words = split_words([t.encode() for t in texts])
    h, first = word_hashes(words), np.searchsorted(words.text, np.arange(len(texts) + 1))
    want = set()
    for i, (a, b) in enumerate(zip(first, first[1:])):
        for k in range((b - a) // index.passage + 1):
            part = h[a + k * index.passage: min(a + (k + 2) * index.passage, b)]
            if index.retrieve(np.unique(part).tolist()):
                want.add((i, k))
    assert want and want <= set(zip(*(x.tolist() for x in index.passages(h, first))))
