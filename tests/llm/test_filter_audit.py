"""Filter interactions against applying the filters one after another."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from lexiroute.llm.filter_audit import filter_interactions
from tests.llm.rows import ODD_TEXTS


def apply_filters(docs, labels):
    """Run all orders on all documents."""
    seen, fails, parts = set(), {}, defaultdict(list)
    for d, text, lang in sorted(docs, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[d] = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if bad}
        seen.add(text)
        parts[lang or ""].append(d)
    rows = {}
    for part, ids in parts.items():
        share = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in fails[d]}
                left -= gone
                share[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[d] for d in ids) - len(gone), sum(fails[d] == {f} for d in ids),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


@pytest.mark.parametrize("n", [0, 1, 300])
def test_equals_applying_the_filters(spark, n):
    rng = random.Random(n)
    texts = ODD_TEXTS[:n]
    while len(texts) < n:
        words = [rng.choice(["Word", "text", "é", "x#", "Ab"] if rng.random() < 0.3 else ["a%d" % rng.randrange(500)]) for _ in range(rng.choice([150, 199, 200, 400]))]
        texts.append(rng.choice(texts) if rng.random() < 0.4 else rng.choice([" ", "\n\t"]).join(words))
    docs = [(i * 7 % 1009, t, rng.choice(["en", "fr", None, ""])) for i, t in enumerate(texts)]
    labels = {d: (rng.choice([0, 1, None]), rng.choice([0, 1])) for d, _, _ in docs if rng.random() < 0.7}
    got = filter_interactions(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                              spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == apply_filters(docs, labels)
