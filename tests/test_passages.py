"""Shared passages against a search of all word runs."""

import os
import random
from collections import defaultdict

import pytest

from lexiroute.operators.passages import shared_passages
from lexiroute.plans import corpus_jobs
from tests.conftest import data_root


def passages_by_search(files: dict, least: int) -> set:
    """Every shared run that loses places when it takes in a word at either end."""
    words = {f: [(n, i + 1, w) for n, line in lines for i, w in enumerate(line.split())] for f, lines in files.items()}
    places = defaultdict(list)
    for f, ws in words.items():
        text = [w for _, _, w in ws]
        for i in range(len(ws)):
            for j in range(i + least, len(ws) + 1):
                places[tuple(text[i:j])].append((f, i, j))
    found = set()
    for run, at in places.items():
        before = {words[f][i - 1][2] if i else (f, i) for f, i, _ in at}
        after = {words[f][j][2] if j < len(words[f]) else (f, j) for f, _, j in at}
        if len({f for f, _, _ in at}) > 1 and len(before) > 1 and len(after) > 1:
            found.add((" ".join(run), len(run), len({f for f, _, _ in at}),
                       tuple(sorted((f, words[f][i][0], words[f][i][1]) for f, i, _ in at))))
    return found


@pytest.mark.parametrize("seed,block", [(1, 7), (2, 50), (3, 2000)])
def test_equals_search_of_all_runs(spark, seed, block):
    rng = random.Random(seed)
    # Few different words make passages that overlap, repeat within a file and run across blocks.
    stock = [[rng.choice("ab" if seed == 2 else "abcdefgh") for _ in range(30)] for _ in range(3)]
    files = {}
    for f in range(8):
        text = [w for _ in range(3) for w in rng.choice(stock)[rng.randrange(5): rng.randrange(12, 30)] + [rng.choice("xyz")]]
        cuts = sorted(rng.sample(range(len(text)), 4))
        files[f] = [(n, " ".join(text[a:b])) for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(text)]), 1)]
    files[8], files[9] = files[0], []
    rows = [(f, n, line) for f, lines in files.items() for n, line in lines]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, text string")
    got = [(r.passage, r.n_words, r.n_files, tuple((p.file_id, p.line_no, p.pos) for p in r.places))
           for r in shared_passages(df, 6, block=block).collect()]
    assert len(got) == len(set(got))
    assert set(got) == passages_by_search(files, 6)


def test_no_lines(spark):
    assert shared_passages(spark.createDataFrame([], "file_id bigint, line_no int, text string")).count() == 0


def test_exam_papers(spark):
    rows = corpus_jobs.copied_exam_passages(spark, os.path.join(data_root(), "odd")).collect()
    assert all(r.n_words >= 20 and r.n_files >= 2 and len(r.places) >= r.n_files for r in rows)
    assert len({r.passage for r in rows}) == len(rows)
