"""Hand-sized inputs with known answers: tokenization, stop words, degrees, triangles,
delay thresholds and malformed CSV lines."""

import pytest

from lexiroute.operators import flights as fl
from lexiroute.operators import graph as gr
from lexiroute.operators import mining, text


def _lines(spark, texts):
    rows = [(i + 1, "c", 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, collection string, line_no int, text string")


def _words(df):
    return [r.word for r in df.orderBy("file_id", "line_no", "pos").collect()]


@pytest.mark.parametrize("line,expected", [
    ("reçoit", ["re", "oit"]),
    ("l’examen", ["l", "examen"]),
    ("H1N1", ["h", "n"]),
    ("œdème", ["dème"]),
    ("préconisez-vous", ["préconisez", "vous"]),
    ("µmol/l", ["mol", "l"]),
    ("ÉCHO Été", ["écho", "été"]),
    ("e\u0301te\u0301", ["e", "te"]),
    ("﻿Le patient\r", ["le", "patient"]),
    ("", []),
    ("  2° ", []),
])
def test_tokenize_closed_alphabet(spark, line, expected):
    assert _words(text.tokenize(_lines(spark, [line]))) == expected


def test_word_statistics_small_corpus(spark):
    docs = ["Le patient reçoit l’examen.", "", "Examen 2 du patient", "Œdème du PATIENT, examen", "le patient"]
    lines = _lines(spark, docs)
    counts = text.word_counts(text.tokenize(lines))
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"patient": 4, "examen": 3, "du": 2, "le": 2, "dème": 1, "l": 1, "oit": 1, "re": 1}
    size = text.vocabulary_size(lines, counts).first()
    assert (size.n_distinct, size.n_distinct_with_empty) == (8, 9)
    stop = spark.createDataFrame([("le",), ("l",), ("du",), ("Examen",), ("patient ",), ("",)], "word string")
    nonstop = text.word_counts(text.remove_stopwords(text.tokenize(lines), stop))
    top = [(r.word, r["count"]) for r in text.top_words(nonstop, 3).orderBy("rank").collect()]
    assert top == [("patient", 4), ("examen", 3), ("dème", 1)]


def test_rank_words_is_consecutive_across_tasks(spark):
    rows = [("c", f"w{i:04d}", i % 7) for i in range(500)] + [("d", f"v{i}", 1) for i in range(50)]
    counts = spark.createDataFrame(rows, "collection string, word string, count long").repartition(5)
    ranked = text.rank_words(counts).collect()
    for coll in ("c", "d"):
        got = sorted((r["rank"], -r["count"], r.word) for r in ranked if r.collection == coll)
        assert [g[0] for g in got] == list(range(1, len([x for x in rows if x[0] == coll]) + 1))
        assert got == sorted(got, key=lambda g: (g[1], g[2]))


EDGES = [(1, "AAA", 2, "BBB", 30.0), (1, "AAA", 2, "BBB", -6.0), (2, "BBB", 1, "AAA", 10.0),
         (2, "BBB", 3, "CCC", -5.0), (3, "CCC", 1, "AAA", 11.0), (3, "CCC", 3, "CCC", 10.0),
         (3, "CCC", 4, "DDD", None), (4, "DDD", 1, "AAA", 0.0), (1, "AAA", 6, "FFF", None),
         (1, "AAA", 9, "ZZZ", 5.0), (9, "ZZZ", 2, "BBB", 1.0), (None, "YYY", 2, "BBB", 2.0)]


@pytest.fixture()
def small_graph(spark):
    v = spark.createDataFrame([(i, c) for i, c in [(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD"), (5, "EEE"), (6, "FFF")]],
                              "id long, iata string")
    e = spark.createDataFrame(EDGES, "src long, source string, dst long, dest string, dep_delay double")
    return gr.PropertyGraph(v, e)


def test_degrees_small_graph(spark, small_graph):
    assert {r.id: r.degree for r in gr.degrees(small_graph).collect()} == {1: 7, 2: 6, 3: 5, 4: 2, 9: 2, 6: 1, None: 1}
    assert {r.id: r.in_degree for r in gr.in_degrees(small_graph).collect()} == {2: 4, 1: 3, 3: 2, 4: 1, 6: 1, 9: 1}
    assert {r.id: r.out_degree for r in gr.out_degrees(small_graph).collect()} == {1: 4, 3: 3, 2: 2, 4: 1, 9: 1, None: 1}
    io = {r.id: (r.in_degree, r.out_degree) for r in gr.in_out_degrees(small_graph).collect()}
    assert io == {4: (1, 1), 9: (1, 1), 1: (3, 4), 3: (2, 3), 2: (4, 2)}
    order = [r.id for r in gr.transfer_ratios(small_graph).collect()]
    assert order[:2] == [4, 9] and order.index(1) < order.index(2)


def test_triangles_small_graph(spark, small_graph):
    got = {r.id: r["count"] for r in gr.triangle_counts(small_graph).collect()}
    assert got == {1: 2, 3: 2, 2: 1, 4: 1, 5: 0, 6: 0}
    size = gr.graph_size(small_graph).first()
    assert (size.n_vertices, size.n_edges) == (6, 12)


def test_triangles_ignore_direction_and_repeats(spark):
    import itertools
    import random

    rnd = random.Random(3)
    pairs = [(a, b) for a, b in itertools.product(range(12), range(12)) if rnd.random() < 0.3]
    v = spark.createDataFrame([(i,) for i in range(12)], "id long")
    e1 = spark.createDataFrame(pairs, "src long, dst long")
    e2 = spark.createDataFrame([(b, a) for a, b in pairs] + pairs[:5], "src long, dst long")
    adj = {frozenset(p) for p in pairs if p[0] != p[1]}
    brute = {i: sum(1 for a, b in itertools.combinations([x for x in range(12) if x != i], 2)
                    if {frozenset((i, a)), frozenset((i, b)), frozenset((a, b))} <= adj) for i in range(12)}
    for e in (e1, e2):
        assert {r.id: r["count"] for r in gr.triangle_counts(gr.PropertyGraph(v, e)).collect()} == brute


def test_graph_requires_columns(spark):
    v = spark.createDataFrame([(1,)], "ident long")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    with pytest.raises(ValueError):
        gr.PropertyGraph(v, e)


def test_flight_thresholds(spark):
    rows = [(i, "XX", s, d, delay) for i, (s, d, delay) in enumerate(
        [("AAA", "BBB", 30.0), ("AAA", "BBB", -6.0), ("AAA", "ZZZ", 5.0), ("AAA", "FFF", None),
         ("CCC", "AAA", 11.0), ("CCC", "CCC", 10.0), ("CCC", "DDD", None), ("BBB", "CCC", -5.0)])]
    f = spark.createDataFrame(rows, "flight_id long, carrier string, source string, dest string, dep_delay double")
    assert [r.dep_delay for r in fl.departures_by_delay(f, "AAA").collect()] == [30.0, 5.0, -6.0, None]
    assert [(r.dest, r.dep_delay) for r in fl.delayed_departures(f, "CCC", 10).collect()] == [("AAA", 11.0)]
    legs = fl.itinerary_legs(f, ["AAA", "BBB", "CCC"])
    assert sorted(r.dep_delay for r in legs.collect()) == [-6.0, -5.0, 30.0]
    assert [r.dep_delay for r in fl.early_legs(legs, -5).collect()] == [-6.0]
    assert sorted(r.dest for r in fl.destinations(f, "AAA").collect()) == ["BBB", "FFF", "ZZZ"]


def test_mining_small_baskets(spark):
    b = spark.createDataFrame([("c", ["examen", "oit", "patient", "re"]), ("c", ["dème", "examen", "patient"]),
                               ("c", ["patient"]), ("c", [])], "collection string, items array<string>")
    sets = {tuple(r.items): r.freq for r in mining.frequent_itemsets(b, 0.5).collect()}
    assert sets == {("patient",): 3, ("examen",): 2, ("examen", "patient"): 2}
    assert {tuple(r.items) for r in mining.frequent_itemsets(b, 0.6).collect()} == {("patient",)}
    rules = mining.association_rules(b, 0.5, 0.8).collect()
    assert [(r.antecedent, r.consequent) for r in rules] == [(["examen"], ["patient"])]
    assert abs(rules[0].lift - 4 / 3) < 1e-9 and rules[0].confidence == 1.0
    with pytest.raises(ValueError):
        mining.check_parameters(1.5)
    with pytest.raises(ValueError):
        mining.check_parameters(0.5, 0.5, 0)


def test_two_hop_motif_small_graph(spark, small_graph):
    rows = gr.two_hop_motif(small_graph, "AAA", "BBB", "CCC").collect()
    assert sorted((r.e1.dep_delay, r.e2.dep_delay) for r in rows) == [(-6.0, -5.0), (30.0, -5.0)]
    assert all(r.a.iata == "AAA" and r.b.iata == "BBB" and r.c.iata == "CCC" for r in rows)


def test_next_onward_flight(spark):
    # Made-up flights: minutes of departure, and none for a flight without a time.
    schema = "flight_id long, minute long"
    def flights(*rows):
        return spark.createDataFrame(rows, schema).selectExpr("flight_id", "timestamp_seconds(minute * 60) as dep_time")
    first = flights((1, 0), (2, 10), (3, 16), (4, 900), (5, None))
    onward = flights((21, 44), (22, 45), (20, 45), (23, 60), (24, 700), (25, None))
    got = {r.first_flight_id: (r.onward_flight_id, r.wait_minutes) for r in fl.next_onward_flight(first, onward).collect()}
    assert got == {1: (20, 45), 2: (23, 50), 3: (24, 684), 4: (None, None), 5: (None, None)}
