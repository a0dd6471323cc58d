"""Code matching, measurements, likely misspellings and the punctuality cube on small made-up rows and the odd tables."""

import os
import random
from collections import defaultdict
from itertools import product

import pytest

from lexiroute.operators.measurements import measurements
from lexiroute.operators.spelling import likely_misspellings
from lexiroute.plans import flight_jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "odd")


def test_measurements(spark):
    texts = ["TA 155 / 92 mmHg, 2.60g/l et 25 mg/j", "x12 kg 3,5 kg. 1.2.3 cm", "3μmol/L 4 µmol/l 5 G/L 6 UI/l", "70 kg² 8 mg/l/j 9kgs 37,2°C", "", "clairance 60/ml/min 61 ml/min"]
    df = spark.createDataFrame([(1, "cf", 2020, n, t) for n, t in enumerate(texts)], "file_id bigint, collection string, year int, line_no int, text string")
    got = [(r.line_no, r.pos, r.value, r.unit, r.first_value) for r in measurements(df).orderBy("line_no", "pos").collect()]
    assert got == [(0, 1, 92.0, "mmHg", 155.0), (0, 2, 2.6, "g/l", None), (1, 1, 3.5, "kg", None), (2, 1, 3.0, "µmol/l", None),
                   (2, 2, 4.0, "µmol/l", None), (2, 3, 5.0, "G/l", None), (2, 4, 6.0, "UI/l", None), (3, 1, 37.2, "°C", None), (5, 1, 61.0, "ml/min", None)]


def test_likely_misspellings(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))): rng.choice([1, 2, 3, 40, 45, 60, 900]) for _ in range(400)}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = set()
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if len(w) >= 5 and m >= 20 * n and one_apart(w, v)]
        if near:
            want.add((w, n, min(near)[1], -min(near)[0]))
    assert want and {tuple(r) for r in likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, count bigint")).collect()} == want


def fits(airports, name):
    found = defaultdict(set)
    for n, r in enumerate(airports):
        for code in {r.iata, r.icao} - {None}:
            found[code].add((n, r[name]))
    return found


def test_flights_on_network(spark, tables, tmp_path):
    codes = fits(spark.read.parquet(f"{tables}/airports.parquet").collect(), "id")
    got = flight_jobs.flights_on_network(spark, tables, str(tmp_path / "linked")).collect()
    flights = {r.flight_id: r for r in flight_jobs._current(spark, tables).collect()}
    assert len(got) == len(flights)
    for r in got:
        f = flights[r.flight_id]
        for code, n, found in ((f.source, r.n_src, r.src), (f.dest, r.n_dst, r.dst)):
            at = codes.get(code, ())
            assert n == len(at) and found == (min(at)[1] if len(at) == 1 else None)


def test_punctuality_cube(spark, tables):
    groups = defaultdict(list)
    for r in flight_jobs._current(spark, tables).collect():
        for key in product((r.carrier, None), (r.source, None), (r.dep_time.date().replace(day=1), None)):
            groups[key].append(r)
    got = {(r.carrier, r.source, r.month): r for r in flight_jobs.punctuality_cube(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        delays, late = ([v for r in rows if (v := r[c]) is not None] for c in ("dep_delay", "dep_del15"))
        r, n = got[key], len({r.dest for r in rows})
        assert (r.n_flights, r.n_known) == (len(rows), len(delays)) and abs(r.approx_destinations - n) <= 0.05 * n
        assert r.avg_delay == (pytest.approx(sum(delays) / len(delays)) if delays else None)
        assert r.share_del15 == (pytest.approx(sum(late) / len(late)) if late else None)
