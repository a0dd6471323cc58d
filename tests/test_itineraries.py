"""Earliest itineraries against a search over all flights."""

import os
import random
from datetime import datetime, timedelta

from lexiroute.operators.itineraries import earliest_itineraries
from lexiroute.plans import flight_jobs
from tests.conftest import data_root

START = datetime(2026, 7, 1)
SCHEMA = "flight_id bigint, source string, dest string, dep_time timestamp"


def search(flights, origin):
    """Take flights by departure; each brings everyone who is at its airport in time."""
    reached = {}
    for t, number, a, b in sorted((t, n, a, b) for n, a, b, t in flights):
        ready = START if a == origin else reached[a][0] + timedelta(minutes=45) if a in reached else None
        if ready and t >= ready and b != origin and b not in reached:
            reached[b] = (t, number, a, 1 if a == origin else reached[a][3] + 1)
    return reached


def test_equals_search(spark):
    rng = random.Random(5)
    codes = [f"A{i}" for i in range(40)]
    flights = [(n, (a := rng.randrange(40)) and codes[a] or codes[0], codes[min(39, max(0, a + rng.choice([-2, 0, 1, 2, 3])))],
                START + timedelta(minutes=15 * rng.randrange(-100, 2500))) for n in range(900)]
    got = {r.dest: (r.last_dep_time, r.last_flight_id, r.via, r.n_legs)
           for r in earliest_itineraries(spark.createDataFrame(flights, SCHEMA), "A0", START).collect()}
    assert got == search(flights, "A0")
    assert max(r[3] for r in got.values()) > 4


def test_no_flights(spark):
    assert earliest_itineraries(spark.createDataFrame([], SCHEMA), "A0", START).count() == 0


def test_current_flights(spark):
    tables = os.path.join(data_root(), "odd")
    current = flight_jobs._current(spark, tables).select("flight_id", "source", "dest", "dep_time").collect()
    got = {r.dest: (r.last_dep_time, r.last_flight_id, r.via, r.n_legs) for r in flight_jobs.earliest_itineraries(spark, tables).collect()}
    assert got == search([tuple(r) for r in current], "VQX")
