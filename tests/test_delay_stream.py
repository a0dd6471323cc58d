"""Streaming jobs on delays against plain loops over the records, however the stream is cut."""

import datetime as dt
import itertools
import random

import pytest

from lexiroute.streaming import delay_stream
from lexiroute.streaming.flight_stream import FLIGHT_STRUCT

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_flights():
    """Made-up records: few airports, late ones, copies, corrections, a flight that comes again under another departure."""
    rng = random.Random(3)
    rows = []
    for k in range(500):
        loaded = rng.randrange(0, 6000)
        dep = loaded - rng.choice([0, 30, 600, 1400, 2500]) + rng.randrange(0, 60)
        delay = rng.choice([None, -3.0, 5.0, 14.5, 20.0, 90.5, 400.0])
        rows.append((k, rng.choice("XY"), rng.choice(["AAA", "AAA", "BBB", None]), rng.choice(["AAA", "BBB"]), delay, dep, loaded))
    for k, carrier, source, dest, _, dep, loaded in rng.sample(rows, 60):
        rows.append((k, carrier, source, dest, 33.0, dep + rng.choice([0, 0, 300]), loaded + rng.randrange(1, 900)))
    rows += rng.sample(rows, 20)
    rows += [(900, "X", "AAA", "BBB", 20.0, None, 50), (901, "X", "AAA", "BBB", 20.0, 50, None)]
    return rows


def record(row):
    k, carrier, source, dest, delay, dep, loaded = row
    at = [None if m is None else START + dt.timedelta(minutes=m) for m in (dep, loaded)]
    late = None if delay is None else float(delay >= 15)
    return (k, carrier, 1, source, 2, dest, delay, None if delay is None else max(delay, 0.0), late, *at)


def timely(rows):
    kept, seen = [], -10 ** 9
    rows = sorted((r for r in rows if r[5] is not None and r[6] is not None), key=lambda r: r[6])
    for _, together in itertools.groupby(rows, key=lambda r: r[6]):
        together = list(together)
        kept += [r for r in together if r[5] >= seen - 24 * 60]
        seen = max(seen, *[r[5] for r in together])
    return kept


def streamed(spark, tmp_path, rows, cuts, job):
    """Run the job after each part of the stream; the last run finds an empty delivery."""
    marks = [-1, *cuts, 10 ** 6]
    parts = [[r for r in rows if low < (0 if r[6] is None else r[6]) <= high] for low, high in zip(marks, marks[1:])]
    for i, part in enumerate([*parts, []]):
        spark.createDataFrame([record(r) for r in part], FLIGHT_STRUCT).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        result = job(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/out", f"{tmp_path}/ck")
    return result.collect()


@pytest.mark.parametrize("cuts", [[], [700, 2500, 2501]])
def test_episodes_are_longest_runs(spark, tmp_path, cuts):
    rows = made_up_flights()
    want = []
    delayed = sorted((r for r in timely(rows) if r[4] is not None and r[4] >= 15), key=lambda r: (str(r[2]), r[5]))
    for source, own in itertools.groupby(delayed, key=lambda r: r[2]):
        runs = []
        for r in own:
            if not runs or r[5] - runs[-1][-1][5] > 30:
                runs.append([])
            runs[-1].append(r)
        want += [(str(source), x[0][5], x[-1][5], len({r[0] for r in x}), max(r[4] for r in x)) for x in runs]
    got = streamed(spark, tmp_path, rows, cuts, delay_stream.delay_episodes)
    minutes = [[(t.astimezone(dt.timezone.utc) - START).total_seconds() / 60 for t in (r.episode_start, r.episode_end)] for r in got]
    assert len(want) > 20 and max(w[3] for w in want) > 2
    assert sorted((str(r.source), *m, r.n_flights, r.max_delay) for r, m in zip(got, minutes)) == sorted(want)


@pytest.mark.parametrize("cuts", [[], [700, 2500, 2501]])
def test_endangered_pairs_come_once(spark, tmp_path, cuts):
    rows = made_up_flights()
    first = {}
    for r in timely(rows):
        first.setdefault(r[0], r)
    want = [(a[0], b[0], a[4], b[5] - a[5] - a[4]) for a in first.values() for b in first.values()
            if a[1] == b[1] and a[3] == b[2] and a[4] is not None and 45 <= b[5] - a[5] <= 180 and b[5] - a[5] - a[4] < 45]
    got = streamed(spark, tmp_path, rows, cuts, delay_stream.endangered_connections)
    assert len(want) > 50
    assert sorted(tuple(r) for r in got) == sorted(want)
