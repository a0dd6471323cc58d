"""Streaming jobs on landing folders the tests fill: late records, restarts from the same
checkpoint, first deliveries and retractions of replaced versions."""

import datetime as dt
import itertools
import os
import time

import pytest
from pyspark.sql import functions as F

from lexiroute.operators.flights import current_flights, delay_stats_by_origin
from lexiroute.streaming import feed_ingest, flight_stream, word_counts
from lexiroute.streaming.flight_stream import FLIGHT_STRUCT

UTC = dt.timezone.utc


def _t(h, m=0, day=1):
    return dt.datetime(2026, 3, day, h, m, tzinfo=UTC)


def _flight(fid, source, dep, loaded, delay=1.0, dest="BBB"):
    if delay is None:
        return (fid, "XX", 1, source, 2, dest, None, None, None, dep, loaded)
    return (fid, "XX", 1, source, 2, dest, delay, max(delay, 0.0), 1.0 if delay >= 15 else 0.0, dep, loaded)


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, FLIGHT_STRUCT).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")
    stamp = time.time()
    for root, _, files in os.walk(f"{landing}/{name}"):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))
    time.sleep(1.1)


def test_departures_per_hour_drops_late_records(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up flight records for the test.
    _land(spark, landing, "a", [_flight(1, "AAA", _t(12, 10), _t(0)), _flight(2, "AAA", _t(12, 40), _t(0)),
                                 _flight(3, "AAA", _t(20, 5), _t(0))])
    _land(spark, landing, "b", [_flight(5, "AAA", _t(15, 30), _t(1)), _flight(1, "AAA", _t(12, 10), _t(2), delay=30.0)])
    _land(spark, landing, "c", [_flight(4, "AAA", _t(5, 0), _t(3)), _flight(6, "AAA", _t(21, 10), _t(3))])
    rows = flight_stream.departures_per_hour(spark, f"{landing}/*/*.parquet", target, ckpt).collect()
    got = {(r.source, r.window_start.replace(tzinfo=None)): r.n_departures for r in rows}
    # The 05:00 departure lands after the watermark reached 14:05 and is dropped; the
    # re-delivered flight 1 is counted once.
    assert got == {("AAA", dt.datetime(2026, 3, 1, h)): n for h, n in ((12, 2), (15, 1), (20, 1), (21, 1))}


@pytest.mark.parametrize("cuts", [[], [0.3, 0.7]])
def test_departures_per_hour_follow_the_loading_order(spark, sf_small, tmp_path, cuts):
    flights = spark.read.parquet(os.path.join(sf_small, "flights.parquet"))
    rows = sorted(flights.select("loaded_at", "dep_time", "source", "flight_id").collect(), key=lambda r: r.loaded_at)
    want, seen = {}, None
    for _, together in itertools.groupby(rows, key=lambda r: r.loaded_at):
        together = [r for r in together if r.dep_time]
        for r in together:
            if seen is None or r.dep_time >= seen - dt.timedelta(hours=6):
                want.setdefault((r.source, r.dep_time.replace(minute=0, second=0, microsecond=0)), set()).add(r.flight_id)
        seen = max([r.dep_time for r in together] + ([seen] if seen else []), default=None)
    marks = [None, *[rows[int(c * len(rows))].loaded_at for c in cuts], None]
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, (low, high) in enumerate(zip(marks, marks[1:])):
        part = flights if low is None else flights.where(F.col("loaded_at") > low)
        (part if high is None else part.where(F.col("loaded_at") <= high)).write.parquet(f"{landing}/{i}")
        got = flight_stream.departures_per_hour(spark, f"{landing}/*/*.parquet", target, ckpt)
    got = got.collect()
    assert len(got) == len(want)
    assert {(r.source, r.window_start): r.n_departures for r in got} == {k: len(v) for k, v in want.items()}


def test_first_delivery_and_restart(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    glob = f"{landing}/*/*.parquet"
    # Made-up flight records for the test.
    b1 = [_flight(1, "AAA", _t(8), _t(1), 5.0), _flight(1, "AAA", _t(8), _t(2), 50.0), _flight(2, "BBB", _t(9), _t(1))]
    b2 = [_flight(1, "AAA", _t(8), _t(3), 7.0), _flight(3, "CCC", _t(9), _t(3)), _flight(2, "BBB", _t(9), _t(1))]
    _land(spark, landing, "a", b1)
    first = flight_stream.dedup_first_delivery(spark, glob, target, ckpt)
    assert sorted((r.flight_id, r.dep_delay) for r in first.collect()) == [(1, 5.0), (2, 1.0)]
    _land(spark, landing, "b", b2)
    again = flight_stream.dedup_first_delivery(spark, glob, target, ckpt)
    assert sorted((r.flight_id, r.dep_delay) for r in again.collect()) == [(1, 5.0), (2, 1.0), (3, 1.0)]


def test_origin_state_retracts_replaced_versions(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    glob = f"{landing}/*/*.parquet"
    # Made-up flight records for the test; flight 1 moves from AAA to CCC and its delay changes.
    b1 = [_flight(1, "AAA", _t(8), _t(1), 40.0), _flight(2, "AAA", _t(9), _t(1), 3.0), _flight(3, "BBB", _t(9), _t(1), None)]
    b2 = [_flight(1, "CCC", _t(8), _t(2), 10.0), _flight(2, "AAA", _t(9), _t(1), 3.0), _flight(4, "AAA", _t(7), _t(2), 20.0)]
    b3 = [_flight(1, "AAA", _t(8), _t(1), 40.0), _flight(4, "AAA", _t(7), _t(3), -2.0)]
    all_rows = []
    for name, rows in (("a", b1), ("b", b2)):
        _land(spark, landing, name, rows)
        all_rows += rows
    flight_stream.origin_delay_state(spark, glob, target, ckpt)
    _land(spark, landing, "c", b3)
    all_rows += b3
    got = flight_stream.origin_delay_state(spark, glob, target, ckpt)
    want = delay_stats_by_origin(current_flights(spark.createDataFrame(all_rows, FLIGHT_STRUCT)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_word_counts_stream_counts_repeated_lines_once(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = word_counts.LINE_STRUCT
    rows1 = [(1, "cf", 1, "Le patient"), (1, "cf", 2, "du patient")]
    rows2 = [(1, "cf", 2, "du patient"), (2, "cp", 1, "Examen")]
    for name, rows in (("a", rows1), ("b", rows2)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")
        time.sleep(1.1)
    got = word_counts.stream_word_counts(spark, f"{landing}/*/*.parquet", target, ckpt).collect()
    assert sorted((r.collection, r.word, r["count"]) for r in got) == [
        ("cf", "du", 1), ("cf", "le", 1), ("cf", "patient", 2), ("cp", "examen", 1)]


def test_flight_files_landed_together_take_one_micro_batch(spark, tmp_path):
    landing, target, ckpt = tmp_path / "in", str(tmp_path / "out"), tmp_path / "ck"
    batches = 0
    for names in (["a", "b", "c", "d"], ["e", "f"]):
        for name in names:  # made-up flight files for the test
            (landing / f"file_name={name}").mkdir(parents=True)
            (landing / f"file_name={name}" / "flights.csv").write_text("src,source,dst,dest,dep_delay,dep_delay_new,dep_del15\n1,AAA,2,BBB,3.0,3.0,0.0\n\nx\n")
        rows = feed_ingest.ingest_flight_files(spark, str(landing), target, str(ckpt)).collect()
        batches += 1
        assert len([f for f in os.listdir(ckpt / "commits") if f.isdigit()]) == batches
    assert sorted((r.file_name, r.line_no, r.source) for r in rows) == [
        (name, line, source) for name in "abcdef" for line, source in ((2, "AAA"), (4, None))]
