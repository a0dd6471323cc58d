"""Upsert idempotency and resumable loading, checked against the batch results."""

import os

from pyspark.sql import functions as F

from lexiroute.operators.flights import current_flights
from lexiroute.plans import corpus_jobs, corpus_sql
from lexiroute.plans.incremental import (load_corpus_resumable, merge_flights, merge_history, read_current, read_history,
                                         upsert_in_arrival_batches)
from lexiroute.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of_spark


def test_merge_is_idempotent_and_ignores_older(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    flights = read_table(spark, d, "flights")
    target = str(tmp_path / "t")
    cut = flights.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    early = flights.where(F.unix_micros("loaded_at") <= cut)
    late = flights.where(F.unix_micros("loaded_at") > cut)
    merge_flights(spark, target, early)
    merge_flights(spark, target, late)
    before = rows_of_spark(read_current(spark, target))
    assert merge_flights(spark, target, late) == 0
    assert merge_flights(spark, target, early) == 0
    assert rows_of_spark(read_current(spark, target)) == before
    assert before == rows_of_spark(current_flights(flights))


def test_resumable_load_after_stops(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    files, lines = read_table(spark, d, "exam_files"), read_table(spark, d, "exam_lines")
    target = str(tmp_path / "load")
    load_corpus_resumable(spark, files, lines, target, n_batches=3, stop_after=1)
    load_corpus_resumable(spark, files, lines, target, n_batches=3, stop_after=1)
    out = load_corpus_resumable(spark, files, lines, target, n_batches=3)
    assert_same(out, d, corpus_sql.READ_CORPUS_LINES_SQL)


def test_files_and_flights_that_arrive_later_are_added(spark, sf_small, tmp_path):
    files, lines = read_table(spark, sf_small, "exam_files"), read_table(spark, sf_small, "exam_lines")
    for part in (files.where("file_id % 2 = 0"), files, files):
        out = load_corpus_resumable(spark, part, lines, str(tmp_path / "load"))
    assert_same(out, sf_small, corpus_sql.READ_CORPUS_LINES_SQL)
    flights = read_table(spark, sf_small, "flights")
    for part in (flights.where("flight_id % 2 = 0"), flights, flights):
        current = upsert_in_arrival_batches(spark, part, str(tmp_path / "flights"))
    assert rows_of_spark(current) == rows_of_spark(current_flights(flights))


def test_history_is_the_same_in_any_order(spark, tmp_path):
    # Made-up deliveries of two flights: delays at each time of loading, one of them repeated, one changed back.
    delays = [(1, 1, 5.0), (1, 2, 5.0), (1, 3, 9.0), (1, 4, 5.0), (1, 4, 5.0), (2, 2, None), (2, 5, None), (2, 6, 1.0)]
    rows = spark.createDataFrame(delays, "flight_id long, hour long, dep_delay double").selectExpr(
        "flight_id", "'XX' carrier", "1L src", "'AAA' source", "2L dst", "'BBB' dest", "dep_delay", "dep_delay dep_delay_new",
        "0D dep_del15", "timestamp_seconds(0) dep_time", "timestamp_seconds(hour * 3600) loaded_at")
    for name, order in (("forwards", [1, 2, 3, 4, 5, 6]), ("mixed", [4, 1, 6, 3, 3, 2, 5, 1])):
        for hour in order:
            merge_history(spark, str(tmp_path / name), rows.where(F.hour("loaded_at") == hour))
        got = read_history(spark, str(tmp_path / name)).select("flight_id", "version", "dep_delay", F.hour("valid_from"), F.hour("valid_to"))
        assert sorted(map(tuple, got.collect())) == [(1, 1, 5.0, 1, 3), (1, 2, 9.0, 3, 4), (1, 3, 5.0, 4, None),
                                                     (2, 1, None, 2, 6), (2, 2, 1.0, 6, None)]


def test_empty_deliveries(spark, sf_small, tmp_path):
    flights = read_table(spark, sf_small, "flights")
    for part in (flights.limit(0), flights, flights.limit(0)):
        merge_flights(spark, str(tmp_path / "current"), part)
        merge_history(spark, str(tmp_path / "history"), part)
        n = part.select("flight_id").distinct().count()
        assert n == 0 or read_current(spark, str(tmp_path / "current")).count() == n
    assert rows_of_spark(read_current(spark, str(tmp_path / "current"))) == rows_of_spark(current_flights(flights))
    assert read_history(spark, str(tmp_path / "history")).where("valid_to is null").count() == read_current(spark, str(tmp_path / "current")).count()


def test_corpus_loads_in_few_batches(spark, sf_small, tmp_path):
    corpus_jobs.corpus_ingest_resumable(spark, sf_small, str(tmp_path / "load"))
    assert spark.read.parquet(str(tmp_path / "load/progress")).count() <= 4
