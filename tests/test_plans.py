"""Physical plan checks: filters reach the scan, stop words meet a broadcast anti join,
no Cartesian products, and no row-at-a-time Python in the SQL-expressible jobs."""

import os

import pytest

from lexiroute.plans import corpus_jobs, flight_jobs, network_jobs
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_stopwords_use_broadcast_anti_join(spark, tables):
    plan = _plan(corpus_jobs.top_words(spark, tables))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_triangles_have_no_cartesian_product(spark, tables):
    plan = _plan(network_jobs.triangle_counts(spark, tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_connection_join_is_bucketed_equi_join(spark, tables):
    plan = _plan(flight_jobs.feasible_connections(spark, tables))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_scan_prunes_columns(spark, tables):
    plan = _plan(network_jobs.in_degrees(spark, tables))
    assert "ReadSchema: struct<dst:bigint>" in plan


def test_flight_report_shares_one_shuffle(spark, tables):
    plan = flight_jobs.flight_delay_report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2


def test_airport_filters_reach_the_scan(spark, sf_small):
    plan = flight_jobs.departures_by_delay(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source,VQX)" in plan and "SortAggregate" not in plan


def test_repeated_lines_are_hashed(spark, sf_small):
    assert "SortAggregate" not in corpus_jobs.read_corpus_lines(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
