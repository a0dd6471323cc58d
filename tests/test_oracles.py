"""Every job with a DuckDB statement must return exactly the statement's rows."""

import os

import pytest

from lexiroute.plans import (corpus_jobs, corpus_sql, flight_jobs, flight_sql, mining_jobs, mining_sql,
                             network_jobs, network_sql)
from tests.conftest import data_root
from tests.oracle import assert_same

CORPUS = ["read_corpus_lines", "read_corpus_documents", "read_stopwords", "tokenize", "remove_stopwords",
          "word_counts", "word_counts_by_year", "vocabulary_size", "total_words", "rank_words", "top_words",
          "document_frequency", "stopword_share", "top_words_per_file", "tfidf_top_terms",
          "vocabulary_growth_by_year", "collection_vocabulary_difference", "repeated_lines_across_files",
          "bigram_counts", "corpus_word_report", "collection_keywords", "exam_question_bank"]
FLIGHTS = ["departures_by_delay", "delayed_departures", "itinerary_legs", "early_legs", "destinations",
           "two_hop_paths", "next_onward_flight", "feasible_connections", "delay_stats_by_origin", "on_time_by_carrier_month",
           "busiest_airport_pairs", "worst_delays_per_origin_day", "unknown_flight_codes", "flight_delay_report",
           "carrier_delay_summary", "departures_by_carrier_hour", "delay_against_trend", "airport_scorecard",
           "schedule_reconciliation", "flight_history", "alternate_airports"]
NETWORK = ["property_graph", "degrees", "in_degrees", "out_degrees", "in_out_degrees", "transfer_ratios",
           "graph_size", "triangle_counts", "global_triangle_count", "clustering_coefficient",
           "degree_distribution", "airline_network_summary", "reciprocal_routes", "route_dedup",
           "route_quality_report", "duplicate_airport_codes", "route_network_report"]
MINING = ["baskets", "frequent_itemsets", "top_itemsets", "corpus_itemset_report", "maximal_frequent_itemsets",
          "association_rules", "cooccurring_word_pairs"]

CASES = ([(n, corpus_jobs, corpus_sql, d) for n in CORPUS for d in ("sf0.001", "odd")]
         + [(n, flight_jobs, flight_sql, d) for n in FLIGHTS for d in ("sf0.001", "odd")]
         + [(n, network_jobs, network_sql, d) for n in NETWORK for d in ("sf0.001", "odd")]
         + [(n, mining_jobs, mining_sql, "sf0.01") for n in MINING])


@pytest.mark.parametrize("name,jobs,sql,folder", CASES, ids=[f"{c[0]}-{c[3]}" for c in CASES])
def test_job_matches_statement(spark, name, jobs, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(sql, name.upper() + "_SQL"))


def test_current_flights_upsert_matches(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    out = flight_jobs.flights_current_upsert(spark, tables, str(tmp_path / "current"))
    assert_same(out, tables, flight_sql.FLIGHTS_CURRENT_SQL)
