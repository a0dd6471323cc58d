"""Itemset-mining jobs over the exam corpus: one basket of non-stop words per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.operators import mining, text
from lexiroute.sources import corpus
from lexiroute.sources.tables import read_table

MIN_SUPPORT = 0.9
MIN_CONFIDENCE = 0.95
TOP_K = 20


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "exam_files")
    lines = corpus.corpus_lines(files, read_table(spark, tables_dir, "exam_lines"))
    nonstop = text.remove_stopwords(text.tokenize(lines), read_table(spark, tables_dir, "stopwords"))
    return mining.baskets(files, nonstop)


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct non-stop words per exam file, empty files included."""
    return _baskets(spark, tables_dir).select("file_id", "collection", "items")


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Word sets in at least ``min_support`` of a collection's baskets."""
    return mining.frequent_itemsets(_baskets(spark, tables_dir), min_support)


def top_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """The k most frequent itemsets per collection in a total order."""
    mining.check_parameters(min_support, None, k)
    return mining.top_frequent_itemsets(_baskets(spark, tables_dir), min_support, k)


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X => y per collection with confidence, lift and support."""
    return mining.association_rules(_baskets(spark, tables_dir), min_support, min_confidence)


def maximal_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent word sets that no larger frequent set contains."""
    return mining.maximal_itemsets(mining.frequent_itemsets(_baskets(spark, tables_dir), min_support))


def cooccurring_word_pairs(spark: SparkSession, tables_dir: str, min_share: float = 0.2) -> DataFrame:
    """Word pairs occurring together in at least ``min_share`` of a collection's files."""
    return mining.cooccurring_pairs(_baskets(spark, tables_dir), min_share).drop("n_files")


def word_cooccurrence_by_year(spark: SparkSession, tables_dir: str, min_share: float = 0.2) -> DataFrame:
    """Word pairs occurring together in at least ``min_share`` of the files of a collection and exam year."""
    return mining.cooccurring_pairs(_baskets(spark, tables_dir), min_share, ("collection", "year"))


def top_itemsets_by_year(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """The k most frequent word sets per collection and exam year."""
    return mining.top_frequent_itemsets(_baskets(spark, tables_dir), min_support, k, ("collection", "year"))


def sampled_top_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT, k: int = TOP_K,
                         fraction: float = 0.2) -> DataFrame:
    """The k most frequent word sets of a fifth of the files, with estimated support and its error bound."""
    return mining.sampled_top_itemsets(_baskets(spark, tables_dir), min_support, k, fraction)


def corpus_itemset_report(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                          min_confidence: float = MIN_CONFIDENCE, k: int = TOP_K) -> DataFrame:
    """The whole itemset job: validate, build baskets, mine per collection, top k."""
    mining.check_parameters(min_support, min_confidence, k)
    top = mining.top_frequent_itemsets(_baskets(spark, tables_dir), min_support, k)
    return top.select("collection", "rank", "items", F.col("freq").cast("bigint"))


def frequent_itemsets_by_year(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent word sets per collection and exam year, condensed to those that no further word
    joins without losing files: a year with one file would otherwise list every subset of its words."""
    return mining.closed_itemsets(_baskets(spark, tables_dir), min_support, ("collection", "year"))


def sampled_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Closed frequent word sets of a fifth of each collection's files, with a bound on their error."""
    return mining.sampled_closed_itemsets(_baskets(spark, tables_dir), min_support)
