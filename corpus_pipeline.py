"""From raw documents to a store of training tokens.

``run(spark, tables_dir)`` passes the table ``documents`` through ``STAGES``.  Each stage takes
the documents that the one before has kept, written as Parquet, and returns documents with the
same columns; the last returns the place and checksum of each document in the token store."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm import decontamination, mixing, quality_network, similarity_join, token_store
from lexiroute.llm.tables import bound_batches, stored
from lexiroute.session import scratch_path
from lexiroute.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all columns but the text in one, so that none can clash with its own."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def _place(docs: DataFrame) -> Column:
    """A number for each row of a stored table, which stays the same however scans are split."""
    file = docs.metadataColumn("_metadata")
    return F.xxhash64(file["file_name"], file["row_index"])


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored documents less some rows, given by place and id.  Only the places and ids of those rows are moved."""
    dropped = stored(rows.select(F.col("row").alias("_place"), F.col("doc_id").alias("_id")).distinct(), "dropped")
    packed = _packed(docs, "doc_id", "text").withColumn("place", _place(docs))
    same = (F.col("place") == F.col("_place")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return _unpacked(packed.join(dropped, same, "left_anti"), docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects; null texts are judged as empty.

    Batches are bounded from the first stage on, since executors keep the memory that large ones once took."""
    bound_batches(spark)
    net = quality_network.train(docs, read_table(spark, tables_dir, "labels"))
    scored = quality_network.scored(_packed(docs, "text"), net)
    return _unpacked(scored.where(F.col("quality_score") >= quality_network.ACCEPT), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of near copies; texts without words all stay."""
    return _without(docs, similarity_join.similar_documents(docs, _place(docs)).where("not representative"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item; null and empty texts repeat none."""
    return _without(docs, decontamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), _place(docs)))


def repeat_small_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until the mixture meets its target weights.

    The rows are in the order of the mixture, and so are the files that they are written to.  Sorting moves every
    copy of every text, so shuffle files are deleted as soon as a table is written."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)
    mixed = mixing.mix_sources(_packed(docs, "doc_id", "source", "text"))
    return _unpacked(mixed.orderBy("mix_place", "doc_id"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token store, documents in the order of the files they are read from, and report what it holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    return token_store.token_digests(token_store.write_token_store(docs, scratch_path(spark, "tokens"), tokenizer, order=()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", repeat_small_sources),
    ("token-ID / binary output", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
