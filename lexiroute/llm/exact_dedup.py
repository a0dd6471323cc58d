"""Exact duplicates found by comparing recipes: ordered lists of verified chunk identifiers.

A text is cut where its content says so (the first sentence or line end after a minimum
length), so equal texts give equal chunks.  Each distinct chunk is moved once to verify that
its identifier stands for no other chunk; after that only lists of identifiers travel, never
whole documents."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.tables import lower_ascii, stored, text_or_empty
from lexiroute.sources.tables import read_table

MIN_CHUNK, MAX_CHUNK = 512, 4096


def content_chunks(text: Column, smallest: int = MIN_CHUNK, largest: int = MAX_CHUNK) -> Column:
    """Cut a text into chunks that end at the first sentence or line end after ``smallest``
    characters, or after ``largest``; joined together they are the text again."""
    pattern = rf"(?s).{{{smallest},{largest}}}?[.!?\n]|.{{1,{largest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column, seed: int, bits: int = 128) -> Column:
    """A digest of ``bits`` bits as a pair of integers; another seed gives unrelated digests."""
    halves = [F.xxhash64(F.lit(seed), chunk), F.xxhash64(chunk, F.lit(seed))]
    if bits < 128:
        halves = [F.pmod(halves[0], F.lit(1 << bits)), F.lit(0).cast("long")]
    return F.struct(halves[0].alias("a"), halves[1].alias("b"))


def verified_seed(texts: DataFrame, bits: int = 128) -> int:
    """The first seed under which no two different chunks of ``texts`` share an identifier."""
    chunks = texts.select(F.explode(content_chunks(F.col("text"))).alias("chunk"))
    for seed in count():
        distinct = chunks.select(chunk_id(F.col("chunk"), seed, bits).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed


def exact_duplicates(docs: DataFrame, bits: int = 128) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  A null text counts as empty, and all
    empty texts are one group.  Null ids rank lowest; of repeated rows with the same
    ``doc_id`` exactly one is kept."""
    texts = docs.select("doc_id", lower_ascii(text_or_empty()).alias("text"))
    seed = verified_seed(texts, bits)
    recipes = stored(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
        F.transform(content_chunks(F.col("text")), lambda c: chunk_id(c, seed, bits)).alias("recipe")), "recipes")
    groups = (recipes.groupBy("recipe")
                     .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
                     .where("group_size > 1"))
    return (recipes.join(groups, "recipe", "left")
                   .select("doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                           F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                           (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
