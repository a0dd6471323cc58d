"""Mix sources by temperature: small sources are repeated until their share of the tokens
meets a target, and every document is used at least once.

A source with n tokens gets a weight proportional to n ** exponent.  Exponent 1 keeps the
natural shares, 0 makes all sources equal; the exponent is found by bisection.  Each source
is dealt into blocks by a hash of its documents; every pass over the source takes the blocks
in a new order, and the last pass stops at the block that meets the source's budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiroute.llm.tables import stored, text_or_empty
from lexiroute.sources.tables import read_table

BLOCKS = 256
REPETITION_LIMIT = 4.0
STEPS, ROUNDS = 5, 8


def token_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens`` (words between white space) and the ``block`` of the document's source."""
    return docs.withColumns({
        "n_tokens": F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "block": F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(BLOCKS)).cast("int")})


def mixing_exponent(sources: DataFrame, repetition_limit: float | None = None,
                    target_entropy: float | None = None) -> float:
    """The exponent nearest to 0 that keeps the most repeated source within
    ``repetition_limit`` passes, or the one whose weights have ``target_entropy`` (in nats).

    Both measures fall as the exponent grows, so it is bisected, ``STEPS`` halvings in each
    pass over the table of sources (``source``, ``tokens`` above 0).  A target outside what
    exponents from 0 to 1 reach gives the nearer end."""
    low, high = 0.0, 1.0
    parts = 2 ** STEPS
    for _ in range(ROUNDS):
        width = (high - low) / parts
        grid = F.explode(F.sequence(F.lit(0), F.lit(parts)))
        tried = (sources.select((F.col("tokens") / sources.agg(F.max("tokens")).scalar()).alias("n"), grid.alias("i"))
                        .withColumn("e", F.lit(low) + F.col("i") * F.lit(width))
                        .withColumn("w", F.pow("n", "e"))
                        .groupBy("i").agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.log("w")).alias("wlogw"),
                                          F.max(F.pow("n", F.col("e") - 1)).alias("passes")))
        if target_entropy is not None:
            over = F.log("w") - F.col("wlogw") / F.col("w") > F.lit(target_entropy)
        else:
            over = F.col("passes") > F.lit(REPETITION_LIMIT if repetition_limit is None else repetition_limit)
        last_over = tried.where(over).agg(F.max("i")).first()[0]
        if last_over is None:
            return low
        if last_over == parts:
            return high
        low, high = low + last_over * width, low + (last_over + 1) * width
    return high


def block_passes(counted: DataFrame, repetition_limit: float | None = None,
                 target_entropy: float | None = None) -> DataFrame:
    """How often each block of each source is used: ``source``, ``block``, ``passes``,
    ``weight`` (the source's target share) and ``places`` (where each pass takes the block,
    from 0 to 1 through the whole mixture)."""
    blocks = stored(counted.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources.where("tokens > 0"), repetition_limit, target_entropy)
    largest = sources.agg(F.max("tokens")).scalar()
    all_weights = sources.agg(F.sum(F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))))).scalar()
    budgets = sources.select(
        F.col("source").alias("_source"), F.col("tokens").alias("source_tokens"),
        F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent)) / all_weights).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / largest, F.lit(exponent - 1))).otherwise(1.0).alias("repeat"))
    rounds = F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeat") - 1e-9).cast("int") - 1)).alias("pass")
    dealt = blocks.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).select("*", rounds)
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "pass", "block"), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at = F.col("pass") + F.when(F.col("source_tokens") > 0, before / F.col("source_tokens")).otherwise(0.0)
    return (dealt.withColumn("at", at).where((F.col("pass") == 0) | (F.col("at") < F.col("repeat") - 1e-9))
                 .groupBy("source", "block")
                 .agg(F.count(F.lit(1)).cast("int").alias("passes"), F.first("weight").alias("weight"),
                      F.array_sort(F.collect_list(F.col("at") / F.col("repeat"))).alias("places")))


def mix_sources(docs: DataFrame, repetition_limit: float | None = None,
                target_entropy: float | None = None) -> DataFrame:
    """Repeat documents so that sources meet their target shares.

    Returns the columns of ``docs``, one row per use of a document, plus ``mix_tokens``,
    ``mix_weight`` (target share of its source), ``mix_pass`` (from 0) and ``mix_place``
    (sorting by it interleaves the sources at their shares).  Every row of ``docs`` is used at
    least once.  A null source is a source of its own; documents without words are used once
    per pass of their block; an empty table gives no rows."""
    counted = token_counts(docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)],
                                       "doc_id", "source", "text"))
    plan = stored(block_passes(counted.select("source", "block", "n_tokens"), repetition_limit, target_entropy), "mix") \
        .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "passes", "weight", "places")
    uses = counted.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    kept = [F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)]
    return uses.select(*kept, F.col("n_tokens").alias("mix_tokens"), F.col("weight").alias("mix_weight"),
                       F.posexplode("places").alias("mix_pass", "mix_place"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture over all documents: one row per use, without the texts."""
    return (mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
            .select("doc_id", "source", "mix_tokens", "mix_weight", "mix_pass", "mix_place"))
