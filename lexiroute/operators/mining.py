"""Frequent word sets over per-file baskets, mined with MLlib's parallel FP-Growth.

A basket is the set of distinct non-stop words of one exam file; files without such words
give an empty basket, which still counts towards the number of baskets N.  An itemset X
is frequent when ``freq(X) >= ceil(min_support * N)`` (double arithmetic, as FP-Growth
computes it).  Baskets are grouped (by collection, or collection and year) and each group
is mined separately with its own N; the groups are few and known up front, and each fit is
itself a distributed job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.ranking import dense_rank_rows, top_k_per_group


def check_parameters(min_support: float, min_confidence: float | None = None, k: int | None = None) -> None:
    """Refuse out-of-range parameters before any work is done."""
    if not (0.0 <= min_support <= 1.0):
        raise ValueError(f"min_support must lie in [0, 1], got {min_support}")
    if min_confidence is not None and not (0.0 <= min_confidence <= 1.0):
        raise ValueError(f"min_confidence must lie in [0, 1], got {min_confidence}")
    if k is not None and k <= 0:
        raise ValueError(f"k must be positive, got {k}")


def baskets(files: DataFrame, nonstop_tokens: DataFrame, keep: Sequence[str] = ("collection", "year")) -> DataFrame:
    """One basket per file: its distinct words sorted by code point; [] when it has none."""
    per_file = (nonstop_tokens.select("file_id", "word").distinct()
                              .groupBy("file_id").agg(F.array_sort(F.collect_list("word")).alias("items")))
    empty = F.array().cast("array<string>")
    return (files.select("file_id", *keep).join(per_file, "file_id", "left")
                 .select("file_id", *keep, F.coalesce("items", empty).alias("items")))


def _group_filter(group_cols: Sequence[str], key: tuple):
    cond = F.lit(True)
    for c, v in zip(group_cols, key):
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def _materialize(df: DataFrame) -> DataFrame:
    """Keep the baskets in memory once: every group's fit then filters them instead of
    re-running tokenization (a lost block is recomputed from the same deterministic plan)."""
    df = df.cache()
    df.count()
    return df


def _fit(group_baskets: DataFrame, min_support: float, min_confidence: float = 0.8):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        group_baskets.select("items"))


def frequent_itemsets(basket_df: DataFrame, min_support: float, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Every non-empty word set in at least ``ceil(min_support * N)`` baskets of its group."""
    check_parameters(min_support)
    keyed = basket_df.select(*group_cols, "items")
    basket_df = _materialize(_cut_to(keyed, _frequent_words(keyed, group_cols, min_support), group_cols))

    def mine(group_baskets, lits):
        model = _fit(group_baskets, min_support)
        return model.freqItemsets.select(*lits, F.array_sort("items").alias("items"),
                                         F.col("freq").cast("bigint").alias("freq"))

    return _mine_groups(basket_df, group_cols, mine, [("items", "array<string>"), ("freq", "bigint")], "itemsets")


def _need(n, min_support: float):
    return F.ceil(n.cast("double") * F.lit(float(min_support)))


def _frequent_words(basket_df: DataFrame, group_cols, min_support: float) -> DataFrame:
    """Single words in enough baskets of their group, with ``freq`` and the group's size ``_n``."""
    n = basket_df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (basket_df.select(*group_cols, F.explode("items").alias("item"))
                     .groupBy(*group_cols, "item").agg(F.count(F.lit(1)).alias("freq"))
                     .join(n, list(group_cols)).where(F.col("freq") >= _need(F.col("_n"), min_support)))


def _cut_to(basket_df: DataFrame, words: DataFrame, group_cols) -> DataFrame:
    """Baskets with only the given words of their group; emptied baskets stay, so N does too."""
    keep = words.groupBy(*group_cols).agg(F.collect_list("item").alias("_keep"))
    return basket_df.join(keep, list(group_cols), "left").select(*group_cols, F.array_sort(F.array_intersect(
        "items", F.coalesce("_keep", F.array().cast("array<string>")))).alias("items"))


def _mine_groups(basket_df: DataFrame, group_cols, mine, extra, purpose: str) -> DataFrame:
    """Mine every group and write its result to its own folder of one table in the
    checkpoint folder; the table is read back once, so the result has a short lineage
    whatever the group count.  The groups' fits are independent Spark jobs and are
    submitted concurrently, so small groups share the cluster instead of queueing."""
    from concurrent.futures import ThreadPoolExecutor

    from lexiroute.session import scratch_path

    spark = basket_df.sparkSession
    # One row per group with a frequent word; the others have no frequent set.
    keys = [tuple(r) for r in basket_df.where(F.size("items") > 0).select(*group_cols).distinct().orderBy(*group_cols).collect()]
    out = scratch_path(spark, purpose)
    schema = ", ".join([f"{c} {basket_df.schema[c].dataType.simpleString()}" for c in group_cols] +
                       [f"{c} {t}" for c, t in extra])
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out}/group-empty")

    def run(i_key):
        i, key = i_key
        lits = [F.lit(v).cast(basket_df.schema[c].dataType).alias(c) for c, v in zip(group_cols, key)]
        mine(basket_df.where(_group_filter(group_cols, key)), lits).write.mode("overwrite").parquet(f"{out}/group-{i:06d}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_FITS, len(keys)))) as pool:
            list(pool.map(run, enumerate(keys)))
    finally:
        # The result is read back from its own files, so the cached baskets can go.
        basket_df.unpersist()
    return spark.read.schema(schema).parquet(f"{out}/group-*")


# Groups mined at the same time; each fit is itself a distributed job.
MAX_CONCURRENT_FITS = 8


def top_itemsets(itemsets: DataFrame, k: int, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """The first k itemsets per group: freq descending, size ascending, then items compared
    element by element (shorter prefix first)."""
    check_parameters(0.0, None, k)
    ranked = top_k_per_group(itemsets, group_cols,
                             [F.col("freq").desc(), F.size("items").asc(), F.col("items").asc()], k)
    return ranked.select(*group_cols, "rank", "items", "freq")


def association_rules(basket_df: DataFrame, min_support: float, min_confidence: float,
                      group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Rules X => y with confidence >= min_confidence between frequent sets of each group."""
    check_parameters(min_support, min_confidence)
    keyed = basket_df.select(*group_cols, "items")
    basket_df = _materialize(_cut_to(keyed, _frequent_words(keyed, group_cols, min_support), group_cols))

    def mine(group_baskets, lits):
        model = _fit(group_baskets, min_support, min_confidence)
        return model.associationRules.select(
            *lits, F.array_sort("antecedent").alias("antecedent"), F.col("consequent"),
            F.col("confidence").cast("double"), F.col("lift").cast("double"), F.col("support").cast("double"))

    return _mine_groups(basket_df, group_cols, mine,
                        [("antecedent", "array<string>"), ("consequent", "array<string>"),
                         ("confidence", "double"), ("lift", "double"), ("support", "double")], "rules")


def top_frequent_itemsets(basket_df: DataFrame, min_support: float, k: int,
                          group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """The first k frequent sets per group, found level by level.

    In the top-k order (freq descending, size ascending, then items) every subset of a set
    ranks ahead of it.  So sets of n + 1 words need only be built from sets of n words that
    are still among the best k: at most about k * k / 2 candidates per group and level, and
    at most log2(k + 1) levels, however many frequent sets there are."""
    from lexiroute.session import checkpoint_root

    check_parameters(min_support, None, k)
    checkpoint_root(basket_df.sparkSession)
    group, order = list(group_cols), [F.col("freq").desc(), F.size("items").asc(), F.col("items").asc()]
    keyed = basket_df.select(*group, "items")
    singles = top_k_per_group(_frequent_words(keyed, group, min_support).withColumn("items", F.array("item")), group, order, k)
    singles = singles.checkpoint(eager=True)
    cut = _cut_to(keyed, singles, group).checkpoint(eager=True)
    need = singles.groupBy(*group).agg(_need(F.max("_n"), min_support).alias("_need"))
    best, size = singles.select(*group, "items", "freq"), 1
    while True:
        last = best.where(F.size("items") == size)
        words = singles.select(*group, "item")
        wider = (last.join(words, group).where(F.col("item") > F.element_at("items", -1))
                     .groupBy(*group).agg(F.collect_list(F.concat("items", F.array("item"))).alias("_sets")))
        found = (cut.join(wider, group).select(*group, F.explode(F.filter(
                        "_sets", lambda s: F.size(F.array_intersect(s, F.col("items"))) == size + 1)).alias("items"))
                    .groupBy(*group, "items").agg(F.count(F.lit(1)).alias("freq"))
                    .join(need, group).where(F.col("freq") >= F.col("_need")).drop("_need"))
        best = top_k_per_group(best.unionByName(found), group, order, k).drop("rank").checkpoint(eager=True)
        size += 1
        if best.where(F.size("items") == size).isEmpty():
            return top_itemsets(best, k, group)


def maximal_itemsets(itemsets: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Frequent sets that no larger frequent set of the group contains.

    Frequent sets are closed under subsets, so X is not maximal exactly when some
    frequent set of size |X| + 1 contains it: every set of size >= 2 marks its subsets
    that lack one element, and those are removed by an anti join."""
    larger = itemsets.where(F.size("items") >= 2)
    subsets = larger.select(*group_cols, F.explode(F.transform(
        F.sequence(F.lit(0), F.size("items") - 1),
        lambda i: F.filter("items", lambda x, j: j != i))).alias("items")).distinct()
    return itemsets.join(subsets, [*group_cols, "items"], "left_anti")


def closed_itemsets(basket_df: DataFrame, min_support: float, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Frequent sets to which no word can be added without losing baskets.

    They stand for all frequent sets: each is part of a closed one, with its ``freq`` the greatest among
    those.  A group of one basket has one closed set, however many words it holds.

    Starts from the words that all baskets of a group share.  Each round adds every possible word to the
    newest sets, and with it all words that then occur in the same baskets.  Baskets are cut to frequent
    words and equal ones counted together before."""
    from lexiroute.session import checkpoint_root

    check_parameters(min_support)
    checkpoint_root(basket_df.sparkSession)
    group, keyed = list(group_cols), basket_df.select(*group_cols, "items")
    words = _frequent_words(keyed, group, min_support).checkpoint(eager=True)
    patterns = _cut_to(keyed, words, group).groupBy(*group, F.col("items").alias("_basket")).agg(
        F.count(F.lit(1)).alias("_times")).checkpoint(eager=True)
    need = words.groupBy(*group).agg(_need(F.max("_n"), min_support).alias("_need"))
    newest = words.groupBy(*group).agg(F.array_sort(F.collect_list(F.when(F.col("freq") == F.col("_n"), F.col("item")))).alias("items"),
                                       F.max("_n").alias("freq")).checkpoint(eager=True)
    found = newest
    while not newest.isEmpty():
        more = F.array_except("_basket", "items")
        held = (newest.drop("freq").join(patterns, group).where(F.size(F.array_except("items", "_basket")) == 0)
                      .select(*group, "items", "_times", more.alias("_more"), F.explode(more).alias("_added")))
        together = held.select(*group, "items", "_added", "_times", F.explode("_more").alias("_word")).groupBy(
            *group, "items", "_added", "_word").agg(F.sum("_times").alias("_times"))
        wider = together.groupBy(*group, "items", "_added").agg(
            F.max("_times").alias("freq"), F.collect_list(F.struct("_times", "_word")).alias("_words"))
        always = F.transform(F.filter("_words", lambda w: w["_times"] == F.col("freq")), lambda w: w["_word"])
        newest = (wider.join(need, group).where(F.col("freq") >= F.col("_need"))
                       .select(*group, F.array_sort(F.concat("items", always)).alias("items"), "freq").distinct()
                       .join(found.select(*group, "items"), [*group, "items"], "left_anti")
                       .select(*group, "items", "freq").checkpoint(eager=True))
        found = found.unionByName(newest)
    return found.where(F.size("items") > 0)


def cooccurring_pairs(basket_df: DataFrame, min_share: float, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Word pairs found together in at least ``ceil(min_share * N)`` baskets of a group,
    with joint and single basket counts, the group's size and their Jaccard index.

    Counted level-wise rather than by full itemset mining (which at a low share would
    enumerate every frequent set of any size): words below the threshold cannot be in a
    frequent pair, so each basket is first cut down to its frequent words.  A basket then
    yields at most F(F-1)/2 pairs, F being the number of frequent words of its group,
    which is at most (average basket size) / min_share; pair counts aggregate partially
    in every task before the shuffle."""
    check_parameters(min_share)
    # Read three times below (group sizes, single counts, pairs): written once to the
    # checkpoint folder, so no executor memory stays pinned after the job.
    from lexiroute.session import checkpoint_root

    checkpoint_root(basket_df.sparkSession)
    keyed = basket_df.select(*group_cols, "file_id", "items").checkpoint(eager=True)
    n = keyed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    need = F.ceil(F.col("_n").cast("double") * F.lit(float(min_share)))
    words = keyed.select(*group_cols, "file_id", F.explode("items").alias("w"))
    singles = (words.groupBy(*group_cols, "w").agg(F.count(F.lit(1)).alias("n_w"))
                    .join(n, list(group_cols)).where(F.col("n_w") >= need).drop("_n"))
    frequent = words.join(singles.select(*group_cols, "w"), [*group_cols, "w"], "left_semi")
    left = frequent.select(*group_cols, "file_id", F.col("w").alias("word_a"))
    right = frequent.select(*group_cols, "file_id", F.col("w").alias("word_b"))
    pairs = left.join(right, [*group_cols, "file_id"]).where(F.col("word_a") < F.col("word_b"))
    counted = (pairs.groupBy(*group_cols, "word_a", "word_b").agg(F.count(F.lit(1)).alias("n_both"))
                    .join(n, list(group_cols)).where(F.col("n_both") >= need))
    a = singles.select(*group_cols, F.col("w").alias("word_a"), F.col("n_w").alias("n_a"))
    b = singles.select(*group_cols, F.col("w").alias("word_b"), F.col("n_w").alias("n_b"))
    out = counted.join(a, [*group_cols, "word_a"]).join(b, [*group_cols, "word_b"])
    return out.select(*group_cols, "word_a", "word_b", "n_both", "n_a", "n_b", F.col("_n").alias("n_files"),
                      (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"))


def sampled_top_itemsets(basket_df: DataFrame, min_support: float, k: int, fraction: float = 0.2,
                         failure_probability: float = 0.01, seed: int = 17,
                         group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """The top k sets of a sample of each group's baskets, with their estimated support.

    ``error_bound`` is how far a set's support in the whole group may be from the estimate,
    except with ``failure_probability`` (Hoeffding); it shrinks with the number of baskets."""
    from lexiroute.session import checkpoint_root

    checkpoint_root(basket_df.sparkSession)
    sample = basket_df.select(*group_cols, "items").where(F.rand(seed) < fraction).checkpoint(eager=True)
    m = sample.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_sample"))
    return (top_frequent_itemsets(sample, min_support, k, group_cols).join(m, list(group_cols))
            .select(*group_cols, "rank", "items", (F.col("freq") / F.col("n_sample")).alias("est_support"), "n_sample",
                    F.sqrt(F.lit(math.log(2.0 / failure_probability) / 2) / F.col("n_sample")).alias("error_bound")))


def sampled_closed_itemsets(basket_df: DataFrame, min_support: float, one_in: int = 5, failure_probability: float = 0.01,
                            group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """The closed frequent sets of a random sample of each group's baskets, with their estimated support.

    The sample has exactly one in ``one_in`` baskets, rounded up.  ``max_error`` bounds how far the
    support of a set chosen before the draw may be from the estimate, except with
    ``failure_probability`` (Hoeffding)."""
    group = list(group_cols)
    dealt = dense_rank_rows(basket_df.select(*group, "items").withColumn("_draw", F.rand()), group, [F.col("_draw").asc()], "_place")
    sizes = dealt.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(one_in)).alias("n_sampled"))
    sample = dealt.join(sizes, group).where(F.col("_place") <= F.col("n_sampled"))
    return closed_itemsets(sample, min_support, group).join(sizes, group).select(
        *group, "items", (F.col("freq") / F.col("n_sampled")).alias("est_support"), "n_sampled",
        F.sqrt(F.lit(math.log(2.0 / failure_probability) / 2) / F.col("n_sampled")).alias("max_error"))
