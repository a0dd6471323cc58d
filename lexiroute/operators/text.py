"""Word statistics over a corpus of lines.

Input frames follow the shapes of :mod:`lexiroute.sources.corpus`: lines carry
``file_id, collection, line_no, text`` (and ``year`` where a job needs it).  Tokens carry
``file_id, collection, line_no, pos, word``.  Counting is always a grouped aggregate with
a map-side partial step, so frequent words never concentrate raw tokens in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.letters import LETTERS, word_pattern, yields_empty_token
from lexiroute.functions.ranking import dense_rank_rows, top_k_per_group


def tokenize(lines: DataFrame, letters: str = LETTERS, keep: Sequence[str] = ("file_id", "collection", "line_no")) -> DataFrame:
    """One row per word occurrence: a maximal run of ``letters``, lower-cased after
    extraction; ``pos`` is the 1-based order within the line.  Never an empty word."""
    # Lower-case each extracted run after the explode: a plain projection that stays in
    # generated code, and the same result as lower-casing inside the array.
    runs = F.regexp_extract_all(F.col("text"), F.lit(word_pattern(letters)), F.lit(0))
    exploded = lines.select(*keep, F.posexplode(runs).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), F.lower("word").alias("word"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` equals a stop-list entry byte for byte (a left anti join
    against the broadcast stop list; repeated entries act once)."""
    stop = stopwords.select("word").where(F.col("word").isNotNull()).distinct()
    return tokens.join(stop, "word", "left_anti")


def word_counts(tokens: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Occurrences of each word per group."""
    return tokens.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Every word of each group with its 1-based rank: count descending, then word by
    code point.  The ranking is distributed (range partitioning plus per-task offsets),
    so a whole vocabulary never sits in one task."""
    return dense_rank_rows(counts, group_cols, [F.col("count").desc(), F.col("word").asc()], "rank")


def top_words(counts: DataFrame, k: int = 10, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """The k most frequent words of each group, ties by word; ``rank`` 1..k."""
    if k <= 0:
        raise ValueError("k must be positive")
    return top_k_per_group(counts, group_cols, [F.col("count").desc(), F.col("word").asc()], k)


def total_words(counts: DataFrame, groups: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Total tokens per group, 0 for a group of ``groups`` without tokens."""
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("n_total"))
    return (groups.select(*group_cols).distinct()
                  .join(totals, list(group_cols), "left")
                  .select(*group_cols, F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total")))


def vocabulary_size(lines: DataFrame, counts: DataFrame, letters: str = LETTERS,
                    group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Distinct words per group of lines, and the same plus one when some line would
    yield an empty token under a split on single non-letters (the count a naive split
    reports)."""
    flags = lines.groupBy(*group_cols).agg(
        F.max(yields_empty_token(F.col("text"), letters).cast("int")).alias("_empty"))
    distinct_words = counts.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_distinct"))
    joined = flags.join(distinct_words, list(group_cols), "left")
    n = F.coalesce("n_distinct", F.lit(0)).cast("bigint")
    return joined.select(*group_cols, n.alias("n_distinct"), (n + F.col("_empty")).cast("bigint").alias("n_distinct_with_empty"))


def document_frequency(tokens: DataFrame, files: DataFrame) -> DataFrame:
    """Per (collection, word): files containing it, files of the collection, and share."""
    per_word = (tokens.select("collection", "word", "file_id").distinct()
                      .groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n_files")))
    totals = files.groupBy("collection").agg(F.count(F.lit(1)).alias("n_files_total"))
    return (per_word.join(totals, "collection", "inner")
                    .select("collection", "word", "n_files", "n_files_total",
                            (F.col("n_files") / F.col("n_files_total")).alias("share")))


def stopword_share(counts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per collection: all tokens, tokens equal to a stop entry, and their share.

    Works on the aggregated word counts, so the stop list meets one row per distinct
    word rather than every token."""
    stop = stopwords.select("word").where(F.col("word").isNotNull()).distinct().withColumn("_stop", F.lit(1))
    flagged = counts.join(stop, "word", "left")
    agg = flagged.groupBy("collection").agg(
        F.sum("count").cast("bigint").alias("n_tokens"),
        F.sum(F.when(F.col("_stop") == 1, F.col("count")).otherwise(0)).cast("bigint").alias("n_stop_tokens"))
    return agg.select("collection", "n_tokens", "n_stop_tokens",
                      (F.col("n_stop_tokens") / F.col("n_tokens")).alias("share"))


def top_words_per_file(nonstop_tokens: DataFrame, k: int = 3) -> DataFrame:
    counts = nonstop_tokens.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["file_id"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("file_id", "rank", "word", "count")


def tfidf_top_terms(nonstop_tokens: DataFrame, files: DataFrame, k: int = 5) -> DataFrame:
    """Per file, the k words with the highest tf * ln(N / df) within its collection.

    The per-file term counts feed both the document frequencies and the scores; they are
    written once to the checkpoint folder so the corpus is tokenized once (the two uses
    prune the aggregate differently, so Spark would not share its shuffle)."""
    from lexiroute.session import checkpoint_root

    checkpoint_root(nonstop_tokens.sparkSession)
    tf = (nonstop_tokens.groupBy("file_id", "collection", "word").agg(F.count(F.lit(1)).alias("tf"))
                        .checkpoint(eager=True))
    df_ = tf.groupBy("collection", "word").agg(F.count(F.lit(1)).alias("df"))
    n_files = files.groupBy("collection").agg(F.count(F.lit(1)).alias("n"))
    idf = (df_.join(n_files, "collection", "inner")
              .select("collection", "word", F.log(F.col("n") / F.col("df")).alias("idf")))
    scored = tf.join(idf, ["collection", "word"], "inner").withColumn("tfidf", F.col("tf") * F.col("idf"))
    # Mathematically equal scores (2 ln 3 and ln 9) may differ in the last bit; order on
    # the score rounded to 9 decimals so such ties fall through to tf and word.
    ranked = top_k_per_group(scored, ["file_id"],
                             [F.round("tfidf", 9).desc(), F.col("tf").desc(), F.col("word").asc()], k)
    return ranked.select("file_id", "collection", "rank", "word", "tf", "tfidf")


def vocabulary_growth_by_year(tokens_with_year: DataFrame, files: DataFrame) -> DataFrame:
    """Per (collection, year): words first seen that year and the cumulative vocabulary."""
    from pyspark.sql import Window

    first = (tokens_with_year.groupBy("collection", "word").agg(F.min("year").alias("year"))
                             .groupBy("collection", "year").agg(F.count(F.lit(1)).alias("new_words")))
    years = files.select("collection", "year").distinct()
    grid = years.join(first, ["collection", "year"], "left").fillna(0, ["new_words"])
    # One row per (collection, year): a handful of rows per collection.
    w = Window.partitionBy("collection").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("collection", "year", F.col("new_words").cast("bigint").alias("new_words"),
                       F.sum("new_words").over(w).cast("bigint").alias("cumulative_words"))


def collection_vocabulary_difference(counts: DataFrame, left: str = "cf", right: str = "cp") -> DataFrame:
    """Words that occur in exactly one of two collections, with their count there."""
    both = counts.where(F.col("collection").isin(left, right))
    agg = both.groupBy("word").agg(F.count(F.lit(1)).alias("_n"), F.max("collection").alias("only_in"),
                                   F.max("count").alias("count"))
    return agg.where(F.col("_n") == 1).select("word", "only_in", F.col("count").cast("bigint"))


# Leading and trailing characters ignored when comparing line texts: white space and the
# byte-order mark.
LINE_TRIM_PATTERN = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def repeated_lines_across_files(lines: DataFrame, min_files: int = 2) -> DataFrame:
    """Trimmed line texts found in at least ``min_files`` distinct files."""
    keyed = (lines.select("file_id", F.regexp_replace("text", LINE_TRIM_PATTERN, "").alias("line_text"))
                  .where(F.col("line_text") != ""))
    agg = keyed.groupBy("line_text").agg(F.countDistinct("file_id").alias("n_files"),
                                         F.count(F.lit(1)).alias("n_lines"))
    return agg.where(F.col("n_files") >= min_files)


def approx_distinct_words(tokens_with_year: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per (collection, year); mergeable
    sketches aggregate partially in every task."""
    return (tokens_with_year.groupBy("collection", "year")
                            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct")))


def approx_frequent_words(tokens: DataFrame, share: float = 0.001, slack: float = 0.0001,
                          relative_error: float = 0.01, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Heavy-hitter words per group in one pass with bounded memory per task.

    Every word with at least ``share`` of its group's tokens is reported, none below
    ``share - slack``, and counts are within ``relative_error``.  A frequent-items sketch that
    tracks m words is off by at most 3.5 / m of the tokens, which sets m; at most
    1 / (share - slack) words can reach the lower bound, so no more are asked for."""
    least = share - slack
    sketch = f"approx_top_k(word, {math.ceil(1 / least)}, {math.ceil(3.5 / min(relative_error * least, slack / 2))})"
    found = tokens.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.expr(sketch).alias("_top"))
    return (found.select(*group_cols, "_n", F.inline("_top").alias("word", "approx_count"))
                 .where(F.col("approx_count") >= F.lit(share - slack / 2) * F.col("_n"))
                 .select(*group_cols, "word", F.col("approx_count").cast("double").alias("approx_count")))


def bigram_counts(lines: DataFrame, letters: str = LETTERS, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Occurrences of each pair of consecutive words within a line, per group.

    Each line's word array is paired with itself shifted by one, so pairs never cross a
    line or file boundary and no join is needed; counts aggregate partially per task."""
    words = F.transform(F.regexp_extract_all(F.col("text"), F.lit(word_pattern(letters)), F.lit(0)), lambda w: F.lower(w))
    n = F.size("_w") - 1
    pairs = (lines.select(*group_cols, words.alias("_w"))
                  .where(F.size("_w") >= 2)
                  .select(*group_cols, F.explode(F.arrays_zip(F.slice("_w", 1, n).alias("first"),
                                                              F.slice("_w", 2, n).alias("second"))).alias("_p")))
    return (pairs.groupBy(*group_cols, F.col("_p.first").alias("first"), F.col("_p.second").alias("second"))
                 .agg(F.count(F.lit(1)).alias("count")))


def word_report(counts: DataFrame, stopwords: DataFrame, k: int = 10,
                group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Every word of each group with its count, 1-based rank (count descending, then word),
    whether it equals a stop-list entry byte for byte, and ``top_rank`` 1..k for the k
    first non-stop words in the same order (null otherwise)."""
    stop = stopwords.select("word").where(F.col("word").isNotNull()).distinct().withColumn("_stop", F.lit(True))
    flagged = (counts.join(stop, "word", "left")
                     .withColumn("is_stopword", F.coalesce("_stop", F.lit(False))).drop("_stop"))
    order = [F.col("count").desc(), F.col("word").asc()]
    ranked = dense_rank_rows(flagged, group_cols, order, "rank")
    top = (top_k_per_group(flagged.where(~F.col("is_stopword")), group_cols, order, k, "top_rank")
           .select(*group_cols, "word", "top_rank"))
    # k rows per group: a small table.
    return (ranked.join(F.broadcast(top), [*group_cols, "word"], "left")
                  .select(*group_cols, "word", F.col("count").cast("bigint").alias("count"), "rank",
                          "is_stopword", F.col("top_rank").cast("int").alias("top_rank")))


def collection_keywords(counts: DataFrame, one: str = "cf", other: str = "cp") -> DataFrame:
    """How strongly each word sets two collections apart: the log-likelihood of its counts in them
    against those expected if both used it equally often."""
    a, b = F.col(f"count_{one}"), F.col(f"count_{other}")
    words = counts.where(F.col("collection").isin(one, other)).groupBy("word").agg(*[
        F.sum(F.when(F.col("collection") == c, F.col("count")).otherwise(0)).alias(f"count_{c}") for c in (one, other)])
    c, d = [words.agg(F.coalesce(F.sum(n), F.lit(0))).scalar() for n in (a, b)]

    def term(count: Column, total: Column) -> Column:
        expected = total * (a + b).cast("double") / (c + d)
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    # Compared as decimals: the products exceed 64 bits in a large corpus.
    here, there = a.cast("decimal(19,0)") * d.cast("decimal(19,0)"), b.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    return words.select("word", a, b, (2 * (term(a, c) + term(b, d))).alias("log_likelihood"),
                        F.when(here > there, one).when(here < there, other).alias("keyword_of"))
