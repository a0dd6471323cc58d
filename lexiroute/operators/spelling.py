"""Words of a vocabulary that look like slips of more frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_each(word: Column, mark: str) -> Column:
    """The word with each of its letters in turn replaced by ``mark``."""
    return F.transform(F.sequence(F.lit(1), F.length(word)),
                       lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.lit(mark), F.substring(word, i + 1, F.length(word))))


def likely_misspellings(counts: DataFrame, times: int = 20, min_letters: int = 5) -> DataFrame:
    """Words of ``min_letters`` or more that one letter inserted, deleted or replaced turns into a word at
    least ``times`` as frequent: ``(word, count, likely_form, likely_count)``.

    ``counts`` has one row per ``word``.  Every word is filed under the keys that words one letter away share
    with it: itself with a letter masked (one replaced), itself (one deleted from the other) and itself
    without a letter (one inserted).  Each key keeps only its most frequent word, so no pairs are formed:
    where that is the word itself, nothing under the key is more frequent."""
    best = F.struct((-F.col("count")).alias("less"), F.col("word").alias("form"))
    masked, shorter = _without_each(F.col("word"), "*"), F.array_distinct(_without_each(F.col("word"), ""))
    whole = F.array("word")

    def keys(same: Column, longer: Column, plain: Column) -> Column:
        return F.explode(F.concat(F.transform(same, lambda k: F.struct(F.lit("replaced").alias("edit"), k.alias("key"))),
                                  F.transform(plain, lambda k: F.struct(F.lit("deleted").alias("edit"), k.alias("key"))),
                                  F.transform(longer, lambda k: F.struct(F.lit("inserted").alias("edit"), k.alias("key")))))

    # A word that occurs fewer times than that can't be the frequent form of any other.
    forms = counts.where(F.col("count") >= times).select(keys(masked, shorter, whole).alias("k"), best.alias("best")).groupBy("k").agg(F.min("best").alias("best"))
    rare = counts.where(F.length("word") >= min_letters).select("word", "count", keys(masked, whole, shorter).alias("k"))
    found = rare.join(forms, "k").where(-F.col("best.less") >= times * F.col("count"))
    return found.groupBy("word", "count").agg(F.min("best").alias("best")).select(
        "word", "count", F.col("best.form").alias("likely_form"), (-F.col("best.less")).alias("likely_count"))
