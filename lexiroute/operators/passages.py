"""Passages that several files of the corpus share.

Files are cut into overlapping blocks of words.  Each window of ``least`` words is named by the smallest
hash among its shorter word groups (winnowing), so that shared passages share names, and few names
have to be compared.  Only blocks with a name that another file has too are looked at word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.letters import LETTERS, word_pattern
from lexiroute.functions.ranking import dense_rank_rows, sum_before
from lexiroute.sources.tables import stored

BLOCK_WORDS = 2000


def _word_blocks(lines: DataFrame, least: int, letters: str, block: int) -> DataFrame:
    """``(file_id, block, start, words)``: the words of each block in order, the one before it and ``least``
    after it included; ``start`` is the place in the file of the first one, from 0."""
    found = F.regexp_extract_all("text", F.lit(word_pattern(letters)), F.lit(0))
    words = F.transform(found, lambda w, i: F.struct("line_no", (i + 1).alias("pos"), F.lower(w).alias("word")))
    worded = lines.select("file_id", "line_no", words.alias("words")).where(F.size("words") > 0)
    placed = sum_before(worded, ["file_id"], "line_no", F.size("words"), "start")
    touched = F.sequence(F.floor(F.greatest(F.col("start") - least, F.lit(0)) / block),
                         F.floor((F.col("start") + F.size("words")) / block))
    return (placed.withColumn("block", F.explode(touched)).groupBy("file_id", "block")
                  .agg(F.min("start").alias("start"), F.sort_array(F.collect_list(F.struct(F.col("start").alias("at"), "words"))).alias("parts"))
                  .select("file_id", "block", "start", F.flatten(F.transform("parts", lambda p: p["words"])).alias("words"))
                  .where(F.size("words") >= least)
                  .withColumn("codes", F.transform("words", lambda w: F.xxhash64(w["word"]))))


def _window_names(blocks: DataFrame, least: int) -> DataFrame:
    """Add ``names``, one for each window of the block."""
    short = (least + 1) // 2
    groups = F.transform(F.sequence(F.lit(1), F.size("codes") - short + 1), lambda j: F.xxhash64(F.slice("codes", j, short)))
    names = F.transform(F.sequence(F.lit(1), F.size("_groups") - (least - short)),
                        lambda j: F.array_min(F.slice("_groups", j, least - short + 1)))
    return blocks.withColumn("_groups", groups).withColumn("names", names).drop("_groups")


def _differs(neighbour: str) -> Column:
    """Whether a passage loses places when it takes in a neighbouring word; a file's edge counts as one."""
    return (F.count(neighbour) < F.count(F.lit(1))) | (F.min(neighbour) < F.max(neighbour))


def shared_passages(lines: DataFrame, least: int = 20, letters: str = LETTERS, block: int = BLOCK_WORDS) -> DataFrame:
    """Every run of at least ``least`` words that stands in two or more files and would have fewer places with
    one more word at either end: ``(passage, n_words, n_files, places)``.

    A passage begins where a shared window has different words before it and ends where one has different
    words after it.  So the candidates are the pairs of such places within one unbroken run of shared windows;
    each place yields one row, and equal texts are counted together."""
    blocks = stored(_window_names(_word_blocks(lines, least, letters, block), least), "passages")
    named = blocks.select("file_id", "block", F.explode(F.array_distinct("names")).alias("name"))
    shared = stored(named.groupBy("name").agg((F.min("file_id") < F.max("file_id")).alias("_shared")).where("_shared").select("name"), "passages")
    copied = blocks.join(named.join(shared, "name", "left_semi").select("file_id", "block").distinct(), ["file_id", "block"], "left_semi")

    # Windows that start within the block itself, with the words next to them.
    first = F.greatest(F.col("block") * block - F.col("start") + 1, F.lit(1)).cast("int")
    last = F.least((F.col("block") + 1) * block - F.col("start"), F.size("names")).cast("int")
    window = F.transform(F.sequence(first, last), lambda j: F.struct(
        (F.col("start") + j - 1).alias("at"), F.get("names", j - 1).alias("name"), F.get("words", j - 1).alias("word"),
        F.xxhash64(F.slice("codes", j, least)).alias("window"),
        F.get("codes", j - 2).alias("before"), F.get("codes", j - 1 + least).alias("after")))
    windows = stored(copied.where(first <= last).select("file_id", F.inline(window)).join(shared, "name", "left_semi")
                     .select("file_id", "at", "word.line_no", "word.pos", "window", "before", "after"), "passages")
    edges = windows.groupBy("window").agg((F.min("file_id") < F.max("file_id")).alias("_shared"),
                                          _differs("before").alias("opens"), _differs("after").alias("closes")).where("_shared")
    numbered = dense_rank_rows(windows.join(edges, "window").drop("window", "_shared"), ["file_id"], [F.col("at").asc()])
    runs = numbered.groupBy("file_id", (F.col("at") - F.col("rank")).alias("run")).agg(
        F.min("at").alias("low"), (F.max("at") + least - 1).alias("high"),
        F.collect_list(F.when(F.col("opens"), F.struct("at", "before", "line_no", "pos"))).alias("opening"),
        F.collect_list(F.when(F.col("closes"), F.struct("at", "after"))).alias("closing"))

    # The words of each run, from the blocks that it crosses.
    crossed = runs.withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / block), F.floor(F.col("high") / block))))
    low, high = F.greatest("low", F.col("block") * block), F.least("high", (F.col("block") + 1) * block - 1)
    piece = F.slice(F.transform("words", lambda w: w["word"]), (low - F.col("start") + 1).cast("int"), (high - low + 1).cast("int"))
    texts = (crossed.join(blocks, ["file_id", "block"]).groupBy("file_id", "run")
                    .agg(F.sort_array(F.collect_list(F.struct("block", piece.alias("words")))).alias("parts"))
                    .select("file_id", "run", F.flatten(F.transform("parts", lambda p: p["words"])).alias("words")))
    runs = stored(runs.join(texts, ["file_id", "run"]), "passages")

    def passage(opening: Column, closing: Column) -> Column:
        at, n = (opening["at"] - F.col("low") + 1).cast("int"), (closing["at"] - opening["at"] + least).cast("int")
        return F.struct(F.sha2(F.array_join(F.slice("words", at, n), " "), 256).alias("digest"), at.alias("at"), n.alias("n_words"),
                        opening["line_no"].alias("line_no"), opening["pos"].alias("pos"), opening["before"].alias("before"), closing["after"].alias("after"))

    candidates = F.flatten(F.transform("opening", lambda o: F.transform(
        F.filter("closing", lambda c: c["at"] >= o["at"]), lambda c: passage(o, c))))
    found = runs.select("file_id", "run", F.inline(candidates)).groupBy("digest", "n_words").agg(
        F.min(F.struct("file_id", "run", "at")).alias("one"), F.max("file_id").alias("_last"), _differs("before").alias("_opens"),
        _differs("after").alias("_closes"), F.sort_array(F.collect_list(F.struct("file_id", "line_no", "pos"))).alias("places"))
    found = found.where((F.col("one.file_id") < F.col("_last")) & F.col("_opens") & F.col("_closes"))
    return (found.select("n_words", "places", "one.*").join(runs.select("file_id", "run", "words"), ["file_id", "run"])
                 .select(F.array_join(F.slice("words", F.col("at"), F.col("n_words")), " ").alias("passage"),
                         F.col("n_words").cast("bigint").alias("n_words"),
                         F.size(F.array_distinct(F.transform("places", lambda p: p["file_id"]))).cast("bigint").alias("n_files"), "places"))
