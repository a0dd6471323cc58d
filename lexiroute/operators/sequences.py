"""Word sequences that many short texts contain in the same order, other words between them allowed.

Sequences grow by one word per round.  Each keeps the texts that contain it, and a round looks at the words
around its place in them.  One that stands there in all these texts could be added without losing any, so
the sequence is not closed.  If that word fits in before the sequence's first occurrence ends, every longer
sequence could take it in as well, and this one need not grow: long texts that many files repeat thus
don't lead to all their parts.

Frequent words are numbered, and each task adds up what it sees around a sequence, so a round moves a few
rows per sequence and task instead of the words of every text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.sources.tables import stored

ITSELF, AFTER, BETWEEN, BEFORE_END = range(4)
# A task passes its sums on when there are more than this.
SUMS_HELD = 1 << 18


def words_within(found: Sequence[int], words: Sequence[int]) -> set[tuple[int, int, int]]:
    """Where words could be put into the sequence ``found`` within a text: ``(kind, gap, word)``.

    ``BETWEEN``: in a gap before one of its words, when the words from there on stand as late as possible.
    ``BEFORE_END``: the same within its first occurrence."""
    first, at = [-1], -1
    for word in found:
        at = words.index(word, at + 1)
        first.append(at)
    within = set()
    for kind, end in ((BETWEEN, len(words)), (BEFORE_END, at + 1)):
        for gap in range(len(found) - 1, -1, -1):
            end -= 1
            while words[end] != found[gap]:
                end -= 1
            within.update([(kind, gap, w) for w in words[first[gap] + 1: end]])
    return within


def _lists(column: pa.ListArray) -> list[list[int]]:
    flat, bounds = column.values.to_numpy().tolist(), column.offsets.to_numpy().tolist()
    return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sequence the number of its texts (``ITSELF``), of those with each word behind the end of its first
    occurrence (``AFTER``), and the places within it where a word stands in all texts seen together."""
    def rows() -> pa.RecordBatch:
        out = [(*key, *place, n) for key, (total, after, within) in seen.items()
               for place, n in [((ITSELF, 0, 0), total), *(((AFTER, 0, w), n) for w, n in after.items()), *((p, total) for p in within)]]
        names = ["group", "found", "kind", "gap", "word", "n"]
        types = [pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    seen = {}
    for batch in batches:
        group, n, end = (batch.column(c).to_numpy().tolist() for c in ("group", "n", "end"))
        for g, found, words, times, behind in zip(group, _lists(batch.column("found")), _lists(batch.column("words")), n, end):
            key = g, tuple(found)
            if key not in seen:
                seen[key] = [0, {}, words_within(found, words)]
            sums = seen[key]
            sums[0] += times
            after = sums[1]
            for w in set(words[behind:]):
                after[w] = after.get(w, 0) + times
            if sums[2]:
                sums[2] &= words_within(found, words)
        if sum(1 + len(after) + len(within) for _, after, within in seen.values()) > SUMS_HELD:
            yield rows()
            seen = {}
    if seen:
        yield rows()


def closed_sequences(texts: DataFrame, min_support: float, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """Every sequence that at least ``ceil(min_support * N)`` of a group's N texts contain, and two at least, and
    that no longer one with the same support contains: the group, ``words`` and ``support``.

    ``texts`` has the words of each text in order (``words``).  Equal texts, less their rare words, are
    counted together first."""
    keys = list(group_cols)
    texts = stored(texts.select(*keys, "words"), "texts")
    need = texts.groupBy(*keys).agg(F.greatest(F.ceil(F.count(F.lit(1)).cast("double") * F.lit(float(min_support))), F.lit(2)).alias("need"))
    frequent = (texts.select(*keys, F.explode(F.array_distinct("words")).alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
                     .join(need, keys).where("n >= need").groupBy(*keys, "need").agg(F.collect_list("word").alias("frequent")))
    # From here on a word is its place in its group's list.
    groups = stored(frequent.withColumn("group", F.monotonically_increasing_id()), "frequent-words")
    numbers = F.filter(F.transform("words", lambda w: F.array_position("frequent", w).cast("int")), lambda i: i > 0)
    counted = texts.join(groups, keys).select("group", numbers.alias("words")).where(F.size("words") > 0).groupBy("group", "words").agg(F.count(F.lit(1)).alias("n"))
    # Each row: a sequence, a text that contains it, and where its first occurrence ends.
    seen = stored(counted.select("*", F.explode(F.array_distinct("words")).alias("_word")).select(
        "group", "words", "n", F.array("_word").alias("found"), F.array_position("words", F.col("_word")).cast("int").alias("end")), "sequences")
    closed = None
    while True:
        around = seen.mapInArrow(_around, "group long, found array<int>, kind int, gap int, word int, n long").groupBy(
            "group", "found", "kind", "gap", "word").agg(F.sum("n").alias("n"))
        places = around.groupBy("group", "found").agg(F.max(F.when(F.col("kind") == ITSELF, F.col("n"))).alias("support"),
                                                      F.collect_list(F.struct("kind", "word", "n")).alias("places"))
        everywhere = F.filter("places", lambda p: (p["n"] == F.col("support")) & (p["kind"] != ITSELF))
        following = F.filter("places", lambda p: (p["kind"] == AFTER) & (p["n"] >= F.col("need")))
        judged = stored(places.join(groups.select("group", "need"), "group").select(
            "group", "found", "support", (F.size(everywhere) > 0).alias("open"),
            F.exists(everywhere, lambda p: p["kind"] == BEFORE_END).alias("covered"), following["word"].alias("next")), "sequences")
        part = judged.where(~F.col("open")).select("group", "found", "support")
        closed = part if closed is None else closed.unionByName(part)
        growing = judged.where(~F.col("covered") & (F.size("next") > 0)).select("group", "found", "next")
        if growing.isEmpty():
            return closed.join(groups, "group").select(
                *keys, F.transform("found", lambda i: F.element_at("frequent", i)).alias("words"), "support")
        rest = F.slice("words", F.col("end") + 1, F.size("words"))
        step = F.array_position(rest, F.col("_word")).cast("int")
        seen = stored(seen.join(growing, ["group", "found"]).withColumn("_word", F.explode(F.array_intersect("next", rest))).select(
            "group", "words", "n", F.array_append("found", F.col("_word")).alias("found"), (F.col("end") + step).alias("end")), "sequences")
