"""Find benchmark items in training texts.

The items are indexed by their words with BM25 weights, scaled so that an item scores 1 with
itself.  Every passage of every document is a query: block-max WAND retrieves all items above
the threshold and skips those whose best possible score is lower.  Passages whose long words
already rule out every item are skipped together, as arrays.  A retrieved item counts
when the passage also repeats enough of its word pairs, so a question without its answer counts too."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.bytewords import gathered, split_words, text_blocks, word_hashes
from lexiroute.llm.tables import stored
from lexiroute.sources.tables import read_table

THRESHOLD = 0.6
LEAST_OVERLAP = 0.5
ANSWER_SHARE = 4  # the last quarter of an item, where an answer would stand, is reported apart
ITEMS_PER_INDEX = 20_000
BLOCK_ITEMS = 32
K1, B = 1.2, 0.75


class Statistics(NamedTuple):
    """Of all items with words: their number, mean and largest length, and how many hold each word."""

    items: int
    mean: float
    longest: int
    holding: dict[int, int]


class Postings:
    """The items of one word in ascending order, their weights and the largest one by block."""

    def __init__(self, items: np.ndarray, weights: np.ndarray):
        self.items, self.weights = items.tolist(), weights.tolist()
        self.best = float(weights.max())
        self.block_best = {int(b): float(weights[items // BLOCK_ITEMS == b].max()) for b in np.unique(items // BLOCK_ITEMS)}


def _pairs(h: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; of the word itself where there is just one."""
    return h[:-1] * np.uint64(3) + h[1:] if len(h) > 1 else h


class ItemIndex:
    """An inverted index of items: ``ids`` and their texts.

    Where these are only a part of the items, ``known`` has the statistics of all, so that an item
    weighs the same in every part."""

    def __init__(self, ids: list[int], texts: list[bytes], known: Statistics | None = None):
        words = split_words(texts)
        h = word_hashes(words)
        own = np.split(h, np.searchsorted(words.text, np.arange(1, len(texts)))) if len(texts) else []
        kept = [i for i, x in enumerate(own) if len(x)]
        self.ids, own = [ids[i] for i in kept], [own[i] for i in kept]
        size = np.array([len(x) for x in own])
        terms, item, tf = [], [], []
        for i, x in enumerate(own):
            t, n = np.unique(x, return_counts=True)
            terms.append(t), item.append(np.full(len(t), i)), tf.append(n)
        self.postings: dict[int, Postings] = {}
        self.passage = known.longest if known else int(size.max()) if len(own) else 1
        self.long = np.zeros(0, np.uint64)
        pairs = [_pairs(x) for x in own]
        cut = [len(p) - max(1, len(p) // ANSWER_SHARE) for p in pairs]
        self.question = [frozenset(p[:c].tolist()) for p, c in zip(pairs, cut)]
        self.answer = [frozenset(p[c:].tolist()) for p, c in zip(pairs, cut)]
        if not own:
            return
        term, item, tf = np.concatenate(terms), np.concatenate(item), np.concatenate(tf)
        distinct, at, n = np.unique(term, return_inverse=True, return_counts=True)
        known = known or Statistics(len(own), size.mean(), self.passage, dict(zip(distinct.tolist(), n.tolist())))
        df = np.array([known.holding[t] for t in distinct.tolist()])
        idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
        weight = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[item] / known.mean))
        weight /= np.bincount(item, weight)[item]
        for k, rows in enumerate(np.split(np.argsort(at, kind="stable"), np.cumsum(n)[:-1])):
            self.postings[int(distinct[k])] = Postings(item[rows], weight[rows])
        # The shortest words of an item that together weigh half the threshold at most are left
        # out at first: a passage above the threshold reaches the rest with the longer words.
        length = dict(zip(h.tolist(), (words.end - words.start).tolist()))
        order = np.lexsort((term, [length[t] for t in term.tolist()], item))
        mass = np.cumsum(weight[order])
        mass -= np.concatenate([[0], mass[np.cumsum(np.bincount(item))[:-1] - 1]])[item[order]]
        light = order[mass <= THRESHOLD / 2]
        self.needed = THRESHOLD - np.bincount(item[light], weight[light], len(own)) - 1e-6
        rest = np.setdiff1d(np.arange(len(term)), light)
        rest = rest[np.argsort(at[rest], kind="stable")]
        self.long, self.n_items = np.unique(term[rest], return_counts=True)
        self.first, self.items, self.weights = np.cumsum(self.n_items) - self.n_items, item[rest], weight[rest]

    def passages(self, h: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages that may hold an item: their text, and their place in it.  ``first`` has the
        bounds of the texts among the word hashes ``h``.

        A text is cut into stretches as long as the longest item; a passage is two of them, so a
        copy of an item lies wholly in one."""
        none = np.zeros(0, np.int64)
        if not len(self.long) or not len(h):
            return none, none
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        before = np.concatenate([[1], 1 + np.cumsum(np.diff(first) // self.passage + 2)])
        stretch = before[text] + (np.arange(len(h)) - first[text]) // self.passage
        at = np.minimum(np.searchsorted(self.long, h), len(self.long) - 1)
        hit = self.long[at] == h
        word = np.unique(stretch[hit] * len(self.long) + at[hit])
        stretch, at = word // len(self.long), word % len(self.long)
        n, size = self.n_items[at], len(self.ids)
        pair, which = np.unique(np.repeat(stretch, n) * size + gathered(self.items, self.first[at], n), return_inverse=True)
        if not len(pair):
            return none, none
        score = np.bincount(which, gathered(self.weights, self.first[at], n))
        following = np.minimum(np.searchsorted(pair, pair + size), len(pair) - 1)
        both = score + np.where(pair[following] == pair + size, score[following], 0)
        needed = self.needed[pair % size]
        found = np.unique(np.concatenate([pair[both >= needed] // size, pair[score >= needed] // size - 1]))
        text = np.searchsorted(before, found, "right") - 1
        inside = (text >= 0) & (found >= before[np.maximum(text, 0)]) & (found - before[np.maximum(text, 0)] <= np.diff(first)[np.minimum(text, len(first) - 2)] // self.passage)
        return text[inside], (found - before[text])[inside]

    def retrieve(self, terms: list[int], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` with a set of words, by block-max WAND."""
        threshold -= 1e-9
        at = [[p.items[0], 0, p] for p in (self.postings.get(t) for t in terms) if p]
        found = []
        while at:
            at.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, c in enumerate(at):
                bound += c[2].best
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = at[pivot][0]
            while pivot + 1 < len(at) and at[pivot + 1][0] == item:
                pivot += 1
            block = item // BLOCK_ITEMS
            if sum(c[2].block_best.get(block, 0.0) for c in at[: pivot + 1]) < threshold:
                goal = (block + 1) * BLOCK_ITEMS
                if pivot + 1 < len(at):
                    goal = min(goal, at[pivot + 1][0])
            elif at[0][0] == item:
                score = sum(c[2].weights[c[1]] for c in at[: pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                goal = item + 1
            else:
                goal = item
            for c in at[: pivot + 1]:
                items, k = c[2].items, c[1]
                while k < len(items) and items[k] < goal:
                    k += 1
                c[0], c[1] = (items[k] if k < len(items) else -1), k
            at = [c for c in at if c[0] >= 0]
        return found

    def matches(self, h: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Best score and overlaps by text and item, for texts given by their word hashes."""
        out: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, k in zip(*(x.tolist() for x in self.passages(h, first))):
            part = h[first[text] + k * self.passage: min(first[text] + (k + 2) * self.passage, first[text + 1])]
            near = self.retrieve(np.unique(part).tolist())
            pairs = frozenset(_pairs(part).tolist()) | frozenset(part.tolist()) if near else frozenset()
            for i, score in near:
                question, answer, whole = (len(s & pairs) / len(s) if s else 1.0 for s in (
                    self.question[i], self.answer[i], self.question[i] | self.answer[i]))
                if whole >= LEAST_OVERLAP:
                    key = text, self.ids[i]
                    out[key] = max(out.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
        return out


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each item as one list of hashes, and its length."""
    for piece in text_blocks(batches):
        words = split_words(piece.column("text").to_pylist())
        own = np.split(word_hashes(words), np.searchsorted(words.text, np.arange(1, piece.num_rows)))
        yield pa.record_batch({"part": piece.column("part"), "size": pa.array([len(x) for x in own], pa.int64()),
                               "words": pa.array([np.unique(x).view(np.int64) for x in own], pa.list_(pa.int64()))})


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of ``ITEMS_PER_INDEX`` items each on average, weighted by the statistics of all items."""
    parts = max(1, -(-items.count() // ITEMS_PER_INDEX))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    words = stored(items.select("part", "text").mapInArrow(_item_words, "part long, size long, words array<long>").where("size > 0"), "items")
    n, mean, longest = words.agg(F.count(F.lit(1)), F.avg("size"), F.max("size")).first()
    each = words.select("part", F.explode("words").alias("word"))
    holding = stored(each.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")), "words")
    for part in range(parts):
        own = items.where(F.col("part") == part).select("item_id", "text").toArrow().sort_by("item_id")
        known = holding.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "n").toArrow()
        counts = dict(zip(known.column("word").to_numpy().view(np.uint64).tolist(), known.column("n").to_pylist()))
        yield ItemIndex(own.column("item_id").to_pylist(), own.column("text").to_pylist(), Statistics(n, mean or 1.0, longest or 1, counts))


def benchmark_matches(docs: DataFrame, items: DataFrame, row: Column | None = None) -> DataFrame:
    """The benchmark items that each document repeats: ``doc_id``, ``row`` (the given number
    of the document's row, or else its number in the scan), ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``.  Null and empty texts and items without an id match nothing.
    Items are indexed ``ITEMS_PER_INDEX`` at a time, so an index has a bounded size; scores don't depend on that number.
    The documents are read once for each index."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", (F.monotonically_increasing_id() if row is None else row).alias("row"), F.col("text").cast("binary").alias("text"))
    items = items.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, row long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
        for piece in text_blocks(batches):
            words = split_words(piece.column("text").to_pylist())
            h = word_hashes(words)
            ids, row = piece.column("doc_id").to_pylist(), piece.column("row").to_pylist()
            first = np.searchsorted(words.text, np.arange(len(ids) + 1))
            found = [(ids[i], row[i], item, *x) for (i, item), x in index.value.matches(h, first).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, r)) for r in found], out)

    out = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("item_id", pa.int64()),
                     *[(c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap")]])
    found = None
    for part in item_indexes(items):
        index = spark.sparkContext.broadcast(part)
        more = rows.mapInArrow(lambda b, index=index: search(b, index), schema)
        found = more if found is None else found.unionByName(more)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("row")
