"""Ranked search of texts by their words, with posting lists cut into blocks of similar documents.

Documents become rows of terms that the queries use.  Tasks take slices of these rows.  In each slice, the
documents of every term are sorted by how they lie to random hyperplanes, so that similar ones stand together,
and cut into blocks.  A block keeps the greatest value of each coordinate among its documents, rounded up.
The weighted sum of these can't be below any of their scores: a query starts with the blocks where it
is greatest, and leaves out those that can't reach its best documents so far.  So the ranking is exact.

Texts that are null or without terms are never found; documents without an id take no part.  Queries with
the same id count as one with the terms of all."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.functions.ranking import top_k_per_group
from lexiroute.llm.bytewords import NOT_ALPHANUMERIC, split_words, text_blocks, word_hashes
from lexiroute.llm.tables import stored
from lexiroute.sources.tables import read_table

#: Queries that search together; each such group goes through all documents once.
QUERIES_AT_ONCE = 500
SLICE_DOCUMENTS, BLOCK_DOCUMENTS, PLANES = 4096, 64, 12
#: Values are below 1,000,000, so a coordinate of a summary fits into a byte.
STEP = 4000
ROWS_AT_ONCE = 4096


class Queries(NamedTuple):
    """The sorted hashes of all ``terms``, and the places of each query's own terms among them."""

    terms: np.ndarray
    of: list[np.ndarray]


class Weights(NamedTuple):
    """Weight of each term, number of documents with terms, and number of all their terms."""

    terms: np.ndarray
    documents: int
    words: int


def queries_from(texts: list[bytes]) -> Queries:
    words = split_words(texts, NOT_ALPHANUMERIC)
    terms, place = np.unique(word_hashes(words), return_inverse=True)
    return Queries(terms, [np.unique(place[words.text == i]) for i in range(len(texts))])


def term_rows(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)`` of every document with words: their number, and those among ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch.column("text").to_pylist(), NOT_ALPHANUMERIC)
            h, size = word_hashes(words), len(known.value)
            at = np.minimum(np.searchsorted(known.value, h), size - 1)
            hit = known.value[at] == h
            keys, counts = np.unique(words.text[hit] * size + at[hit], return_counts=True)
            ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * size).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.bincount(words.text, minlength=batch.num_rows)),
                pa.ListArray.from_arrays(ends, (keys % size).astype(np.int32)), pa.ListArray.from_arrays(ends, counts.astype(np.int32))],
                ["doc_id", "n", "terms", "counts"])

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def term_weights(rows: DataFrame, n_terms: int) -> Weights:
    """Weights from all documents; the driver gets one number for each term of the queries."""
    documents, words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(n_terms, np.int64)
    for term, count in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        frequency[term] = count
    return Weights(np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64), documents, words)


class SliceIndex:
    """Posting lists of a slice of documents, cut into blocks of similar ones with their summaries."""

    def __init__(self, n: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, weights: Weights):
        """``row``, ``term`` and ``count`` list the terms of each document, sorted by both."""
        self.size = len(weights.terms)
        length = 50 + 50 * n * weights.documents // weights.words
        self.keys, self.values = row * self.size + term, 1_000_000_000 * count // (1000 * count + 20 * length[row])
        planes = np.random.default_rng(0).normal(size=(self.size, PLANES))
        sides = np.zeros((len(n), PLANES))
        first = np.flatnonzero(np.diff(row, prepend=-1))
        if len(row):
            sides[row[first]] = np.add.reduceat((self.values * weights.terms[term])[:, None] * planes[term], first)
        near = (sides > 0) @ (1 << np.arange(PLANES))
        order = np.lexsort((near[row], term))
        self.rows, lists = row[order], term[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        self.start = np.flatnonzero(place % BLOCK_DOCUMENTS == 0)
        self.end = np.append(self.start[1:], len(lists))
        self.blocks_of = np.searchsorted(lists[self.start], np.arange(self.size + 1))
        coordinates = np.zeros((len(n), self.size), np.uint8)
        coordinates[row, term] = self.values // STEP + 1
        self.summaries = np.empty((len(self.start), self.size), np.uint8)
        step = ROWS_AT_ONCE // BLOCK_DOCUMENTS
        for a in range(0, len(self.start), step):
            low, high = self.start[a], self.end[a: a + step][-1]
            self.summaries[a: a + step] = np.maximum.reduceat(coordinates[self.rows[low:high]], self.start[a: a + step] - low)

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = rows[:, None] * self.size + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], 0) @ weights

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """Add this slice's documents to ``best``: scores and ids of the first ``k``, in order."""
        blocks = np.concatenate([np.arange(self.blocks_of[t], self.blocks_of[t + 1]) for t in terms] or [np.zeros(0, np.int64)])
        bounds = self.summaries[blocks[:, None], terms].astype(np.int64) @ (weights * STEP)
        order = np.argsort(-bounds)
        blocks, bounds, new = blocks[order], bounds[order], np.ones(len(ids), bool)
        a, step = 0, 4
        while True:
            least = best[0][-1] if len(best[0]) == k else 1
            b = min(a + step, np.searchsorted(-bounds, -least, "right"))
            if a >= b:
                return best
            rows = np.unique(np.concatenate([self.rows[self.start[i]: self.end[i]] for i in blocks[a:b]]))
            rows = rows[new[rows]]
            new[rows] = False
            found = self.scores(rows, terms, weights)
            score, doc = np.concatenate([best[0], found[found > 0]]), np.concatenate([best[1], ids[rows[found > 0]]])
            first = np.lexsort((doc, -score))[:k]
            best, a, step = (score[first], doc[first]), b, 2 * step


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``(item_id, rank, doc_id, score)``.

    ``queries`` has ``item_id`` and ``text``.  A score is the sum over the query's terms of their weight times a
    value that grows with the term's count and falls with the document's length; ties go to the smaller id."""
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").cast("binary").alias("text"))
    kind, found = queries.schema["item_id"].dataType.simpleString(), None
    for group in batched(items.toLocalIterator(), QUERIES_AT_ONCE):
        part = _search(docs, queries_from([bytes(r.text) for r in group]), k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(group)], f"query int, item_id {kind}")
        part = stored(part.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    if not len(queries.terms):
        return docs.sparkSession.createDataFrame([], "query int, rank int, doc_id long, score long")
    rows = stored(term_rows(docs, queries.terms), "terms")
    shared = docs.sparkSession.sparkContext.broadcast((queries, term_weights(rows, len(queries.terms))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.of)
        for batch in batches:
            for a in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(a, SLICE_DOCUMENTS)
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), np.diff(terms.offsets.to_numpy()))
                ids = part.column("doc_id").to_numpy()
                index = SliceIndex(part.column("n").to_numpy(), row, terms.flatten().to_numpy().astype(np.int64), counts.astype(np.int64), weights)
                best = [index.search(of, weights.terms[of], ids, b, k) for of, b in zip(queries.of, best)]
        number = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(number), *(pa.array(np.concatenate([b[i] for b in best])) for i in (1, 0))], ["query", "doc_id", "score"])

    found = rows.where(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")
    return top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id").asc()], k)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
