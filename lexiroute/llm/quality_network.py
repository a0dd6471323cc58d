"""A byte-level convolutional network that tells good texts from bad ones.

A text is cut into overlapping chunks that cover all of it.  Learned filters over four bytes
slide through every chunk; the strongest response of each filter in a chunk is kept, and the
largest and the mean of these over all chunks give one probability."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.bytewords import text_blocks
from lexiroute.llm.tables import in_fold, stored
from lexiroute.sources.tables import read_table

CHUNK, WIDTH, FILTERS = 512, 4, 12
STEP = CHUNK - WIDTH + 1
CHUNKS_AT_ONCE = 128
TRAIN_PER_CLASS = 1200
STEPS, BATCH, RATE = 600, 48, 0.01
ACCEPT = 0.7


class Network(NamedTuple):
    """``filters`` (place, byte, filter), their ``bias``, and the output's ``weights`` and ``shift``."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray


def chunks_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, and the number of chunks of each text, one at least.  The
    last chunk of a text is filled with spaces."""
    n = np.array([max(1, -(-(len(t or b"") - WIDTH + 1) // STEP)) for t in texts])
    data = np.frombuffer(b"".join((t or b"").ljust(k * STEP + WIDTH - 1) for t, k in zip(texts, n.tolist())), np.uint8)
    first = np.repeat(np.arange(len(n)) * (WIDTH - 1), n) + np.arange(n.sum()) * STEP
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[first], n


def responses(filters: np.ndarray, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest response of each filter in each chunk, and where it is if asked.

    Filters are first summed up for all pairs of bytes, so a place costs two look-ups."""
    pairs = [(filters[k][:, None] + filters[k + 1][None]).reshape(-1, filters.shape[2]) for k in (0, 2)]
    best = np.empty((len(chunks), filters.shape[2]), np.float32)
    where = np.empty(best.shape, np.int64) if places else None
    for a in range(0, len(chunks), CHUNKS_AT_ONCE):
        part = chunks[a: a + CHUNKS_AT_ONCE].astype(np.int32)
        code = (part[:, :-1] << 8) + part[:, 1:]
        out = np.take(pairs[0], code[:, :STEP], 0)
        out += np.take(pairs[1], code[:, 2: STEP + 2], 0)
        if places:
            where[a: a + len(part)] = out.argmax(1)
        best[a: a + len(part)] = out.max(1)
    return best, where


def pooled(hidden: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Largest and mean value of each filter over the chunks of each text."""
    first = np.cumsum(n) - n
    return np.concatenate([np.maximum.reduceat(hidden, first), np.add.reduceat(hidden, first) / n[:, None]], 1)


def probabilities(net: Network, texts: list[bytes | None]) -> np.ndarray:
    chunks, n = chunks_of(texts)
    hidden = np.maximum(responses(net.filters, chunks)[0] + net.bias, 0)
    return 1 / (1 + np.exp(-np.clip(pooled(hidden, n) @ net.weights + net.shift, -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Train on whole texts with ``STEPS`` steps of Adam; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))
    if not len(texts):
        return net
    share = np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)
    first_moment, second_moment = ([np.zeros_like(p) for p in net] for _ in range(2))
    step = 0
    while step < STEPS:
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // BATCH)):
            chunks, n = chunks_of([texts[i] for i in batch])
            best, where = responses(net.filters, chunks, places=True)
            hidden = np.maximum(best + net.bias, 0)
            features = pooled(hidden, n)
            y = labels[batch]
            out = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.shift, -30, 30)))
            error = ((out - y) * 0.5 / share[y] / len(batch)).astype(np.float32)
            back = error[:, None] * net.weights
            owner = np.repeat(np.arange(len(n)), n)
            largest = hidden == features[owner, :FILTERS]
            to_hidden = (back[owner, :FILTERS] * largest + back[owner, FILTERS:] / n[owner, None]) * (hidden > 0)
            gradient = np.zeros_like(net.filters)
            rows, columns = np.arange(len(chunks))[:, None], np.arange(FILTERS)
            for k in range(WIDTH):
                np.add.at(gradient[k], (chunks[rows, where + k], columns), to_hidden)
            step += 1
            for p, g, m, v in zip(net, (gradient, to_hidden.sum(0), features.T @ error, error.sum(keepdims=True)), first_moment, second_moment):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> Network:
    """Fit the network to at most ``per_class`` labelled documents of each class, picked by a
    hash of their id, and shift its output to the share of good labels.  Rows without a label are
    left out; without any, the network is untrained."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    picked = stored(known.where("quality = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).unionByName(
        known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)), "sample")
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(picked, "doc_id")
                .toArrow().sort_by("doc_id"))
    net = fit(rows.column("text").to_pylist(), rows.column("quality").to_numpy())
    good, bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    return net._replace(shift=net.shift + np.float32(np.log((good + 1) / (bad + 1))))


def scored(docs: DataFrame, net: Network) -> DataFrame:
    """All rows of ``docs`` with ``quality_score``, from 0 to 1; null texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
        parts = [probabilities(model.value, piece.column("text").to_pylist()) for piece in text_blocks([batch], 1 << 20)]
        return texts.__class__(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit("")).cast("binary")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a network that has seen three quarters of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_fold("doc_id", 4, 2)
    net = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
