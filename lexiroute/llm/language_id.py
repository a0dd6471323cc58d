"""The language of texts, from the averaged embeddings of their subwords.

Every run of three or four bytes within a word, its edges included, is hashed to a row of a table of
embeddings.  The mean of these rows goes through a linear softmax.  Both are trained together by stochastic
gradient descent.  Texts kept back from training then set the softmax's temperature, so that a score of 0.9 is
right nine times in ten, and the score below which a prediction should not be relied on.

Texts that are null or without a letter have no language: ``und``, with a score of 0."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.functions.ranking import top_k_per_group
from lexiroute.llm.bytewords import text_blocks
from lexiroute.llm.tables import in_fold, stored
from lexiroute.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS, SIZE = 16, 16
#: Training sees at most so many texts of a language, none longer than so many characters.
TRAIN_PER_LANGUAGE, LONGEST_TRAINED = 800, 20_000
EPOCHS, BATCH, RATE = 6, 16, 0.5
KEPT_BACK = 5  # every fifth text of the sample
RELIABLE = 0.99
SPACE = 32
#: A to Z in lower case, everything else below 128 as a space.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else SPACE for b in range(256))


class Model(NamedTuple):
    """``table`` has what a subword adds to the output for each of ``languages``."""

    languages: list[str]
    table: np.ndarray
    temperature: float
    reliable: float


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of all texts in order, and the number of each text's."""
    data = np.frombuffer(b" " + b"  ".join(t.translate(LETTERS) for t in texts) + b"   ", np.uint8)
    end = np.cumsum([len(t) + 2 for t in texts])
    inside, codes = data != SPACE, data.astype(np.uint32)
    three = (codes[:-3] << 16) | (codes[1:-2] << 8) | codes[2:-1]
    four = (three << 8) | codes[3:]
    at = np.flatnonzero(inside[1:-2])
    longer = at[inside[at + 2]]
    place = np.concatenate([at, longer])
    code = np.concatenate([three[at] * np.uint32(0x9E3779B1), (four[longer] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B)])
    owner = np.searchsorted(end, place, "right")
    order = np.argsort(owner, kind="stable")
    return (code >> np.uint32(32 - BUCKET_BITS))[order], np.bincount(owner, minlength=len(texts))


def _mean_rows(table: np.ndarray, buckets: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The mean row of ``table`` for each text; zeros for a text without subwords."""
    out = np.zeros((len(n), table.shape[1]), np.float32)
    some = n > 0
    if some.any():
        out[some] = np.add.reduceat(table[buckets], (np.cumsum(n) - n)[some]) / n[some, None]
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def probabilities(model: Model, texts: list[bytes]) -> np.ndarray:
    return _softmax(_mean_rows(model.table, *subwords(texts)) / model.temperature)


def fit(texts: list[bytes], languages: list[str], seed: int = 0) -> Model:
    """Train on whole texts, each language as often as it occurs, and calibrate on those kept back."""
    names, y = np.unique(languages, return_inverse=True)
    if not len(names):
        return Model([], np.zeros((1 << BUCKET_BITS, 0), np.float32), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    back = order[::KEPT_BACK] if len(order) >= 2 * KEPT_BACK else order
    train = np.setdiff1d(order, back) if len(order) >= 2 * KEPT_BACK else order
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    output = np.zeros((SIZE, len(names)), np.float32)
    bags = {i: np.unique(subwords([texts[i]])[0], return_counts=True) for i in train}
    steps = EPOCHS * -(-len(train) // BATCH)
    for step in range(steps):
        rows = rng.choice(train, BATCH)
        owner = np.repeat(np.arange(BATCH), [len(bags[i][0]) for i in rows])
        buckets = np.concatenate([bags[i][0] for i in rows])
        share = np.concatenate([bags[i][1] / max(1, bags[i][1].sum()) for i in rows]).astype(np.float32)
        mean = np.zeros((BATCH, SIZE), np.float32)
        np.add.at(mean, owner, embeddings[buckets] * share[:, None])
        error = _softmax(mean @ output)
        error[np.arange(BATCH), y[rows]] -= 1
        rate = RATE * (1 - step / steps)
        to_mean = error @ output.T
        output -= rate * mean.T @ error
        # A subword is a small part of a text, so embeddings take larger steps than the output.
        np.add.at(embeddings, buckets, -rate * 20 * share[:, None] * to_mean[owner])
    model = Model(names.tolist(), embeddings @ output, 1.0, 1.0)
    return _calibrated(model, [texts[i] for i in back], y[back])


def _calibrated(model: Model, texts: list[bytes], y: np.ndarray) -> Model:
    """Choose the temperature with the likeliest true languages, then the lowest score from which predictions
    are ``RELIABLE``."""
    raw, rows = _mean_rows(model.table, *subwords(texts)), np.arange(len(texts))
    temperatures = np.geomspace(0.02, 20, 61)
    loss = [-np.log(np.maximum(_softmax(raw / t)[rows, y], 1e-12)).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(loss))])
    p = _softmax(raw / temperature)
    order = np.argsort(-p.max(1))
    right = np.cumsum(p.argmax(1)[order] == y[order]) / (rows + 1)
    enough = np.flatnonzero(right >= RELIABLE)
    return model._replace(temperature=temperature, reliable=float(p.max(1)[order][enough[-1]]) if len(enough) else 1.0)


def train(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> Model:
    """Fit a model to at most ``per_language`` texts of each ``lang``, picked by a hash of their id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= LONGEST_TRAINED))
    order = [F.xxhash64("doc_id").asc(), F.col("doc_id").asc()]
    picked = stored(top_k_per_group(known.select("doc_id", "lang"), ["lang"], order, per_language).select("doc_id").distinct(), "sample")
    rows = (known.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
                 .toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")]))
    return fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """All rows of ``docs`` with ``language``: a struct of the likeliest language (``lang``), its probability
    (``score``) and whether that is high enough to rely on (``reliable``).  A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, reliable boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        batch, model = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"]), shared.value
        p = np.concatenate([probabilities(model, piece.column("text").to_pylist()) for piece in text_blocks([batch], 1 << 20)])
        return pd.DataFrame({"lang": np.array(model.languages, object)[p.argmax(1)], "score": p.max(1).astype(float), "reliable": p.max(1) >= model.reliable})

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    if not model.languages:
        return docs.withColumn("language", none)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(has_letter, predict(F.coalesce("text", F.lit("")).cast("binary"))).otherwise(none))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that has seen three quarters of them."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_fold("doc_id", 4, 2)
    model = train(docs.where(~held_out))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.reliable").alias("reliable"))
