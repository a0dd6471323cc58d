"""MLlib models: delay risk of a flight and topics of the exam corpus."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR
from lexiroute.sources.tables import stored

SPLIT_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def delay_features(flights: DataFrame) -> DataFrame:
    """Model inputs taken only from carrier, airports and scheduled time (UTC)."""
    micros = F.unix_micros("dep_time")
    return flights.select(
        "*",
        (F.floor(micros / F.lit(MICROS_PER_HOUR)) % 24).cast("double").alias("hour"),
        ((F.floor(micros / F.lit(MICROS_PER_DAY)) + 3) % 7).cast("double").alias("weekday"),
        F.month(F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))).cast("double").alias("month_no"),
    )


def delay_risk_pipeline() -> Pipeline:
    cats = ["carrier", "source", "dest"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    buckets = ["hour", "weekday", "month_no"]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats] + buckets,
                            outputCols=[f"{c}_oh" for c in cats + buckets], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats + buckets], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="dep_del15", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_delay_risk(current: DataFrame, model_path: str, split_at: dt.datetime = SPLIT_AT) -> PipelineModel:
    """Fit on flights scheduled before ``split_at`` (a time split, never a random one)
    with a known label, and save the fitted pipeline to ``model_path``."""
    train = delay_features(current.where((F.col("dep_time") < F.lit(split_at)) & F.col("dep_del15").isNotNull()))
    model = delay_risk_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_delay_risk(model: PipelineModel, current: DataFrame, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Probability of a departure 15 or more minutes late for flights from ``split_at`` on."""
    test = delay_features(current.where((F.col("dep_time") >= F.lit(split_at)) & F.col("dep_del15").isNotNull()))
    scored = model.transform(test)
    return scored.select("flight_id", vector_to_array("probability")[1].alias("probability"))


def topic_model(doc_words: DataFrame, k: int = 8, slots: int = 1 << 18, max_iter: int = 20, seed: int = 11):
    """Topics of documents given as ``(file_id, words array)``: counts of all
    words, hashed to ``slots`` features, then online LDA.  Returns the per-document topic
    mixtures and the fitted model.  Each round of the fit reads all counts, so they are stored first."""
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=slots).transform(doc_words)
    counted = stored(hashed.drop("words"), "topic-counts")
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="counts", topicDistributionCol="mixture",
              optimizer="online", subsamplingRate=1.0)
    lda_model = lda.fit(counted)
    return lda_model.transform(counted), lda_model
