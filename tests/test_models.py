"""The delay-risk model learns from the scheduled time split and beats chance on the held
out quarter; the topic model gives every file with words a topic mixture."""

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lexiroute.operators import models
from lexiroute.operators.flights import current_flights
from lexiroute.operators.models import delay_risk_pipeline
from lexiroute.plans import model_jobs
from lexiroute.sources.tables import read_table
from tests.conftest import data_root


def test_delay_risk_auc_on_last_quarter(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.1")
    path = str(tmp_path / "model")
    scores = model_jobs.delay_risk_model(spark, d, path)
    labels = current_flights(read_table(spark, d, "flights")).select("flight_id", "dep_del15", "dep_time")
    joined = scores.join(labels, "flight_id")
    assert joined.where("dep_time < timestamp'2026-10-01 00:00:00'").count() == 0
    assert joined.where("probability < 0 OR probability > 1").count() == 0
    n = joined.count()
    assert n >= 10_000
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="dep_del15").evaluate(joined)
    assert auc >= 0.58
    assert PipelineModel.load(path) is not None


def test_delay_features_exclude_outcomes():
    stages = delay_risk_pipeline().getStages()
    inputs = set()
    for st in stages:
        for p in ("inputCol", "inputCols"):
            if st.hasParam(p) and st.isDefined(p):
                v = st.getOrDefault(p)
                inputs |= set(v if isinstance(v, list) else [v])
    assert not inputs & {"dep_delay", "dep_delay_new", "loaded_at", "flight_id", "src", "dst"}


def test_topic_mixtures(spark):
    d = os.path.join(data_root(), "sf0.01")
    rows = model_jobs.exam_topic_model(spark, d).collect()
    assert rows and all(abs(sum(r.topic_mixture) - 1.0) < 1e-6 for r in rows)
    assert sorted(r.file_id for r in rows) == sorted(r.file_id for r in read_table(spark, d, "exam_files").collect())


def test_topics_read_the_texts_once(spark):
    """However many rounds the fit takes, each text is prepared once."""
    prepared = spark.sparkContext.accumulator(0)

    def words_of(text):
        prepared.add(1)
        return text.split()

    texts = spark.createDataFrame([(i, f"fever cough w{i}") for i in range(12)], "file_id long, text string")
    docs = texts.select("file_id", F.udf(words_of, "array<string>")("text").alias("words"))
    mixtures, _ = models.topic_model(docs, k=2, slots=64, max_iter=3)
    assert len(mixtures.collect()) == 12 and prepared.value == 12
