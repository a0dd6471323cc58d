"""Model jobs: flight delay risk and exam-corpus topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lexiroute.operators import models, text
from lexiroute.operators.flights import current_flights
from lexiroute.session import checkpoint_root, scratch_path
from lexiroute.sources import corpus
from lexiroute.sources.tables import read_table


def delay_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                     scores_path: str | None = None) -> DataFrame:
    """Train on current flights scheduled before 2026-10-01, save the model, and score the
    flights of the last quarter of 2026 with the chance of leaving 15+ minutes late.  The
    scores are written as a table and read back."""
    checkpoint_root(spark)
    # Training and scoring both read the current flights: materialize them once.
    current = current_flights(read_table(spark, tables_dir, "flights")).checkpoint(eager=True)
    model = models.train_delay_risk(current, model_path or scratch_path(spark, "delay-risk-model"))
    scores_path = scores_path or scratch_path(spark, "delay-risk-scores")
    models.score_delay_risk(model, current).write.parquet(scores_path)
    return spark.read.parquet(scores_path)


def exam_topic_model(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Topic mixture of every exam file, from LDA over non-stop word counts; an even mixture for
    files without words."""
    files = read_table(spark, tables_dir, "exam_files")
    lines = corpus.corpus_lines(files, read_table(spark, tables_dir, "exam_lines"))
    nonstop = text.remove_stopwords(text.tokenize(lines), read_table(spark, tables_dir, "stopwords"))
    docs = nonstop.groupBy("file_id", "collection").agg(F.collect_list("word").alias("words"))
    mixtures, _ = models.topic_model(docs, k)
    mix = vector_to_array(F.col("mixture"))
    known = mixtures.select("file_id", mix.alias("mixture"))
    mix = F.coalesce("mixture", F.array_repeat(F.lit(1.0 / k), k))
    every = files.select("file_id", "collection").join(known, "file_id", "left")
    return every.select("file_id", "collection", mix.alias("topic_mixture"),
                        F.array_position(mix, F.array_max(mix)).cast("int").alias("main_topic"))
