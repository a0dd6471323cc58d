"""Running word counts per collection over corpus lines landing file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexiroute.operators.text import tokenize, word_counts
from lexiroute.streaming.common import latest_versions, run_available, write_batch_version

LINE_STRUCT = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("collection", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("text", T.StringType()),
])


def stream_word_counts(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Keep per-collection word counts current as corpus line files land.

    A line is identified by (file_id, line_no); the deduplication state remembers every
    line seen, so a re-delivered line counts once even in a later micro-batch.  Counts
    are running aggregates in the state store; each micro-batch's changed counts are
    written under its batch number, and the table keeps each word's latest count."""
    lines = (spark.readStream.schema(LINE_STRUCT).parquet(landing)
                  .dropDuplicates(["file_id", "line_no"]))
    counts = word_counts(tokenize(lines))

    def sink(df, batch_id):
        write_batch_version(df, batch_id, target)

    run_available(counts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update"))
    return latest_versions(spark, target, ["collection", "word"], ["count"])
