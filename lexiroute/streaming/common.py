"""Shared pieces of the streaming jobs: running a query to completion and the
batch-versioned table that holds changing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_available(writer) -> None:
    """Start a configured ``DataStreamWriter`` for all data that has landed and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_version(df: DataFrame, batch_id: int, target: str) -> None:
    """Store a micro-batch's changed rows under its batch number; a retried batch
    overwrites its own partition only."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))


def write_snapshot(df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a micro-batch's full table, which may be empty, and read it back; a retried batch overwrites its own."""
    own = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def latest_versions(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For every key, the values written by the latest batch that changed it."""
    stored = spark.read.parquet(target)
    latest = stored.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def previous_snapshot(spark: SparkSession, path: str, batch_id: int):
    """The full snapshot written by the latest batch before ``batch_id``, or None.

    Only the partition folder names are listed; one snapshot is read."""
    from lexiroute.session import path_exists

    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            value = int(name.split("=", 1)[1])
            if value < batch_id:
                ids.append(value)
    if not ids:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The full snapshot of the latest batch."""
    snap = previous_snapshot(spark, path, 1 << 62)
    if snap is None:
        raise FileNotFoundError(path)
    return snap
