"""Incremental loads: an idempotent upsert of flight deliveries, a history of their versions, and
a resumable, exactly-once load of corpus files in landing order.

All keep their state in plain Parquet folders: the target data, plus (for the corpus
load) the planned batches and those committed.  Upsert and history only ever add partitions.  A
batch of the corpus load is written with dynamic partition overwrite under its own partition
value, so one that was interrupted and is run again replaces its partial output.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiroute.functions.ranking import dense_rank_rows
from lexiroute.operators.flights import FLIGHT_COLS, current_flights
from lexiroute.session import path_exists
from lexiroute.sources import corpus

FLIGHT_SCHEMA = ("flight_id bigint, carrier string, src bigint, source string, dst bigint, dest string, dep_delay double, "
                 "dep_delay_new double, dep_del15 double, dep_time timestamp, loaded_at timestamp")
UPSERT_SCHEMA = f"{FLIGHT_SCHEMA}, merge_id string"
HISTORY_SCHEMA = f"{FLIGHT_SCHEMA}, version int, valid_to timestamp, merge_no int"

# ---------------------------------------------------------------- flight upsert


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The upsert target as a table: the latest version of every flight."""
    return current_flights(spark.read.schema(UPSERT_SCHEMA).parquet(target).select(*FLIGHT_COLS))


def merge_flights(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge one delivery batch into the target; returns the number of rows added.

    The target is an append-only log of flight versions in which every stored row is
    newer than all earlier stored rows of its flight.  A batch adds, per flight, only its
    latest row and only when it is strictly newer than the stored one, so re-merging a
    batch or an older version adds nothing and the table is unchanged; the read side
    (:func:`read_current`) keeps the newest row per flight.  Only the stored versions of
    the batch's flights are read (a semi join), not the whole target.
    """
    newest = current_flights(batch.select(*FLIGHT_COLS))
    if path_exists(spark, target):
        stored = (spark.read.schema(UPSERT_SCHEMA).parquet(target).select("flight_id", "loaded_at")
                       .join(newest.select("flight_id"), "flight_id", "left_semi")
                       .groupBy("flight_id").agg(F.max("loaded_at").alias("_stored")))
        fresh = (newest.join(stored, "flight_id", "left")
                       .where(F.col("_stored").isNull() | (F.col("loaded_at") > F.col("_stored")))
                       .drop("_stored"))
    else:
        fresh = newest
    merge_id = uuid.uuid4().hex
    fresh.withColumn("merge_id", F.lit(merge_id)).write.mode("append").partitionBy("merge_id").parquet(target)
    # Counted from the written partition (footer metadata), not by recomputing the batch.
    return spark.read.schema(UPSERT_SCHEMA).parquet(target).where(F.col("merge_id") == merge_id).count()


def arrival_batches(flights: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """The deliveries of ``flights`` in ``loaded_at`` order, cut into consecutive arrival ranges."""
    probs = [i / n_batches for i in range(1, n_batches)]
    # n_batches - 1 cut points of the arrival time: a handful of values.
    cuts = flights.select(F.unix_micros("loaded_at").alias("t")).approxQuantile("t", probs, 0.001) if probs else []
    # Compared as timestamps, so that row groups outside the range are skipped.
    cuts = [F.timestamp_micros(F.lit(int(c))) for c in cuts]
    edges = [None, *cuts, None]
    for after, until in zip(edges, edges[1:]):
        cond = F.lit(True)
        if after is not None:
            cond = cond & (F.col("loaded_at") > after)
        if until is not None:
            cond = cond & (F.col("loaded_at") <= until)
        yield flights.where(cond)


def upsert_in_arrival_batches(spark: SparkSession, flights: DataFrame, target: str, n_batches: int = 4) -> DataFrame:
    """Merge the deliveries of ``flights`` batch by batch in arrival order and return the current table."""
    for batch in arrival_batches(flights, n_batches):
        merge_flights(spark, target, batch)
    return read_current(spark, target)


# ---------------------------------------------------------------- flight history


VERSION_COLS = [c for c in FLIGHT_COLS if c not in ("flight_id", "loaded_at")]


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Every version of every flight with the time span in which it was the latest known."""
    newest = F.max("merge_no").over(Window.partitionBy("flight_id"))
    return (spark.read.schema(HISTORY_SCHEMA).parquet(target).withColumn("_newest", newest).where((F.col("merge_no") == F.col("_newest")) & F.col("version").isNotNull())
            .select("flight_id", "version", *VERSION_COLS, F.col("loaded_at").alias("valid_from"), "valid_to"))


def versions(deliveries: DataFrame) -> DataFrame:
    """Number the versions of each flight and close each with the start of the next.

    A delivery that repeats the one before it in all but ``loaded_at`` is no version: its
    ``version`` is null."""
    in_order = Window.partitionBy("flight_id").orderBy("loaded_at")
    content = F.struct(*VERSION_COLS)
    is_new = ~F.lag(content).over(in_order).eqNullSafe(content)
    start = F.when(F.col("_new"), F.col("loaded_at"))
    following = in_order.rowsBetween(1, Window.unboundedFollowing)
    return (deliveries.withColumn("_new", is_new)
            .withColumn("version", F.when(F.col("_new"), F.count(F.when(F.col("_new"), 1)).over(in_order).cast("int")))
            .withColumn("valid_to", F.when(F.col("_new"), F.min(start).over(following))).drop("_new"))


def merge_history(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one delivery batch into the history.

    A flight with a delivery that the target lacks is written anew, with all its deliveries, under the
    number of this merge; readers take each flight from its last merge.  So a late delivery
    may fall between stored ones, and the order and size of batches don't matter.  Merges of one
    target must run one after another."""
    new = batch.select(*FLIGHT_COLS).distinct()
    merge_no = 0
    if path_exists(spark, target):
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(target)
        merge_no = (stored.agg(F.max("merge_no")).first()[0] or 0) + 1
        new = new.join(stored.select("flight_id", "loaded_at"), ["flight_id", "loaded_at"], "left_anti").select(*FLIGHT_COLS)
        known = stored.select(*FLIGHT_COLS).join(new.select("flight_id"), "flight_id", "left_semi")
        new = new.unionByName(known.select(*FLIGHT_COLS)).distinct()
    (versions(new).withColumn("merge_no", F.lit(merge_no)).write.mode("append").partitionBy("merge_no").parquet(target))


def history_in_arrival_batches(spark: SparkSession, flights: DataFrame, target: str, n_batches: int = 4) -> DataFrame:
    """Merge the deliveries of ``flights`` batch by batch in arrival order and return the history."""
    for batch in arrival_batches(flights, n_batches):
        merge_history(spark, target, batch)
    return read_history(spark, target)


# ---------------------------------------------------------------- resumable corpus load


def plan_batches(files: DataFrame, n_batches: int, first: int = 0) -> DataFrame:
    """Deal files in landing order (received_at, then file_id) into batches numbered from ``first``."""
    size = max(1, -(-files.count() // n_batches))
    ranked = dense_rank_rows(files.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("received_at").asc(), F.col("file_id").asc()], "_pos")
    return ranked.select(*files.columns, (F.floor((F.col("_pos") - 1) / F.lit(size)) + first).cast("bigint").alias("batch_id"))


def load_corpus_resumable(spark: SparkSession, exam_files: DataFrame, exam_lines: DataFrame, target: str,
                          n_batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Load corpus lines into ``target/lines`` batch by batch in landing order.

    Progress is a table ``target/progress`` with one row per committed batch, written
    after the batch's lines.  A restart skips committed batches and rewrites (never
    appends to) a batch that was interrupted, so each line is stored exactly once.
    Each run plans the files that no earlier run has planned, in ``n_batches`` batches, so the
    number of scans does not grow with the data.  ``stop_after`` ends the run after that many batches, as an operator stop would.
    Returns the loaded table.
    """
    from lexiroute.session import checkpoint_root

    checkpoint_root(spark)
    lines_path, progress_path, plan_path = (os.path.join(target, p) for p in ("lines", "progress", "plan"))
    new, first = exam_files, 0
    if path_exists(spark, plan_path):
        planned = spark.read.parquet(plan_path)
        new = exam_files.join(planned.select("file_id"), "file_id", "left_anti").select(*exam_files.columns)
        first = (planned.agg(F.max("batch_id")).first()[0] or 0) + 1
    plan_batches(new, n_batches, first).write.mode("append").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    done = set()
    if path_exists(spark, progress_path):
        # One row per committed batch: a short list of batch numbers.
        done = {r["batch_id"] for r in spark.read.parquet(progress_path).collect()}
    # The batch numbers only: one small value per batch.
    todo = [r["batch_id"] for r in plan.select("batch_id").distinct().orderBy("batch_id").collect()
            if r["batch_id"] not in done]
    for n, b in enumerate(todo):
        if stop_after is not None and n >= stop_after:
            break
        files_b = plan.where(F.col("batch_id") == b).drop("batch_id")
        rows = corpus.corpus_lines(files_b, exam_lines.join(files_b.select("file_id"), "file_id", "left_semi"))
        (rows.withColumn("batch_id", F.lit(b)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(lines_path))
        spark.createDataFrame([(b,)], "batch_id bigint").write.mode("append").parquet(progress_path)
    if not path_exists(spark, lines_path):
        return spark.createDataFrame([], "file_id bigint, path string, collection string, year int, line_no int, text string")
    return spark.read.parquet(lines_path).select("file_id", "path", "collection", "year", "line_no", "text")
