"""Ranking helpers.

``top_k_per_group`` relies on Spark's window group limit: a filter on ``row_number`` over
a partitioned window becomes a per-task top-k before the shuffle, so a hot group ships at
most k rows per task.

``dense_rank_rows`` numbers every row of a large group (a whole vocabulary) without
moving the group into one task: rows are range-partitioned on the ordering, each task
numbers its own rows, and per-task offsets come from a small table of row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def _before(df: DataFrame, group_cols: Sequence[str], position: str, value: Column, combine: Callable, block: int) -> DataFrame:
    """Add ``_here`` and ``_carried``: the combined ``value`` of earlier rows in the same block of positions and
    in earlier blocks.

    Rows meet in one task per ``block`` positions, not per group; what earlier blocks held comes from a
    table with one row per block."""
    keys, number = list(group_cols), F.floor(F.col(position) / F.lit(block))
    earlier = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_block", number).withColumn("_value", value)
    blocks = rows.groupBy(*keys, "_block").agg(combine("_value").alias("_all")).select(
        *keys, "_block", combine("_all").over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(*earlier)).alias("_carried"))
    here = combine("_value").over(Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(*earlier))
    return rows.withColumn("_here", here).join(blocks, [*keys, "_block"])


def greatest_before(df: DataFrame, group_cols: Sequence[str], position: str, value: Column, name: str,
                    block: int = 10_000) -> DataFrame:
    """Add the greatest ``value`` among earlier rows of the group, by the integer ``position``."""
    return _before(df, group_cols, position, value, F.max, block).select(*df.columns, F.greatest("_here", "_carried").alias(name))


def sum_before(df: DataFrame, group_cols: Sequence[str], position: str, value: Column, name: str,
               block: int = 10_000) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the group, by the integer ``position``; 0 for the first."""
    total = sum(F.coalesce(c, F.lit(0)) for c in ("_here", "_carried"))
    return _before(df, group_cols, position, value, F.sum, block).select(*df.columns, total.alias(name))


def dense_rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row within its group in the given total order.

    Rows are range-partitioned on (group, order) and sorted within each task, so
    ``monotonically_increasing_id`` (task index in the upper bits, row index within the
    task below) numbers each task's rows in order.  A small table of per-(task, group)
    row counts gives every task its offset within the group.  The numbered rows are
    checkpointed to the session's checkpoint folder so that counts and rows come from one
    materialization, even if a task is re-run after an executor loss.  The order must be
    total (ties broken by a unique key) for the numbering to be deterministic.
    """
    from lexiroute.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(group_cols)
    keys = [F.col(c).asc_nulls_last() for c in cols] + list(order)
    mid = F.monotonically_increasing_id()
    numbered = (df.repartitionByRange(n, *keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_dr_mid", mid)
                  .withColumn("_dr_part", F.shiftrightunsigned("_dr_mid", 33))
                  .withColumn("_dr_pos", F.col("_dr_mid") - F.shiftleft(F.col("_dr_part"), 33))
                  .drop("_dr_mid")
                  .checkpoint(eager=True))
    counts = numbered.groupBy("_dr_part", *cols).agg(F.min("_dr_pos").alias("_dr_first"), F.count(F.lit(1)).alias("_dr_n"))
    prior = Window.partitionBy(*cols).orderBy("_dr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_dr_offset", F.coalesce(F.sum("_dr_n").over(prior), F.lit(0)))
                     .select("_dr_part", *cols, "_dr_first", "_dr_offset"))
    # One row per (task, group): bounded by the partition count times the group count.
    return (numbered.join(F.broadcast(offsets), ["_dr_part", *cols], "inner")
                    .withColumn(rank_col, (F.col("_dr_offset") + F.col("_dr_pos") - F.col("_dr_first") + 1).cast("int"))
                    .drop("_dr_part", "_dr_pos", "_dr_first", "_dr_offset"))
