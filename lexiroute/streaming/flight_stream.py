"""Streaming jobs over flight records landing as Parquet files in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiroute.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_hour_start
from lexiroute.operators.flights import FLIGHT_COLS, current_flights
from lexiroute.session import checkpoint_root, path_exists
from lexiroute.streaming.common import (latest_snapshot, previous_snapshot, run_available,
                                         write_batch_version)

FLIGHT_STRUCT = T.StructType([
    T.StructField("flight_id", T.LongType()), T.StructField("carrier", T.StringType()),
    T.StructField("src", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("dst", T.LongType()), T.StructField("dest", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()), T.StructField("dep_delay_new", T.DoubleType()),
    T.StructField("dep_del15", T.DoubleType()), T.StructField("dep_time", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def flight_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Flight records from Parquet files as they land; all that have landed form one micro-batch."""
    return spark.readStream.schema(FLIGHT_STRUCT).parquet(landing)


# ------------------------------------------------------------------ first delivery only

ARRIVED = "_arrived"


def _tag_arrival(stream: DataFrame) -> DataFrame:
    """Tag every record with its micro-batch time: ``current_timestamp`` is one value per
    micro-batch, recorded in the offset log and replayed if the batch is retried."""
    return stream.withColumn(ARRIVED, F.current_timestamp())


def dedup_first_delivery(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append each flight's first delivery to ``target`` exactly once; re-deliveries and
    later corrections are dropped.

    The state store keeps, per flight, the smallest (loaded_at, arrival) delivery and the
    latest arrival.  A flight whose first delivery arrived in the current micro-batch is
    appended by that batch; a batch that is retried rewrites only its own output."""
    others = [c for c in FLIGHT_COLS if c not in ("flight_id", "loaded_at")]
    stream = _tag_arrival(flight_stream(spark, landing))
    firsts = stream.groupBy("flight_id").agg(
        F.min(F.struct("loaded_at", ARRIVED, *others)).alias("f"), F.max(ARRIVED).alias("_last"))

    def sink(df, batch_id):
        new = df.where(F.col(f"f.{ARRIVED}") == F.col("_last")).select(
            "flight_id", *[F.col(f"f.{c}").alias(c) for c in FLIGHT_COLS if c != "flight_id"])
        write_batch_version(new.select(*FLIGHT_COLS), batch_id, target)

    run_available(firsts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update"))
    return spark.read.parquet(target).select(*FLIGHT_COLS)


# ------------------------------------------------------------------ departures per hour


def on_time(rows: DataFrame, greatest: int | None, lateness: int) -> DataFrame:
    """Rows (``dep``, ``loaded`` in microseconds) that depart at most ``lateness`` before the
    greatest departure among rows loaded strictly earlier; ``greatest`` is that of earlier batches.

    Each moment of loading becomes one row.  A running maximum within each minute and one over
    the minutes together cover all earlier moments."""
    moments = rows.groupBy("loaded").agg(F.max("dep").alias("dep")).withColumn("minute", F.floor(F.col("loaded") / MICROS_PER_MINUTE))
    earlier = (Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.max("dep").alias("dep")).select(
        "minute", F.max("dep").over(Window.orderBy("minute").rowsBetween(*earlier)).alias("_minutes_before"))
    seen = moments.withColumn("_moments_before", F.max("dep").over(Window.partitionBy("minute").orderBy("loaded").rowsBetween(*earlier)))
    seen = seen.join(minutes, "minute").select(
        "loaded", F.greatest("_moments_before", "_minutes_before", F.lit(greatest).cast("long")).alias("_seen"))
    return rows.join(seen, "loaded").where(F.col("_seen").isNull() | (F.col("dep") >= F.col("_seen") - lateness)).select(rows.columns)


def departures_per_hour(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        lateness_hours: int = 6) -> DataFrame:
    """Distinct departing flights per origin and UTC hour of scheduled departure.

    A record is late, and ignored, if it departs more than ``lateness_hours`` before the greatest
    departure among records loaded strictly earlier.  The result doesn't depend on how the
    stream is cut into micro-batches, as long as they follow ``loaded_at``.

    A micro-batch keeps the flights of windows that can still grow and appends the counts of
    windows that no later record can reach.  The result has those and the counts so far of open
    windows.  Records without a departure or loading time are ignored."""
    flights, closed, progress = f"{target}/flights", f"{target}/closed", f"{target}/progress"
    lateness, keys = lateness_hours * MICROS_PER_HOUR, ["source", "window_start"]

    def still_open(greatest: int) -> Column:
        return F.unix_micros("window_start") + MICROS_PER_HOUR > greatest - lateness

    def counts(of: DataFrame) -> DataFrame:
        return of.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_departures"))

    def sink(batch, batch_id):
        s = batch.sparkSession
        rows = batch.select("source", "flight_id", utc_hour_start(F.col("dep_time")).alias("window_start"),
                            F.unix_micros("dep_time").alias("dep"), F.unix_micros("loaded_at").alias("loaded")).dropna(subset=["dep", "loaded"])
        before, kept = previous_snapshot(s, progress, batch_id), previous_snapshot(s, flights, batch_id)
        greatest = before.first()["greatest"] if before else None
        fresh = on_time(rows, greatest, lateness).select(*keys, "flight_id")
        if kept:
            fresh = fresh.unionByName(kept.where(still_open(greatest)))
        write_batch_version(fresh.distinct(), batch_id, flights)
        newest = rows.agg(F.greatest(F.max("dep"), F.lit(greatest).cast("long")).alias("greatest")).where("greatest is not null")
        write_batch_version(newest, batch_id, progress)
        now = newest.first()
        if now:
            seen = s.read.parquet(flights).where(F.col("batch_id") == batch_id)
            write_batch_version(counts(seen.where(~still_open(now["greatest"]))), batch_id, closed)

    run_available(flight_stream(spark, landing).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    seen = latest_snapshot(spark, flights)
    result = counts(seen.where(still_open(latest_snapshot(spark, progress).first()["greatest"])))
    return result.unionByName(spark.read.parquet(closed).select(result.columns)) if path_exists(spark, closed) else result


# ------------------------------------------------------------------ per-origin delay state


def origin_delay_state(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Per-origin delay statistics over the current version of every flight, kept up to
    date as records and corrections stream in.

    ``target/versions`` holds one row each time a flight changes.  A micro-batch takes the newest record
    of each of its flights and looks up the version known before; a newer record retracts that
    version and counts instead.  The statistics are sums of
    these signed rows, and the maximum delay comes from a signed multiset of
    (origin, delay) counts, so retractions are exact.  Each micro-batch adds its deltas to
    the previous batch's totals and writes the new full totals (one row per origin, and
    per origin and delay value) under its batch number, so a batch reads one snapshot
    whatever the number of batches before it."""
    versions_path, sums_path, delays_path = f"{target}/versions", f"{target}/sums", f"{target}/delays"
    counted = ["source", "dep_delay", "dep_del15"]
    checkpoint_root(spark)

    def deltas_of(batch, batch_id):
        s = batch.sparkSession
        changed = current_flights(batch, counted)
        if path_exists(s, versions_path):
            before = s.read.schema(changed.schema.add("batch_id", "long")).parquet(versions_path).where(F.col("batch_id") < batch_id)
            before = before.join(changed.select("flight_id"), "flight_id", "left_semi").groupBy("flight_id").agg(
                F.max(F.struct("loaded_at", *counted)).alias("_before"))
            changed = changed.join(before, "flight_id", "left").where(
                F.col("_before").isNull() | (F.col("loaded_at") > F.col("_before.loaded_at")))
        else:
            changed = changed.withColumn("_before", F.lit(None).cast(
                "struct<loaded_at:timestamp,source:string,dep_delay:double,dep_del15:double>"))
        changed = changed.checkpoint(eager=True)
        write_batch_version(changed.drop("_before"), batch_id, versions_path)
        added = changed.select(F.lit(1).alias("sign"), *counted)
        return added.unionByName(changed.where(F.col("_before").isNotNull()).select(
            F.lit(-1).alias("sign"), *[F.col(f"_before.{c}").alias(c) for c in counted]))

    def sink(batch, batch_id):
        s = batch.sparkSession
        df = deltas_of(batch, batch_id)
        known = F.col("dep_delay").isNotNull()
        sums = df.groupBy("source").agg(
            F.sum("sign").alias("n"), F.sum(F.when(known, F.col("sign")).otherwise(0)).alias("n_delay"),
            F.sum(F.when(known, F.col("sign") * F.col("dep_delay")).otherwise(0.0)).alias("sum_delay"),
            F.sum(F.when(F.col("dep_del15").isNotNull(), F.col("sign")).otherwise(0)).alias("n_del15"),
            F.sum(F.when(F.col("dep_del15").isNotNull(), F.col("sign") * F.col("dep_del15")).otherwise(0.0)).alias("sum_del15"))
        delays = df.where(known).groupBy("source", "dep_delay").agg(F.sum("sign").alias("n"))
        for path, fresh, keys in ((sums_path, sums, ["source"]), (delays_path, delays, ["source", "dep_delay"])):
            values = [c for c in fresh.columns if c not in keys]
            prior = previous_snapshot(s, path, batch_id)
            merged = fresh if prior is None else prior.select(*keys, *values).unionByName(fresh)
            merged = merged.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
            if "dep_delay" in keys:
                merged = merged.where(F.col("n") != 0)
            write_batch_version(merged, batch_id, path)

    run_available(flight_stream(spark, landing).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    sums = latest_snapshot(spark, sums_path)
    delays = latest_snapshot(spark, delays_path)
    max_delay = delays.where(F.col("n") > 0).groupBy("source").agg(F.max("dep_delay").alias("max_delay"))
    out = sums.where(F.col("n") > 0).join(max_delay, "source", "left")
    return out.select("source", F.col("n").cast("bigint").alias("n_flights"),
                      F.col("n_delay").cast("bigint").alias("n_with_delay"),
                      F.when(F.col("n_delay") > 0, F.col("sum_delay") / F.col("n_delay")).alias("avg_delay"),
                      "max_delay",
                      F.when(F.col("n_del15") > 0, F.col("sum_del15") / F.col("n_del15")).alias("share_del15"))
