"""Streaming jobs that follow delays: episodes at an origin, and onward flights at risk.

Both ignore late records: those that depart more than ``lateness_hours`` before the greatest departure among
records loaded strictly earlier.  So results don't depend on how the stream is cut into micro-batches, as long as
they follow ``loaded_at``.  What a micro-batch leaves for the next is written as one table under its number, and
``target/progress`` has the greatest departure so far.  Records without a flight, departure or loading time are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiroute.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE
from lexiroute.streaming.common import latest_snapshot, previous_snapshot, run_available, write_snapshot
from lexiroute.streaming.flight_stream import flight_stream, on_time

START_OF_TIME = -(1 << 62)


def _greatest(progress: DataFrame | None) -> int:
    return progress.first()["greatest"] if progress else START_OF_TIME


def _timely(batch: DataFrame, batch_id: int, progress: str, lateness: int) -> tuple[DataFrame, int, int]:
    """A micro-batch's records that are not late, with times in microseconds (``dep``, ``loaded``), and the greatest
    departure before and after it."""
    rows = batch.select("flight_id", "carrier", "source", "dest", "dep_delay", "dep_del15", F.unix_micros("dep_time").alias("dep"),
                        F.unix_micros("loaded_at").alias("loaded")).dropna(subset=["flight_id", "dep", "loaded"])
    before = _greatest(previous_snapshot(batch.sparkSession, progress, batch_id))
    newest = rows.agg(F.greatest(F.max("dep"), F.lit(before)).alias("greatest"))
    return on_time(rows, before, lateness), before, _greatest(write_snapshot(newest, batch_id, progress))


# ------------------------------------------------------------------ episodes of delay

EPISODE = ["source", "episode_start", "episode_end"]


def _episodes(delayed: DataFrame, gap: int) -> DataFrame:
    """Add the first and last departure of the episode to delayed flights, given per slot of length ``gap``.

    Departures in one slot are always in one episode.  So only slots are put in order, one row each, however many
    flights an origin has."""
    slots = delayed.groupBy("source", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("source").orderBy("slot")
    before = F.lag("last").over(in_order)
    slots = slots.withColumn("_start", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    slots = slots.withColumn("episode_start", F.last("_start", ignorenulls=True).over(in_order))
    slots = slots.select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), "episode_start",
                         F.max("last").over(Window.partitionBy("source", "episode_start")).alias("episode_end"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot"))
    return delayed.join(slots, same).drop("_source", "_slot")


def delay_episodes(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   gap_minutes: int = 30, lateness_hours: int = 24) -> DataFrame:
    """Per origin, each longest run of delayed departures at most ``gap_minutes`` apart, with its distinct flights.

    ``target/closed`` gets each episode once, when no further record can join it.  The result has those and the
    open episodes so far.  A correction is a further record and takes back none.

    The delayed flights of open episodes are kept, one row per flight and slot, as a flight that comes again must not
    count twice."""
    flights, closed, progress = f"{target}/flights", f"{target}/closed", f"{target}/progress"
    gap, lateness = gap_minutes * MICROS_PER_MINUTE, lateness_hours * MICROS_PER_HOUR
    keys = ["source", "slot", "flight_id"]

    def still_open(greatest: int) -> Column:
        return F.col("episode_end") + gap >= greatest - lateness

    def summed(of: DataFrame) -> DataFrame:
        times = [F.timestamp_micros(c).alias(c) for c in EPISODE[1:]]
        return of.groupBy(*EPISODE).agg(F.countDistinct("flight_id").alias("n_flights"), F.max("max_delay").alias("max_delay")) \
            .select("source", *times, "n_flights", "max_delay")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows, before, now = _timely(batch, batch_id, progress, lateness)
        delayed = rows.where("dep_del15 = 1").select("source", F.floor(F.col("dep") / gap).alias("slot"), "flight_id", F.col("dep").alias("first"),
                                                     F.col("dep").alias("last"), F.col("dep_delay").alias("max_delay"))
        kept = previous_snapshot(batch.sparkSession, flights, batch_id)
        if kept:
            delayed = delayed.unionByName(kept.where(still_open(before)).select(delayed.columns))
        delayed = delayed.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("max_delay").alias("max_delay"))
        known = write_snapshot(_episodes(delayed, gap), batch_id, flights)
        write_snapshot(summed(known.where(~still_open(now))), batch_id, closed)

    run_available(flight_stream(spark, landing).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    result = summed(latest_snapshot(spark, flights).where(still_open(_greatest(latest_snapshot(spark, progress)))))
    return result.unionByName(spark.read.schema(result.schema).parquet(closed).select(result.columns))


# ------------------------------------------------------------------ endangered connections


def _endangered(flights: DataFrame, least: int, most: int) -> DataFrame:
    """Pairs of flights of which at least one is ``fresh``.  Times of departure are split into spans of length ``most``,
    so that a hub's flights spread over many keys; a flight's onward flights lie in at most two spans."""
    at = F.col("dep")
    first = flights.where("dep_delay > 0").select(
        F.col("flight_id").alias("first_flight_id"), "carrier", F.col("dest").alias("via"), F.col("dep_delay").alias("first_delay"), at.alias("_dep"),
        F.col("fresh").alias("_fresh"), F.explode(F.array_distinct(F.array(F.floor((at + least) / most), F.floor((at + most) / most)))).alias("span"))
    second = flights.select(F.col("flight_id").alias("second_flight_id"), "carrier", F.col("source").alias("via"), "dep", "fresh",
                            F.floor(at / most).alias("span"))
    apart = F.col("dep") - F.col("_dep")
    pairs = first.join(second, ["carrier", "via", "span"]).where((F.col("fresh") | F.col("_fresh")) & apart.between(least, most))
    left = apart / MICROS_PER_MINUTE - F.col("first_delay")
    return pairs.select("first_flight_id", "second_flight_id", "first_delay", left.alias("minutes_left")).where(left < least / MICROS_PER_MINUTE)


def endangered_connections(spark: SparkSession, landing: str, target: str, checkpoint: str, min_wait_minutes: int = 45,
                           max_wait_minutes: int = 180, lateness_hours: int = 24) -> DataFrame:
    """Append each pair of a delayed flight and an onward flight of its carrier that it puts at risk, once.

    The onward flight is due ``min_wait_minutes`` to ``max_wait_minutes`` after the first, and less than the former is
    left once the first's delay is taken off.  Of each flight, the first record that isn't late counts.

    A flight is kept until no record that is still on time can pair with it.  Only its id stays in ``target/counted``,
    since it may come again under another departure."""
    flights, counted, pairs, progress = (f"{target}/{x}" for x in ("flights", "counted", "pairs", "progress"))
    least, most, lateness = min_wait_minutes * MICROS_PER_MINUTE, max_wait_minutes * MICROS_PER_MINUTE, lateness_hours * MICROS_PER_HOUR
    used = ["carrier", "source", "dest", "dep_delay", "dep"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows, before, _ = _timely(batch, batch_id, progress, lateness)
        fresh = rows.groupBy("flight_id").agg(F.min(F.struct("loaded", *used)).alias("f")).select("flight_id", *[f"f.{c}" for c in used])
        kept = previous_snapshot(s, flights, batch_id)
        if kept:
            earlier = s.read.schema("flight_id long, batch_id long").parquet(counted).where(F.col("batch_id") < batch_id)
            fresh = fresh.join(earlier, "flight_id", "left_anti")
        fresh = fresh.withColumn("fresh", F.lit(True))
        if kept:
            fresh = fresh.unionByName(kept.where(F.col("dep") + most >= before - lateness).withColumn("fresh", F.lit(False)))
        known = write_snapshot(fresh, batch_id, flights)
        write_snapshot(known.where("fresh").select("flight_id"), batch_id, counted)
        write_snapshot(_endangered(known, least, most), batch_id, pairs)

    run_available(flight_stream(spark, landing).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    found = spark.read.schema("first_flight_id long, second_flight_id long, first_delay double, minutes_left double").parquet(pairs)
    return found.drop("batch_id")
