"""Itineraries over any number of flights."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE
from lexiroute.sources.tables import stored


def earliest_itineraries(current: DataFrame, origin: str, start: datetime, wait_minutes: int = 45) -> DataFrame:
    """For each code, the earliest departure of a last flight that brings a traveller there who is at
    ``origin`` from ``start`` on and needs ``wait_minutes`` between departures.

    Whoever can reach an airport earlier can take all its later flights too, so one time per airport
    is enough.  Departures are taken up in spans of time, each twice as long as the one before.  An airport
    reached in one span can't be reached earlier by flights of later ones, so those only
    look for the airports still missing, and each span settles before the next begins."""
    zero, wait = int(start.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000, wait_minutes * MICROS_PER_MINUTE
    legs = stored(current.select("source", "dest", (F.unix_micros("dep_time") - zero).alias("t"), "flight_id")
                   .where((F.col("t") >= 0) & (F.col("dest") != origin)), "itineraries")
    end = legs.agg(F.coalesce(F.max("t"), F.lit(-1))).first()[0]
    row = "dest string, t bigint, flight_id bigint, via string"
    reached = current.sparkSession.createDataFrame([(origin, -wait, None, None)], row)
    low, span = 0, 24 * MICROS_PER_HOUR
    while low <= end:
        waiting = stored(legs.where(F.col("t").between(low, low + span - 1)).join(reached.select("dest"), "dest", "left_anti"), "itineraries")
        known, before = reached, None
        while True:
            ready = known.select(F.col("dest").alias("source"), (F.col("t") + wait).alias("ready"))
            found = (waiting.join(ready, "source").where(F.col("t") >= F.col("ready"))
                            .groupBy("dest").agg(F.min(F.struct("t", "flight_id", F.col("source").alias("via"))).alias("r")).select("dest", "r.*"))
            known = stored(reached.unionByName(found), "itineraries")
            # Times only fall and airports only come in, so equal figures mean that nothing has changed.
            now = known.agg(F.count(F.lit(1)), F.sum(F.col("t").cast("decimal(38,0)"))).first()
            if now == before:
                break
            before = now
        reached, low, span = known, low + span, 2 * span
    return _with_legs(reached.where(F.col("via").isNotNull()), origin).select(
        "dest", F.timestamp_micros(F.col("t") + zero).alias("last_dep_time"), F.col("flight_id").alias("last_flight_id"), "via", "n_legs")


def _with_legs(reached: DataFrame, origin: str) -> DataFrame:
    """Add ``n_legs``, following ``via`` back to ``origin`` in steps that double."""
    steps = reached.select("dest", F.col("via").alias("_at"), F.lit(1).alias("n_legs"))
    while not steps.where(F.col("_at") != origin).isEmpty():
        further = steps.select(F.col("dest").alias("_at"), F.col("_at").alias("_next"), F.col("n_legs").alias("_more"))
        steps = stored(steps.join(further, "_at", "left").select(
            "dest", F.coalesce("_next", "_at").alias("_at"), (F.col("n_legs") + F.coalesce("_more", F.lit(0))).alias("n_legs")), "itineraries")
    return reached.join(steps.select("dest", "n_legs"), "dest")
