"""Flight-delay questions over delivered flight records.

Deliveries repeat and correct each other: the current version of a flight is its row with
the greatest ``loaded_at`` (rows equal in ``flight_id`` and ``loaded_at`` are copies).
:func:`current_flights` computes it with one grouped aggregate whose map-side partial
step already collapses copies.  A correction may change any column, so a question about a
few airports (:func:`current_flights_where`) filters the deliveries in the scan and then keeps
those that are still the latest of their flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiroute.functions.ranking import top_k_per_group
from lexiroute.functions.timecols import MICROS_PER_MINUTE, minutes_between, utc_day, utc_hour_of_day, utc_month

FLIGHT_COLS = ["flight_id", "carrier", "src", "source", "dst", "dest", "dep_delay",
               "dep_delay_new", "dep_del15", "dep_time", "loaded_at"]


def current_flights(flights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``flight_id``: its latest delivery.

    ``columns`` limits the carried columns to those a caller needs (``flight_id`` and
    ``loaded_at`` always come along), so the scan and the shuffle move only them; by
    default every column is kept unchanged."""
    wanted = [c for c in (columns or FLIGHT_COLS) if c not in ("flight_id", "loaded_at")]
    latest = flights.groupBy("flight_id").agg(F.max(F.struct("loaded_at", *wanted)).alias("_r"))
    out = ["flight_id", *[c for c in FLIGHT_COLS if c in wanted or c == "loaded_at"]]
    return latest.select("flight_id", *[F.col(f"_r.{c}").alias(c) for c in out if c != "flight_id"]).select(*out)


def current_flights_where(flights: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """The current flights that meet ``condition``, like filtering :func:`current_flights`.

    The condition reaches the scan.  Only for the flights it finds, a second scan of two columns
    looks for later deliveries."""
    wanted = {"flight_id", "loaded_at", *(columns or FLIGHT_COLS)}
    matching = flights.where(condition).select(*[c for c in FLIGHT_COLS if c in wanted])
    latest = (flights.select("flight_id", "loaded_at").join(matching.select("flight_id"), "flight_id", "left_semi")
                     .groupBy("flight_id").agg(F.max("loaded_at").alias("loaded_at")))
    return matching.join(latest, ["flight_id", "loaded_at"], "left_semi").distinct().select(matching.columns)


def departures_by_delay(current: DataFrame, origin: str) -> DataFrame:
    """Flights leaving ``origin``, most delayed first, null delays last, then by id."""
    return (current.where(F.col("source") == F.lit(origin))
                   .orderBy(F.col("dep_delay").desc_nulls_last(), F.col("flight_id").asc()))


def delayed_departures(current: DataFrame, origin: str, above: float = 10.0) -> DataFrame:
    """Flights leaving ``origin`` with a delay strictly above ``above``; null never qualifies."""
    return (current.where((F.col("source") == F.lit(origin)) & (F.col("dep_delay") > F.lit(above)))
                   .select("flight_id", "source", "dest", "dep_delay"))


def legs_predicate(stops: Sequence[str]) -> Column:
    """True for a flight on any consecutive leg of the itinerary ``stops``."""
    if len(stops) < 2:
        raise ValueError("an itinerary needs at least two stops")
    cond = F.lit(False)
    for a, b in zip(stops[:-1], stops[1:]):
        cond = cond | ((F.col("source") == F.lit(a)) & (F.col("dest") == F.lit(b)))
    return cond


def itinerary_legs(current: DataFrame, stops: Sequence[str]) -> DataFrame:
    """Flights on any leg of the itinerary, legs not paired (m + n rows)."""
    return current.where(legs_predicate(stops))


def early_legs(legs: DataFrame, below: float = -5.0) -> DataFrame:
    """Leg flights with a delay strictly below ``below``."""
    return legs.where(F.col("dep_delay") < F.lit(below))


def destinations(flights: DataFrame, origin: str) -> DataFrame:
    """Distinct destination codes of flights from ``origin`` (every delivery counts)."""
    return flights.where(F.col("source") == F.lit(origin)).select("dest").distinct()


def two_hop_paths(current: DataFrame, origin: str, via: str, dest: str) -> DataFrame:
    """Every pair of a flight origin->via and a flight via->dest, matched by code.

    All pairs share the one via code, so the result has as many rows as the product of both
    legs' flights; adaptive execution splits the single hot join partition.
    """
    first = current.where((F.col("source") == F.lit(origin)) & (F.col("dest") == F.lit(via))).select(
        F.col("flight_id").alias("first_flight_id"), F.col("dep_delay").alias("first_delay"),
        F.col("dep_time").alias("first_dep_time"), F.col("dest").alias("_via"))
    second = current.where((F.col("source") == F.lit(via)) & (F.col("dest") == F.lit(dest))).select(
        F.col("flight_id").alias("second_flight_id"), F.col("dep_delay").alias("second_delay"),
        F.col("dep_time").alias("second_dep_time"), F.col("source").alias("_via"))
    pairs = first.join(second, "_via", "inner")
    return pairs.select("first_flight_id", "second_flight_id", "first_delay", "second_delay",
                        "first_dep_time", "second_dep_time")


def next_onward_flight(first: DataFrame, onward: DataFrame, min_wait_minutes: int = 45) -> DataFrame:
    """For each flight of ``first``, the earliest of ``onward`` that leaves at least
    ``min_wait_minutes`` later; the smallest id on ties, nulls if there is none.

    Both sides meet in one task per hour, where a running value carries the next onward flight
    back in time.  A flight whose hour has none left takes the earliest of the next hour that has
    any, from a table with one row per hour."""
    ready = F.unix_micros("dep_time") + F.lit(min_wait_minutes * MICROS_PER_MINUTE)
    nothing = F.lit(None).cast("struct<dep_time:timestamp,flight_id:bigint>")
    events = first.select(ready.alias("_at"), "flight_id", "dep_time", nothing.alias("_onward")).unionByName(
        onward.where(F.col("dep_time").isNotNull()).select(
            F.unix_micros("dep_time").alias("_at"), "flight_id", "dep_time", F.struct("dep_time", "flight_id").alias("_onward")))
    events = events.withColumn("_hour", F.floor(F.col("_at") / F.lit(60 * MICROS_PER_MINUTE)))
    backwards = Window.partitionBy("_hour").orderBy(F.desc("_at"), F.desc_nulls_last("_onward"))
    same_hour = F.last("_onward", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.where(F.col("_hour").isNotNull()).groupBy("_hour").agg(F.min("_onward").alias("_earliest"))
                   .select("_hour", F.last("_earliest", ignorenulls=True).over(later).alias("_later")))
    found = (events.withColumn("_same", same_hour).where(F.col("_onward").isNull()).join(hours, "_hour", "left")
                   .withColumn("_next", F.coalesce("_same", "_later")))
    return found.select(F.col("flight_id").alias("first_flight_id"), F.col("dep_time").alias("first_dep_time"),
                        F.col("_next.flight_id").alias("onward_flight_id"), F.col("_next.dep_time").alias("onward_dep_time"),
                        minutes_between("dep_time", "_next.dep_time").alias("wait_minutes"))


def feasible_connections(current: DataFrame, origin: str, destination: str,
                         min_wait_minutes: int = 45, max_wait_minutes: int = 180) -> DataFrame:
    """Same-carrier pairs origin->via->destination whose second departure is
    ``min_wait``..``max_wait`` minutes (inclusive) after the first.

    The time condition becomes an equi-join on a time bucket of ``max_wait`` width: a
    first flight can only pair with second flights of the two buckets its window
    touches, so the join key (via, carrier, bucket) spreads a hub's flights over many
    tasks instead of pairing every flight through the hub.
    """
    width = max_wait_minutes * MICROS_PER_MINUTE
    t = F.unix_micros(F.col("dep_time"))
    first = current.where(F.col("source") == F.lit(origin)).select(
        F.col("flight_id").alias("first_flight_id"), F.col("dest").alias("via"), "carrier",
        F.col("dep_time").alias("t1"),
        F.array_distinct(F.array(
            F.floor((t + F.lit(min_wait_minutes * MICROS_PER_MINUTE)) / F.lit(width)),
            F.floor((t + F.lit(max_wait_minutes * MICROS_PER_MINUTE)) / F.lit(width)))).alias("_buckets"))
    first = first.select("*", F.explode("_buckets").alias("_bucket")).drop("_buckets")
    second = current.where(F.col("dest") == F.lit(destination)).select(
        F.col("flight_id").alias("second_flight_id"), F.col("source").alias("via"), "carrier",
        F.col("dep_time").alias("t2"), F.floor(t / F.lit(width)).alias("_bucket"))
    joined = first.join(second, ["via", "carrier", "_bucket"], "inner")
    wait = F.unix_micros("t2") - F.unix_micros("t1")
    kept = joined.where((wait >= F.lit(min_wait_minutes * MICROS_PER_MINUTE)) &
                        (wait <= F.lit(max_wait_minutes * MICROS_PER_MINUTE)))
    return kept.select(F.lit(origin).alias("origin"), "via", F.lit(destination).alias("destination"),
                       "first_flight_id", "second_flight_id", minutes_between(F.col("t1"), F.col("t2")).alias("wait_minutes"))


def delay_stats_by_origin(current: DataFrame) -> DataFrame:
    """Per origin code: flights, flights with a delay, mean and max delay, share >= 15 min."""
    return current.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("dep_delay").alias("n_with_delay"),
        F.avg("dep_delay").alias("avg_delay"),
        F.max("dep_delay").alias("max_delay"),
        F.avg("dep_del15").alias("share_del15"))


def on_time_by_carrier_month(current: DataFrame) -> DataFrame:
    """Per carrier and UTC month of scheduled departure: flights, known delays, on-time share."""
    known = F.col("dep_delay").isNotNull()
    return (current.withColumn("month", utc_month(F.col("dep_time")))
                   .groupBy("carrier", "month").agg(
                       F.count(F.lit(1)).alias("n_flights"),
                       F.count("dep_delay").alias("n_known"),
                       F.avg(F.when(known, (F.col("dep_delay") < 15).cast("double"))).alias("on_time_share")))


def busiest_airport_pairs(current: DataFrame, k: int = 20) -> DataFrame:
    """The k directed (source, dest) pairs with most flights, ties by codes."""
    counts = current.groupBy("source", "dest").agg(F.count(F.lit(1)).alias("n_flights"))
    order = [F.col("n_flights").desc(), F.col("source").asc(), F.col("dest").asc()]
    top = counts.orderBy(*order).limit(k)
    # k rows after the limit, so a global window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "source", "dest", "n_flights")


def worst_delays_per_origin_day(current: DataFrame, k: int = 3) -> DataFrame:
    """Per origin code and UTC day, the k most delayed flights (ties by flight id)."""
    delayed = current.where(F.col("dep_delay").isNotNull()).withColumn("day", utc_day(F.col("dep_time")))
    ranked = top_k_per_group(delayed, ["source", "day"], [F.col("dep_delay").desc(), F.col("flight_id").asc()], k)
    return ranked.select("source", "day", "rank", "flight_id", "dep_delay")


def approx_delay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin code, approximate 50th, 90th and 99th percentile delay.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank error is
    at most 1/accuracy of the group size."""
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    agg = current.where(F.col("dep_delay").isNotNull()).groupBy("source").agg(q.alias("_q"))
    return agg.select("source", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_destinations(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destination codes per origin code."""
    return flights.groupBy("source").agg(F.approx_count_distinct("dest", rsd).cast("double").alias("approx_destinations"))


def unknown_flight_codes(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Codes used by flights that match no airport's IATA or ICAO code.

    Flight codes are counted first (partial aggregation), so the anti join meets one
    row per distinct code."""
    ends = flights.select(F.explode(F.array(
        F.struct(F.col("source").alias("code"), F.lit(1).alias("s"), F.lit(0).alias("d")),
        F.struct(F.col("dest").alias("code"), F.lit(0).alias("s"), F.lit(1).alias("d")))).alias("e"))
    counts = ends.groupBy(F.col("e.code").alias("code")).agg(
        F.sum("e.s").cast("bigint").alias("n_as_source"), F.sum("e.d").cast("bigint").alias("n_as_dest"))
    known = (airports.select(F.explode(F.array("iata", "icao")).alias("code"))
                     .where(F.col("code").isNotNull()).distinct())
    return counts.where(F.col("code").isNotNull()).join(known, "code", "left_anti")


def flight_delay_report(flights: DataFrame, origin: str, stops: Sequence[str], delayed_origin: str,
                        above: float = 10.0, below: float = -5.0) -> DataFrame:
    """The five delay questions answered from one scan of the flights.

    A single aggregate per flight keeps its current version and the destinations of any
    of its deliveries from ``origin``; each flight then yields one row per question its
    current version answers plus one row per such destination, and a final distinct
    (over the small result) merges the destination rows.
    """
    # Only the columns the report shows ride along with the latest loaded_at, so the
    # scan reads five of the flight columns.
    agg = flights.groupBy("flight_id").agg(
        F.max(F.struct("loaded_at", "source", "dest", "dep_delay")).alias("_r"),
        F.collect_set(F.when(F.col("source") == F.lit(origin), F.col("dest"))).alias("_dests"))
    cur = agg.select("flight_id", F.col("_r.source").alias("source"), F.col("_r.dest").alias("dest"),
                     F.col("_r.dep_delay").alias("dep_delay"), "_dests")
    on_leg = legs_predicate(stops)
    tags = F.array(
        F.when(F.col("source") == F.lit(origin), F.lit("departures")),
        F.when((F.col("source") == F.lit(delayed_origin)) & (F.col("dep_delay") > F.lit(above)), F.lit("delayed")),
        F.when(on_leg, F.lit("legs")),
        F.when(on_leg & (F.col("dep_delay") < F.lit(below)), F.lit("early_legs")),
    )
    flight_rows = F.transform(F.filter(tags, lambda x: x.isNotNull()), lambda q: F.struct(
        q.alias("query"), F.col("flight_id").alias("flight_id"), F.col("source").alias("source"),
        F.col("dest").alias("dest"), F.col("dep_delay").alias("dep_delay")))
    dest_rows = F.transform("_dests", lambda d: F.struct(
        F.lit("destinations").alias("query"), F.lit(None).cast("bigint").alias("flight_id"),
        F.lit(None).cast("string").alias("source"), d.alias("dest"), F.lit(None).cast("double").alias("dep_delay")))
    rows = cur.select(F.explode(F.concat(flight_rows, dest_rows)).alias("r")).select("r.*")
    # Flight rows are unique per (query, flight); the distinct collapses the destination
    # rows that many flights share, after a map-side partial step.
    return rows.distinct()


def carrier_delay_summary(current: DataFrame) -> DataFrame:
    """Per carrier over current flights: flights, flights with a known delay, share that
    left 15 or more minutes late, mean delay, and the carrier's rank by that share
    (most punctual first, ties by carrier)."""
    stats = current.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("dep_del15").alias("n_known"),
        F.avg("dep_del15").alias("share_del15"),
        F.avg("dep_delay").alias("avg_delay"))
    # One row per carrier: a small table, ranked in one task.
    w = Window.orderBy(F.col("share_del15").asc_nulls_last(), F.col("carrier").asc())
    return stats.withColumn("punctuality_rank", F.row_number().over(w))


def departures_by_carrier_hour(current: DataFrame) -> DataFrame:
    """Per carrier and UTC hour of day: flights, the share that left 15 or more minutes late, and
    the carrier's rank by that share within the hour (equal shares share a rank).

    ``hour_flights`` is the hour's total over all carriers; its greatest values mark the peak hours."""
    stats = current.groupBy("carrier", utc_hour_of_day(F.col("dep_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("dep_del15").alias("n_known"),
        F.avg((F.col("dep_del15") == 1).cast("double")).alias("delayed_share"))
    # One row per carrier and hour by now.
    rank = F.rank().over(Window.partitionBy("hour").orderBy(F.col("delayed_share").asc_nulls_last()))
    return stats.select("carrier", "hour", "n_flights", "n_known", "delayed_share",
                        F.when(F.col("delayed_share").isNotNull(), rank).alias("punctuality_rank"),
                        F.sum("n_flights").over(Window.partitionBy("hour")).alias("hour_flights"))


def delay_against_trend(current: DataFrame, trend_days: int = 28) -> DataFrame:
    """Per origin and UTC day, the mean departure delay next to that of the ``trend_days`` days before.

    Flights are summed per day first, so the window holds one row per origin and day; every
    flight of the trend weighs the same."""
    days = (current.where(F.col("dep_delay").isNotNull()).groupBy("source", utc_day(F.col("dep_time")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("dep_delay").alias("_sum")))
    before = Window.partitionBy("source").orderBy(F.unix_date("day")).rangeBetween(-trend_days, -1)
    return (days.withColumn("n_trend", F.coalesce(F.sum("n_flights").over(before), F.lit(0)))
                .withColumn("avg_delay", F.col("_sum") / F.col("n_flights"))
                .withColumn("trend_delay", F.sum("_sum").over(before) / F.sum("n_flights").over(before))
                .select("source", "day", "n_flights", "avg_delay", "n_trend", "trend_delay",
                        (F.col("avg_delay") - F.col("trend_delay")).alias("excess_delay")))
