"""Airports next to their routes, flights and neighbours.

Flights number airports in their own way, so they meet the other tables by code: an airport's
``iata``, or its ``icao`` where it has none.  Codes compare exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiroute.functions.ranking import top_k_per_group

EARTH_RADIUS_KM = 6371.0


def with_code(airports: DataFrame) -> DataFrame:
    return airports.withColumn("code", F.coalesce("iata", "icao"))


def flights_by_pair(current: DataFrame) -> DataFrame:
    """Number of flights and sums of their known delays per pair of codes."""
    return current.groupBy("source", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.count("dep_delay").alias("n_delay"), F.sum("dep_delay").alias("sum_delay"),
        F.count("dep_del15").alias("n_del15"), F.sum("dep_del15").alias("sum_del15"))


def airport_scorecard(airports: DataFrame, routes: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per airport: its route ends by id, and by code its flights and their delays.

    ``pairs`` comes from :func:`flights_by_pair`.  Airports that share a code each show all its flights."""
    leaving = pairs.groupBy(F.col("source").alias("code")).agg(
        F.sum("n").alias("n_departures"), (F.sum("sum_delay") / F.sum("n_delay")).alias("avg_dep_delay"),
        (F.sum("sum_del15") / F.sum("n_del15")).alias("share_del15"))
    arriving = pairs.groupBy(F.col("dest").alias("code")).agg(F.sum("n").alias("n_arrivals"))
    sent = routes.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    received = routes.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    coded = with_code(airports).select("id", "code")
    shared = coded.where(F.col("code").isNotNull()).groupBy("code").agg((F.count(F.lit(1)) > 1).alias("shared_code"))
    joined = (coded.join(shared, "code", "left").join(leaving, "code", "left").join(arriving, "code", "left")
                   .join(sent, "id", "left").join(received, "id", "left"))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("out_degree", "in_degree", "n_departures", "n_arrivals")}
    return joined.select("id", "code", F.coalesce("shared_code", F.lit(False)).alias("shared_code"), *count.values(),
                         "avg_dep_delay", "share_del15")


def flights_without_airport(airports: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: how many flights have an origin or destination that is no airport's code."""
    codes = with_code(airports).select("code").where(F.col("code").isNotNull()).distinct()
    known = (pairs.join(codes.withColumnRenamed("code", "source"), "source", "left_semi")
                  .join(codes.withColumnRenamed("code", "dest"), "dest", "left_semi"))
    total = pairs.select("n").unionByName(known.select((-F.col("n")).alias("n")))
    return total.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_flights"))


def schedule_reconciliation(routes: DataFrame, current: DataFrame) -> DataFrame:
    """Listed routes against flights flown, per airline and directed pair of codes.

    ``codeshare_only`` tells that every listing is another carrier's flight (``codeshare`` is Y);
    it is null without a listing."""
    keys = ["airline", "source", "dest"]
    listed = routes.select("airline", F.col("source_airport").alias("source"), F.col("destination_airport").alias("dest"),
                           F.coalesce(F.col("codeshare") == "Y", F.lit(False)).alias("_codeshare"), F.lit(0).alias("_flight"))
    flown = current.select(F.col("carrier").alias("airline"), "source", "dest",
                           F.lit(None).cast("boolean").alias("_codeshare"), F.lit(1).alias("_flight"))
    both = listed.unionByName(flown).groupBy(*keys).agg(
        F.sum("_flight").alias("n_flights"), F.every("_codeshare").alias("codeshare_only"))
    status = (F.when(F.col("codeshare_only").isNull(), "not_listed").when(F.col("n_flights") == 0, "not_flown")
               .otherwise("flown"))
    return both.select(*keys, status.alias("status"), "n_flights", "codeshare_only")


def position(prefix: str) -> list:
    """A point on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias(f"{prefix}x"), (F.cos(lat) * F.sin(lon)).alias(f"{prefix}y"), F.sin(lat).alias(f"{prefix}z")]


def usable_coordinates(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def alternate_airports(airports: DataFrame, k: int = 3) -> DataFrame:
    """For each airport, the ``k`` nearest other ones by great-circle distance, ties by id.

    Space is cut into cubes.  An airport looks into its own cube and the 26 around it, which hold
    everything closer than a cube's edge.  Those with fewer than ``k`` others that close look again
    with cubes twice as wide, until one cube's edge spans the sphere."""
    usable = usable_coordinates(airports).where(F.col("type") == "airport")
    points = usable.select("id", *position("")).cache()
    waiting, edge, found = points, 1 / 16, None
    while True:
        cell = [F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"]
        around = F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
        seekers = waiting.select("*", *cell)
        for c in "xyz":
            seekers = seekers.withColumn("_d", around).withColumn(f"c{c}", F.col(f"c{c}") + F.col("_d")).drop("_d")
        others = points.select(F.col("id").alias("alternate_id"), *[F.col(c).alias(f"o{c}") for c in "xyz"], *cell)
        chord = F.sqrt(sum((F.col(c) - F.col(f"o{c}")) ** 2 for c in "xyz"))
        near = (seekers.join(others, ["cx", "cy", "cz"]).where(F.col("id") != F.col("alternate_id"))
                       .withColumn("_chord", chord).where((F.col("_chord") < edge) | F.lit(edge > 2)))
        ranked = top_k_per_group(near, ["id"], [F.col("_chord").asc(), F.col("alternate_id").asc()], k)
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("id"))).select(
            "id", "rank", "alternate_id", (2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("_chord") / 2, F.lit(1.0)))).alias("distance_km"), "_n")
        ranked = (ranked if edge > 2 else ranked.where(F.col("_n") == k)).drop("_n").checkpoint(eager=True)
        found = ranked if found is None else found.unionByName(ranked)
        waiting = waiting.join(ranked.select("id"), "id", "left_anti").checkpoint(eager=True)
        if edge > 2 or waiting.isEmpty():
            points.unpersist()
            return found
        edge *= 2
