"""Flight-delay jobs over the ``flights`` table (and ``airports`` for code checks).

The default airports are the network's main hub VQX, the itinerary VQX -> JRB -> KZD and
KZD as the origin of the delayed-departure question; every job takes them as arguments.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.operators import airports as ap
from lexiroute.operators import flights as fl
from lexiroute.operators import itineraries as it
from lexiroute.operators import punctuality as pn
from lexiroute.operators.linking import link_flights
from lexiroute.session import scratch_path
from lexiroute.sources.tables import read_table

HUB = "VQX"
ITINERARY = ("VQX", "JRB", "KZD")
DELAYED_ORIGIN = "KZD"


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def _current(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return fl.current_flights(_flights(spark, tables_dir), columns)


def _leaving(spark: SparkSession, tables_dir: str, origin: str, columns=None) -> DataFrame:
    return fl.current_flights_where(_flights(spark, tables_dir), F.col("source") == origin, columns)


def departures_by_delay(spark: SparkSession, tables_dir: str, origin: str = HUB) -> DataFrame:
    """Current flights leaving the origin, most delayed first."""
    return fl.departures_by_delay(_leaving(spark, tables_dir, origin), origin)


def delayed_departures(spark: SparkSession, tables_dir: str, origin: str = DELAYED_ORIGIN,
                       above: float = 10.0) -> DataFrame:
    """Current flights leaving the origin more than ``above`` minutes late."""
    return fl.delayed_departures(_leaving(spark, tables_dir, origin, ["source", "dest", "dep_delay"]), origin, above)


def itinerary_legs(spark: SparkSession, tables_dir: str, stops=ITINERARY) -> DataFrame:
    """Current flights on either leg of the itinerary, legs not paired."""
    return fl.current_flights_where(_flights(spark, tables_dir), fl.legs_predicate(stops))


def early_legs(spark: SparkSession, tables_dir: str, stops=ITINERARY, below: float = -5.0) -> DataFrame:
    """Itinerary leg flights that left more than five minutes early."""
    return fl.early_legs(itinerary_legs(spark, tables_dir, stops), below)


def destinations(spark: SparkSession, tables_dir: str, origin: str = HUB) -> DataFrame:
    """Distinct airports reached by a direct flight from the origin."""
    return fl.destinations(_flights(spark, tables_dir), origin)


def two_hop_paths(spark: SparkSession, tables_dir: str, stops=ITINERARY) -> DataFrame:
    """Every pair of a first-leg and a second-leg current flight, no time check."""
    a, b, c = stops
    return fl.two_hop_paths(fl.current_flights_where(
        _flights(spark, tables_dir), fl.legs_predicate(stops), ["source", "dest", "dep_delay", "dep_time"]), a, b, c)


def next_onward_flight(spark: SparkSession, tables_dir: str, stops=ITINERARY, min_wait_minutes: int = 45) -> DataFrame:
    """For each first-leg flight of the itinerary, the earliest second-leg flight after the wait."""
    first, onward = [fl.current_flights_where(_flights(spark, tables_dir), fl.legs_predicate(leg), ["dep_time"])
                     for leg in (stops[:2], stops[1:])]
    return fl.next_onward_flight(first, onward, min_wait_minutes)


def feasible_connections(spark: SparkSession, tables_dir: str, origin: str = HUB,
                         destination: str = "KZD") -> DataFrame:
    """Same-carrier connections origin -> any via -> destination, 45 min to 3 h apart."""
    ends = (F.col("source") == origin) | (F.col("dest") == destination)
    return fl.feasible_connections(fl.current_flights_where(
        _flights(spark, tables_dir), ends, ["carrier", "source", "dest", "dep_time"]), origin, destination)


def delay_stats_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin code: flights and delay statistics over current flights."""
    return fl.delay_stats_by_origin(_current(spark, tables_dir, ["source", "dep_delay", "dep_del15"]))


def on_time_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: flights and the share that left under 15 minutes late."""
    return fl.on_time_by_carrier_month(_current(spark, tables_dir, ["carrier", "dep_delay", "dep_time"]))


def busiest_airport_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k directed code pairs with most current flights."""
    return fl.busiest_airport_pairs(_current(spark, tables_dir, ["source", "dest"]), k)


def worst_delays_per_origin_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per origin code and UTC day, the k most delayed current flights."""
    return fl.worst_delays_per_origin_day(_current(spark, tables_dir, ["source", "dep_delay", "dep_time"]), k)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin code, approximate median, p90 and p99 delay."""
    return fl.approx_delay_quantiles(_current(spark, tables_dir, ["source", "dep_delay"]))


def approx_distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct destinations per origin code, over every delivery."""
    return fl.approx_distinct_destinations(_flights(spark, tables_dir))


def unknown_flight_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight airport codes that match no airport IATA or ICAO code."""
    return fl.unknown_flight_codes(read_table(spark, tables_dir, "airports"), _flights(spark, tables_dir))


def flight_delay_report(spark: SparkSession, tables_dir: str, origin: str = HUB, stops=ITINERARY,
                        delayed_origin: str = DELAYED_ORIGIN) -> DataFrame:
    """The whole flight job: five delay questions tagged in one result, from one read."""
    return fl.flight_delay_report(_flights(spark, tables_dir), origin, stops, delayed_origin)


def flights_current_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                           n_batches: int = 4) -> DataFrame:
    """Merge the flight deliveries batch by batch, in arrival order, into an idempotent
    upsert table and return its current rows (one per flight)."""
    from lexiroute.plans.incremental import upsert_in_arrival_batches

    return upsert_in_arrival_batches(spark, _flights(spark, tables_dir), target or scratch_path(spark, "flights-current"),
                                     n_batches)


def carrier_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: current flights, share delayed 15+ minutes, mean delay, punctuality rank."""
    return fl.carrier_delay_summary(_current(spark, tables_dir, ["carrier", "dep_delay", "dep_del15"]))


def flight_history(spark: SparkSession, tables_dir: str, target: str | None = None, n_batches: int = 4) -> DataFrame:
    """Merge the flight deliveries into a history table: every version of each flight and the
    time span in which it was the latest known, so that past reports can be repeated."""
    from lexiroute.plans.incremental import history_in_arrival_batches

    return history_in_arrival_batches(spark, _flights(spark, tables_dir), target or scratch_path(spark, "flight-history"), n_batches)


def departures_by_carrier_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and UTC hour of departure, the share of delayed flights and the carrier's rank."""
    return fl.departures_by_carrier_hour(_current(spark, tables_dir, ["carrier", "dep_del15", "dep_time"]))


def delay_against_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin and day, the mean delay next to that of the 28 days before."""
    return fl.delay_against_trend(_current(spark, tables_dir, ["source", "dep_delay", "dep_time"]))


def run_scorecard_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write each airport's scorecard to ``out_dir/scorecard``, and to ``out_dir/flights_without_airport``
    how many flights have an end that is no airport's code.  Returns the scorecard."""
    airports = read_table(spark, tables_dir, "airports")
    ap.flights_by_pair(_current(spark, tables_dir, ["source", "dest", "dep_delay", "dep_del15"])).write.parquet(f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    ap.flights_without_airport(airports, pairs).write.parquet(f"{out_dir}/flights_without_airport")
    ap.airport_scorecard(airports, read_table(spark, tables_dir, "routes"), pairs).write.parquet(f"{out_dir}/scorecard")
    return spark.read.parquet(f"{out_dir}/scorecard")


def airport_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's place in the route network next to its flights and delays."""
    return run_scorecard_job(spark, tables_dir, scratch_path(spark, "airport-scorecard"))


def schedule_reconciliation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Listed routes never flown, and flights without a listed route, written as a table."""
    target = target or scratch_path(spark, "schedule-reconciliation")
    ap.schedule_reconciliation(read_table(spark, tables_dir, "routes"),
                               _current(spark, tables_dir, ["carrier", "source", "dest"])).write.parquet(target)
    return spark.read.parquet(target)


def alternate_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each airport, the three nearest other airports."""
    return ap.alternate_airports(read_table(spark, tables_dir, "airports"))


def earliest_itineraries(spark: SparkSession, tables_dir: str, origin: str = HUB, start: datetime = datetime(2026, 7, 1),
                         wait_minutes: int = 45) -> DataFrame:
    """For every airport, the earliest way to get there from the origin after ``start`` (UTC), with any
    number of flights and time to change."""
    return it.earliest_itineraries(_current(spark, tables_dir, ["source", "dest", "dep_time"]), origin, start, wait_minutes)


def flights_on_network(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every current flight with the ids of its airports, found by code.

    Written as a table with two partitions: flights with both ids (``part=edges``) fit the airports as
    vertices; the others (``part=unmatched``) keep their codes for a closer look."""
    target = target or scratch_path(spark, "flights-on-network")
    current = _current(spark, tables_dir, ["carrier", "source", "dest", "dep_time", "dep_delay"])
    linked = link_flights(current, read_table(spark, tables_dir, "airports"))
    columns = ["flight_id", "carrier", "src", "dst", "n_src", "n_dst", "dep_time", "dep_delay"]
    linked = linked.select(*columns, "source", "dest", F.when(F.isnull("src") | F.isnull("dst"), "unmatched").otherwise("edges").alias("part"))
    linked.write.partitionBy("part").parquet(target)
    return spark.read.schema(linked.schema).parquet(target).select(*columns)


def punctuality_cube(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Flights, delays and destinations at every level of carrier, origin and month.

    The totals behind it are a table with a partition per month, so a new month is added without
    reading earlier flights."""
    target = target or scratch_path(spark, "punctuality")
    totals = pn.monthly_totals(_current(spark, tables_dir, ["carrier", "source", "dest", "dep_time", "dep_delay", "dep_del15"]))
    totals.write.partitionBy("month").parquet(target)
    return pn.punctuality_cube(spark.read.schema(totals.schema).parquet(target))
