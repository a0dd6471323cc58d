"""Routes and flights matched to airports by code, where numeric ids differ between deliveries.

A code fits an airport if it equals its ``iata`` or its ``icao``, exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def airports_by_code(airports: DataFrame, name: str) -> DataFrame:
    """``(code, n, found)``: how many airports a code fits, and column ``name`` of the airport if it is just one."""
    codes = airports.select(F.explode(F.array_distinct(F.array("iata", "icao"))).alias("code"), name).where(F.col("code").isNotNull())
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.when(F.count(F.lit(1)) == 1, F.max(name)).alias("found"))


def link_flights(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with the ids of the airports that their codes fit (``src``, ``dst``) and how many do
    (``n_src``, ``n_dst``).  No flight is lost: an unknown or ambiguous code gives a null id."""
    codes = airports_by_code(airports, "id")
    linked = current
    for code, end in (("source", "src"), ("dest", "dst")):
        linked = linked.drop(end).join(codes.select(F.col("code").alias(code), F.col("n").alias(f"n_{end}"), F.col("found").alias(end)), code, "left")
    return linked.fillna(0, ["n_src", "n_dst"])


def _present(name: str) -> Column:
    """A text field of a delivered file; empty text and ``\\N`` mean that it is missing."""
    return F.when(~F.col(name).isin("", "\\N"), F.col(name)).alias(name)


def has_key(key: Sequence[str]) -> Column:
    return F.forall(F.array(*[_present(c) for c in key]), lambda v: v.isNotNull())


def latest_lines(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per full key, ``columns`` of the line that comes last by file name and line number, and ``n_lines``.

    Which line is last doesn't depend on the order or number of loads."""
    text = {name for name, kind in rows.dtypes if kind == "string"}
    last = F.max(F.struct("file_name", "line_no", *[_present(c) if c in text else F.col(c) for c in columns])).alias("r")
    n_lines = F.count_distinct("file_name", "line_no").alias("n_lines")
    return rows.where(has_key(key)).groupBy(*key).agg(last, n_lines).select(*key, "r.file_name", *[f"r.{c}" for c in columns], "n_lines")


AIRPORT_KEY, ROUTE_KEY = ["icao"], ["airline", "source_airport", "destination_airport"]


def match_route_ends(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Merged routes with the ``icao`` of the one merged airport that fits each end, else null."""
    codes = airports_by_code(airports, "icao")
    for end in ("source", "destination"):
        routes = routes.join(codes.select(F.col("code").alias(f"{end}_airport"), F.col("found").alias(f"{end}_icao")), f"{end}_airport", "left")
    return routes.select(*ROUTE_KEY, "source_icao", "destination_icao", "codeshare", "file_name", "n_lines")
