"""Punctuality at every level of carrier, origin and month, from totals that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.timecols import utc_month

LEVELS = ["carrier", "source", "month"]
#: A sketch with 2^14 cells estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_totals(current: DataFrame) -> DataFrame:
    """One row per carrier, origin and month with sums of its flights and a sketch of its destinations."""
    return current.groupBy("carrier", "source", utc_month(F.col("dep_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("dep_delay").alias("n_known"), F.sum("dep_delay").alias("sum_delay"),
        F.count("dep_del15").alias("n_del15"), F.sum("dep_del15").alias("sum_del15"),
        F.hll_sketch_agg("dest", F.lit(SKETCH_BITS)).alias("destinations"))


def punctuality_cube(totals: DataFrame) -> DataFrame:
    """Flights, delays and destinations for every combination of carrier, origin and month, where null
    stands for all of them together.  ``totals`` comes from :func:`monthly_totals`, of any months."""
    return totals.cube(*LEVELS).agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_known").alias("n_known"),
        F.try_divide(F.sum("sum_delay"), F.sum("n_known")).alias("avg_delay"), F.try_divide(F.sum("sum_del15"), F.sum("n_del15")).alias("share_del15"),
        F.hll_sketch_estimate(F.hll_union_agg("destinations")).alias("approx_destinations")).where("n_flights is not null")
