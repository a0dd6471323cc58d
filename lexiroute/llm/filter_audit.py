"""How text filters act together: what each one removes in every order, and its fair share.

A text fails some of the filters.  From the number of texts for each combination of failures follows how many
each coalition of filters removes (32 for five filters).  What a filter removes after others is the difference
of two coalitions.  Its Shapley value is its coefficient in the additive model that fits all coalitions best,
by least squares with Shapley kernel weights, when the model must be exact for all filters together;
the normal equations are solved in fractions.

Null texts count as empty, null languages as an empty part, documents without a label as neither good
nor toxic.  Rows with the same id are documents of their own."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.tables import UPPER, stored, text_or_empty
from lexiroute.sources.tables import read_table

#: Too short, repetitive, shouting, with symbols of markup or code, a copy of a document with a smaller id.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))

    def bits(n: Column, distinct: Column) -> Column:
        fails = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]
        return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails))

    # Through an array of one element, so that the words are looked up once.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    return F.transform(sizes, lambda s: bits(s["n"], s["distinct"]))[0]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of each part that fail exactly the filters ``fails``.

    Copies fail the same text filters, so it is enough to find the first document of each text: all others
    fail E too.  Only digests of texts are shuffled, and no group of copies meets in one place."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    checked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text_or_empty().cast("binary"), 256).alias("digest"),
                          failed_text_filters(text_or_empty()).alias("fails"))
    rows = stored(checked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    traits = ["part", "fails", "good", "toxic"]
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *traits)).alias("r")
    first = rows.groupBy("digest").agg(smallest).select("r.*").groupBy(*traits).agg(F.count(F.lit(1)).alias("n"))
    every = rows.groupBy(*traits).agg(F.count(F.lit(1)).alias("n"))
    copies = every.select("part", (F.col("fails") + 16).alias("fails"), "good", "toxic", "n").unionByName(
        first.select("part", (F.col("fails") + 16).alias("fails"), "good", "toxic", (-F.col("n")).alias("n")))
    return copies.unionByName(first).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Shapley values of the players of a game with the value ``removed[coalition]``, coalitions as bits.

    The last player's value follows from the sum of all; the others solve the normal equations of the
    weighted least squares over all coalitions but the empty and the full one."""
    m = len(removed).bit_length() - 1
    last, rows = m - 1, [[Fraction(0)] * m for _ in range(m - 1)]
    for coalition in range(1, len(removed) - 1):
        inside = [coalition >> i & 1 for i in range(m)]
        weight = Fraction(m - 1, comb(m, sum(inside)) * sum(inside) * (m - sum(inside)))
        x = [inside[i] - inside[last] for i in range(last)]
        y = removed[coalition] - removed[0] - inside[last] * (removed[-1] - removed[0])
        for i in range(last):
            for j, value in enumerate([*x, y]):
                rows[i][j] += weight * x[i] * value
    for i in range(last):
        pivot = next(r for r in range(i, last) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(last):
            if r != i:
                rows[r] = [v - rows[r][i] * p for v, p in zip(rows[r], rows[i])]
    found = [row[-1] for row in rows]
    return [*found, removed[-1] - removed[0] - sum(found)]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for the at most 32 rows of one part."""
    by = {name: dict(zip(counts["fails"].tolist(), counts[name].tolist())) for name in ("n", "good", "toxic")}
    lost = {name: [sum(n for fails, n in of.items() if fails & coalition) for coalition in range(ALL + 1)] for name, of in by.items()}
    total, orders = sum(by["n"].values()), factorial(len(FILTERS))
    shares = [int(orders * value) for value in shapley_values(lost["n"])]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = (lost[name][after] - lost[name][before] for name in ("n", "good", "toxic"))
            rows.append((counts["part"].iat[0], "".join(FILTERS[j] for j in order), step, total - lost["n"][after], removed,
                         lost["n"][1 << i] - removed, by["n"].get(1 << i, 0), good, toxic, shares[i]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what is kept and removed, how much of it earlier filters
    had removed already, good and toxic texts lost, and the filter's removals summed over all orders."""
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_part, SCHEMA)


def document_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the filters on all documents."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
