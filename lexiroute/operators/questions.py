"""Questions of exam papers with the case they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiroute.functions.ranking import greatest_before
from lexiroute.session import checkpoint_root

# White space of any script, and byte-order marks.
SPACE = r"\p{IsWhite_Space}\x{FEFF}"
# A number mark: digits and a degree sign before white space.
NUMBER_MARK = r"\A([0-9]+)°(?=\p{IsWhite_Space})"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A[{SPACE}]+|[{SPACE}]+\z", "")


def is_question(text: Column) -> Column:
    """Whether a line ends with '?' or starts with a number mark, white space around it aside."""
    return trimmed(text).endswith("?") | trimmed(text).rlike(NUMBER_MARK)


def question_bank(lines: DataFrame) -> DataFrame:
    """One row per question line of each file, with its number and its case.

    A question ends with '?' or starts with a number mark.  Its case is the nearest unbroken run of other,
    non-blank lines before it, joined by line feeds; questions in a row share theirs."""
    checkpoint_root(lines.sparkSession)
    text, number = trimmed(F.col("text")), F.regexp_extract("text", NUMBER_MARK, 1)
    is_question = F.col("text").endswith("?") | (number != "")
    kinds = (lines.select("file_id", "collection", "year", "line_no", text.alias("text"))
                  .withColumn("kind", F.when(F.col("text") == "", "blank").when(is_question, "question").otherwise("case"))
                  .checkpoint(eager=True))
    # The last other line before a run of case lines names the run.
    runs = greatest_before(kinds, ["file_id"], "line_no", F.when(F.col("kind") != "case", F.col("line_no")), "run")
    runs = runs.withColumn("run", F.coalesce("run", F.lit(-1)))
    cases = runs.where("kind = 'case'").groupBy("file_id", "run").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n").alias("case_text"))
    # Runs are named in ascending order, so the nearest is the greatest.
    asked = greatest_before(runs.withColumnRenamed("run", "_own"), ["file_id"], "line_no",
                            F.when(F.col("kind") == "case", F.col("_own")), "run").where("kind = 'question'")
    return asked.join(cases, ["file_id", "run"], "left").select(
        "file_id", "collection", "year", "line_no", F.nullif(number, F.lit("")).alias("number"),
        trimmed(F.regexp_replace("text", NUMBER_MARK, "")).alias("question"), "case_text")
