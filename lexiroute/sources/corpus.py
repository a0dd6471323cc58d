"""The exam corpus: files, lines, whole documents and the stop list.

The corpus arrives as two tables: ``exam_files`` (one row per file, with its collection
and exam year) and ``exam_lines`` (one row per line; re-delivered chunks repeat rows in
full).  A line is identified by ``(file_id, line_no)``.  Plain text folders can be read
into the same shapes with :func:`read_text_lines` and :func:`read_text_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLS = ["file_id", "path", "collection", "year"]


def distinct_lines(exam_lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``, which determines the text; repeated rows collapse.

    Planned as a hash aggregate with a map-side partial step, so repeats that land in
    the same task never reach the shuffle.
    """
    return exam_lines.select("file_id", "line_no", "text").distinct()


def corpus_lines(exam_files: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """Every distinct line with its file's path, collection and year; text verbatim.

    Lines of files missing from ``exam_files`` are dropped by the inner join.  The file
    table is one row per file, far smaller than the lines; adaptive execution broadcasts
    it when its measured size allows and otherwise splits a hot file's partition.
    """
    files = exam_files.select(*FILE_COLS)
    return (distinct_lines(exam_lines)
            .join(files, "file_id", "inner")
            .select("file_id", "path", "collection", "year", "line_no", "text"))


def corpus_documents(exam_files: DataFrame, exam_lines: DataFrame) -> DataFrame:
    """One row per file with its distinct lines joined by line feeds, empty files kept.

    The text of a file is by definition one value, so each file's lines meet in one
    task; ``collect_list`` aggregates partially on the map side.
    """
    per_file = (distinct_lines(exam_lines)
                .groupBy("file_id")
                .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_lines")))
    files = exam_files.select(*FILE_COLS)
    joined = files.join(per_file, "file_id", "left")
    return joined.select(
        "file_id", "path", "collection", "year",
        F.coalesce(F.size("_lines").cast("bigint"), F.lit(0).cast("bigint")).alias("n_lines"),
        F.coalesce(F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"), F.lit("")).alias("text"),
    ).withColumn("n_lines", F.when(F.col("n_lines") < 0, 0).otherwise(F.col("n_lines")).cast("bigint"))


def stopword_list(stopwords: DataFrame) -> DataFrame:
    """The stop list verbatim: one row per distinct entry, no trimming or case folding."""
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def read_text_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Lines of plain text files as ``(path, line_no, text)``, blank lines kept.

    Line numbers come from the position within the file; files are read whole-file so
    the numbering is exact, which suits corpora of many modest files.
    """
    docs = read_text_documents(spark, path_glob)
    body = F.regexp_replace("text", r"\n\z", "")
    parts = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return (docs.select("path", F.posexplode(parts).alias("pos", "text"))
                .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "text"))


def read_text_documents(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per file as ``(path, text)``.

    The whole-text reader skips zero-byte files, so they are added back, with an empty
    text, from the reader's own file listing (the listing Spark's file index already
    holds on the driver: one path per file, no contents)."""
    reader = spark.read.text(path_glob, wholetext=True)
    raw = reader.select(_uri(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("text"))
    listed = spark.createDataFrame([(p,) for p in reader.inputFiles()], "path string").select(_uri(F.col("path")).alias("path"))
    return (listed.join(raw, "path", "left")
                  .select("path", F.coalesce("text", F.lit("")).alias("text")))


def _uri(path):
    """One spelling per local file URI: ``file:///x`` and ``file:/x`` name the same file."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_stopwords_file(spark: SparkSession, path: str) -> DataFrame:
    """One stop word per line, verbatim."""
    return spark.read.text(path).select(F.col("value").alias("word"))
