"""Intermediate tables in shared storage, and text columns free of nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCH_BYTES = 1 << 22


def bound_batches(spark: SparkSession) -> None:
    """From now on, send rows to Python in batches of about ``BATCH_BYTES``.

    By default a batch has 10,000 rows however long they are, and an executor holds several copies of each."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    The work is done once, survives lost executors, and later plans know the table's true
    size, so joins with it are broadcast only when it is small."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Intermediates:
    """Stored tables of one run, one for each purpose.  A new one replaces the earlier one of its purpose, which is
    deleted, so that disk space does not grow with the number of rounds.

    Rows may have arrays of several MB.  So the size of a page is looked at after each row instead of each hundredth:
    pages are compressed and restored as a whole, in memory outside the heap."""

    def __init__(self) -> None:
        self._paths: dict[str, str] = {}

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
        self.drop(spark, purpose)
        self._paths[purpose] = path
        return spark.read.schema(df.schema).parquet(path)

    def drop(self, spark: SparkSession, *purposes: str) -> None:
        """Delete tables that this object has written and that nothing reads any more."""
        for purpose in purposes:
            if purpose in self._paths:
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(purpose))
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` parts by the checksum of its key; nulls as ''."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold
