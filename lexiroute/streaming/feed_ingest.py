"""Flight CSV files ingested as they land, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.sources.feeds import FLIGHT_SCHEMA, parse_permissive
from lexiroute.streaming.common import run_available


def ingest_flight_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        name_depth: int = 2) -> DataFrame:
    """Parse every flight CSV file that lands under ``landing`` into typed rows appended to
    the Parquet table ``target``.

    All files that have landed since the last run are parsed together, so many small ones take few
    micro-batches.  Files are read whole (one row per file) so that line numbers are exact; the header
    (line 1) and empty lines give no row and malformed fields become null.  The file
    sink's commit log and the source's file log in ``checkpoint`` make each file count
    exactly once across restarts.  ``file_name`` is the last ``name_depth`` components of
    the file's path, or what the folder says if files land in folders ``file_name=...``.
    """
    raw = spark.readStream.format("text").option("wholetext", True).load(landing)
    parts = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    path_end = F.regexp_extract(F.col("_metadata.file_path"), "((?:[^/]+/){%d}[^/]+)$" % (name_depth - 1), 1)
    name = F.col("file_name") if "file_name" in raw.columns else path_end
    lines = (raw.select(name.alias("file_name"), F.posexplode(parts).alias("pos", "line"))
                .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
                .where((F.col("line_no") != 1) & (F.col("line") != "")))
    rows = parse_permissive(lines, FLIGHT_SCHEMA)
    run_available(rows.writeStream.format("parquet").option("path", target)
                      .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(target)
