"""Loading raw CSV files only if their header is the log schema's.

Spark reads CSV columns by position. A file with swapped or missing columns would load without an error, as wrong
data. So each file is judged by the header it has before any of its rows count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.functions import decoded_path
from logvault.model import LOG_COLUMNS, RAW_LOG_SCHEMA
from logvault.operators.joins import bounded_broadcast
from logvault.sources.raw import CSV_OPTIONS

# Exactly the log columns in their order, each in quotes or not.
LOG_HEADER = "^" + ",".join(f'("{c}"|{c})' for c in LOG_COLUMNS) + r"\z"


def file_headers(spark: SparkSession, root: str) -> DataFrame:
    """``source_file``, ``header`` (its first line) and ``header_matches`` of each file under ``root``.

    Empty files and those whose names start with ``_`` or ``.`` don't count. Lines are only scanned, not parsed, and one line a file leaves its task.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select(
        decoded_path("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("line"))
    first = lines.where("block = 0").groupBy("source_file").agg(F.min_by("value", "line").alias("header"))
    return first.withColumn("header_matches", F.col("header").rlike(LOG_HEADER))


def load_checked_logs(spark: SparkSession, root: str, loaded_path: str, verdicts_path: str) -> DataFrame:
    """Load the raw log files under ``root`` whose header matches, whole and with their text unchanged.

    ``loaded_path`` gets their rows, with the file they came from (``source_file``); ``verdicts_path`` records every file with its header and
    whether it matches. Both must be new folders, so that no load is counted twice. Returns ``source_file``,
    ``header_matches`` and ``loaded_rows`` of every file.
    """
    file_headers(spark, root).write.parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    good = bounded_broadcast(verdicts.where("header_matches").select("source_file"))
    rows = (spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true").schema(RAW_LOG_SCHEMA).csv(root)
            .withColumn("source_file", decoded_path("_metadata.file_path")))
    rows.join(good, "source_file", "left_semi").write.parquet(loaded_path)
    counts = spark.read.parquet(loaded_path).groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    return (verdicts.join(counts, "source_file", "left")
            .select("source_file", "header_matches", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows")))
