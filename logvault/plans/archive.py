"""Archiving raw landing days into compact columnar files.

Raw CSV is the lake's evidence and is never deleted by this job. Days before a
cutoff are copied, text unchanged and with each row's source file path, into
zstd-compressed Parquet under ``archive/application_logs/source_team=/landing_date=``.
A rerun replaces an archived day's partition instead of adding a second copy.
The returned reconciliation compares raw and archived row counts per team and day.

Two jobs use the archive without the raw zone: an index says which files hold an
application's events of a date, and a restore writes the original CSV files again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.catalog.tables import raw_partitions
from logvault.functions import decoded_path, landing_date, source_team
from logvault.model import LOG_COLUMNS, RAW_LOG_SCHEMA, LakeLayout
from logvault.operators.enrich import derive_fields, type_log_fields
from logvault.session import use_utc
from logvault.sinks import replace_partitions
from logvault.sinks.landing import CSV_WRITE_OPTIONS
from logvault.sources import read_raw_logs
from logvault.sources.raw import CSV_OPTIONS, parse_day

FILE_IN_LAKE = r"/(raw/[^/]+/application_logs/.+)$"
FILE_INDEX = ("app_id STRING, event_date DATE, source_file STRING, row_count BIGINT, error_count BIGINT, "
              "first_event_timestamp TIMESTAMP, last_event_timestamp TIMESTAMP")


def archive_rows(logs: DataFrame, base_path: str) -> None:
    """Write raw rows with their ``source_file`` to the archive, replacing the teams' days that they belong to."""
    (logs.select(*LOG_COLUMNS, "source_file", source_team("source_file").alias("source_team"),
                 landing_date("source_file").alias("landing_date"))
     .hint("rebalance", "source_team", "landing_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("source_team", "landing_date").parquet(LakeLayout(base_path).archive_logs))


def archive_raw_days(spark: SparkSession, base_path: str, cutoff) -> DataFrame:
    cutoff = parse_day(cutoff)
    days = sorted({dt.date(int(y), int(m), int(d)) for _, y, m, d, _ in raw_partitions(spark, base_path)})
    days = [d for d in days if d < cutoff]
    archive_root = LakeLayout(base_path).archive_logs
    if not days:
        return spark.createDataFrame([], "source_team STRING, landing_date DATE, raw_row_count BIGINT, "
                                         "archived_row_count BIGINT, reconciled BOOLEAN")
    raw = (read_raw_logs(spark, base_path, days)
           .withColumn("source_team", source_team("source_file"))
           .withColumn("landing_date", landing_date("source_file")))
    archive_rows(raw, base_path)
    raw_counts = raw.groupBy("source_team", "landing_date").agg(F.count(F.lit(1)).alias("raw_row_count"))
    archived = (spark.read.schema("event_ts STRING, source_team STRING, landing_date DATE")
                .parquet(archive_root).where(F.col("landing_date").isin(days))
                .groupBy("source_team", "landing_date").agg(F.count(F.lit(1)).alias("archived_row_count")))
    joined = raw_counts.join(archived, ["source_team", "landing_date"], "full_outer")
    return joined.select("source_team", "landing_date",
                         F.coalesce("raw_row_count", F.lit(0)).alias("raw_row_count"),
                         F.coalesce("archived_row_count", F.lit(0)).alias("archived_row_count"),
                         (F.coalesce("raw_row_count", F.lit(0)) == F.coalesce("archived_row_count", F.lit(0)))
                         .alias("reconciled"))


def read_archive(spark: SparkSession, base_path: str, first_day=None, last_day=None) -> DataFrame:
    """Archived rows with ``source_file`` and ``landing_date``, of a range of landing days if one is given."""
    columns = ", ".join(f"{c} STRING" for c in (*LOG_COLUMNS, "source_file"))
    rows = spark.read.schema(f"{columns}, source_team STRING, landing_date DATE").parquet(LakeLayout(base_path).archive_logs)
    if first_day is not None:
        rows = rows.where(F.col("landing_date") >= F.lit(parse_day(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("landing_date") <= F.lit(parse_day(last_day)))
    return rows.drop("source_team")


def read_file_index(spark: SparkSession, base_path: str) -> DataFrame:
    """Which archived files hold which applications' events: one row for each application, event date and file."""
    return spark.read.schema(f"{FILE_INDEX}, landing_date DATE").parquet(LakeLayout(base_path).archive_index).drop("landing_date")


def index_archive(spark: SparkSession, base_path: str, days=None) -> list[dt.date]:
    """Index archived landing days, by default those that the index doesn't have yet; returns the days indexed.

    Only these days' archive files are read. The index is partitioned by landing day, so indexing a day again replaces its rows. It
    is sorted by application and event date: a lookup opens few row groups and no archived logs.
    """
    use_utc(spark)
    rows, path = read_archive(spark, base_path), LakeLayout(base_path).archive_index
    if days is None:
        days = {r[0] for r in rows.select("landing_date").distinct().collect()}
        try:
            days -= {r[0] for r in spark.read.schema("landing_date DATE").parquet(path).distinct().collect()}
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    days = sorted(map(parse_day, days))
    if days:
        found = (derive_fields(type_log_fields(rows.where(F.col("landing_date").isin(days))))
                 .groupBy("landing_date", "app_id", "event_date", "source_file")
                 .agg(F.count(F.lit(1)).alias("row_count"), F.count_if("is_error").alias("error_count"),
                      F.min("event_timestamp").alias("first_event_timestamp"), F.max("event_timestamp").alias("last_event_timestamp")))
        replace_partitions(found, path, "parquet", "landing_date", days, [], sort_by=["app_id", "event_date"])
    return days


def restore_raw_logs(spark: SparkSession, base_path: str, restore_path: str, first_day=None, last_day=None) -> DataFrame:
    """Write the raw CSV files of a range of landing days again, from the archive alone, and read them back.

    Each file gets its old place in the lake below ``restore_path``, so that the daily job can run there. If one of them exists
    already, nothing is restored. Returns the log columns and ``source_file``, the path that the file had.
    """
    rows = read_archive(spark, base_path, first_day, last_day)
    placed = rows.withColumn("file", F.regexp_extract("source_file", FILE_IN_LAKE, 1))
    names = placed.select("file", "source_file").distinct()
    arriving = f"{restore_path.rstrip('/')}/_arriving-{uuid.uuid4().hex}"
    # All rows of a file are in one task, which writes one file for them.
    (placed.select(*LOG_COLUMNS, "file").repartition("file")
     .write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", 0).partitionBy("file").csv(arriving))
    sc = spark.sparkContext
    new_path = sc._jvm.org.apache.hadoop.fs.Path
    root = new_path(arriving)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    moves, listing = [], fs.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if path.getName().startswith("part-"):
            moves.append((path, new_path(f"{restore_path.rstrip('/')}/{unquote(path.getParent().getName().removeprefix('file='))}")))

    def move(pair) -> None:
        fs.mkdirs(pair[1].getParent())
        if not fs.rename(*pair):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    try:
        with ThreadPoolExecutor(16) as pool:
            taken = [str(to) for (_, to), there in zip(moves, pool.map(lambda pair: fs.exists(pair[1]), moves)) if there]
            if taken:
                raise FileExistsError(f"{len(taken)} files exist already, such as {taken[0]}")
            list(pool.map(move, moves))
    finally:
        fs.delete(root, True)
    if not moves:
        return rows.select(*LOG_COLUMNS, "source_file")
    folders = sorted({to.getParent().toString() for _, to in moves})
    back = (spark.read.options(**CSV_OPTIONS).schema(RAW_LOG_SCHEMA).csv(folders)
            .withColumn("file", F.regexp_extract(decoded_path("_metadata.file_path"), FILE_IN_LAKE, 1)))
    return back.join(names, "file").select(*LOG_COLUMNS, "source_file")
