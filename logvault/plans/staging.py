"""Loading a folder of tables and building a working lake from it.

Entry points take a folder holding one Parquet table per name (``app_logs``,
``app_reference``, ...). Jobs that work on the lake's files need those rows laid
out as raw CSV first; ``landed_lake`` does that once per folder and session and
``processed_lake`` then runs the daily job over every landing day.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.functions import landing_parts
from logvault.model import LakeLayout
from logvault.session import checkpoint_root, use_utc, workspace
from logvault.sinks import land_lookup, land_raw_logs

_LOCK = threading.Lock()
_LAKES: dict = {}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_days(logs: DataFrame, path_column: str = "source_file") -> list[dt.date]:
    """Distinct landing days of raw rows (a handful per year, never per row)."""
    year, month, day = landing_parts(path_column)
    days = (logs.select(path_column).distinct()  # so that each path is parsed once, not for every row
            .select(F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd").alias("d"))
            .where(F.col("d").isNotNull()).distinct().collect())
    return sorted(r["d"] for r in days)


def first_landing_day(spark: SparkSession, tables_dir: str) -> dt.date:
    return landing_days(table(spark, tables_dir, "app_logs"))[0]


def land_tables(spark: SparkSession, tables_dir: str, base: str, logs: DataFrame | None = None) -> str:
    """Lay the lookups and raw logs of ``tables_dir`` out as the raw zone under ``base``."""
    layout = LakeLayout(base)
    land_lookup(table(spark, tables_dir, "app_reference"), layout.app_reference_csv)
    land_lookup(table(spark, tables_dir, "app_sla"), layout.app_sla_csv)
    land_raw_logs(logs if logs is not None else table(spark, tables_dir, "app_logs"), base)
    return base


def _state(spark: SparkSession, tables_dir: str) -> tuple:
    """What tells one content of the lake's input tables from another: their rows and newest file times."""
    return tuple(tuple(table(spark, tables_dir, name).agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first())
                 for name in ("app_logs", "app_reference", "app_sla"))


def _memo(spark: SparkSession, kind: str, tables_dir: str, build):
    key = (kind, checkpoint_root(spark), tables_dir.rstrip("/"), _state(spark, tables_dir))
    with _LOCK:
        if key not in _LAKES:
            _LAKES[key] = build()
        return _LAKES[key]


def landed_lake(spark: SparkSession, tables_dir: str) -> str:
    """Base path of a lake whose raw zone holds the folder's logs and lookups."""
    use_utc(spark)
    return _memo(spark, "landed", tables_dir,
                 lambda: land_tables(spark, tables_dir, workspace(spark, "lake")))


def processed_lake(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> str:
    """Base path of a lake where the daily job has run for every landing day."""
    from logvault.plans.daily_job import run_daily_job

    def build():
        base = land_tables(spark, tables_dir, workspace(spark, f"lake-{fmt}"))
        days = landing_days(table(spark, tables_dir, "app_logs"))
        run_daily_job(spark, base, days, fmt)
        return base

    use_utc(spark)
    return _memo(spark, f"processed-{fmt}", tables_dir, build)
