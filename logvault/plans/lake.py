"""Lake-level jobs: landing, file inventory and usage, fingerprints, archiving,
audit records and reprocessing of late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.catalog import tables as cat
from logvault.functions import decoded_path, landing_parts, source_team
from logvault.model import AUDIT_INDEX, LakeLayout
from logvault.operators import files
from logvault.operators.cells import CELL_COLUMNS
from logvault.plans import archive, controls, daily_job
from logvault.plans.staging import land_tables, landed_lake, landing_days, processed_lake, table
from logvault.session import use_utc, workspace
from logvault.sinks import land_raw_logs as land
from logvault.sinks import write_single_file
from logvault.sinks.keyed import append_cells, read_cells
from logvault.sources.raw import CSV_OPTIONS, parse_day


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake listings; rows equal in (listed_at, path) are copies of one file and kept once."""
    return table(spark, tables_dir, "lake_files").dropDuplicates(["listed_at", "path"])


def lake_file_inventory(spark: SparkSession, tables_dir: str, listed_at=None) -> DataFrame:
    files_df = listing(spark, tables_dir)
    at = F.lit(listed_at) if listed_at is not None else files.latest_listing(files_df)
    return files.file_inventory(files_df.where(F.col("listed_at") == at))


def lake_storage_usage(spark: SparkSession, tables_dir: str, listed_at=None) -> DataFrame:
    return files.storage_usage(lake_file_inventory(spark, tables_dir, listed_at))


def file_fingerprints(spark: SparkSession, tables_dir: str, baseline_at=None, current_at=None) -> DataFrame:
    """Digest raw files at one listing, then at a later one, and class each path by what the first run left in the audit zone."""
    files_df = table(spark, tables_dir, "lake_files")
    bounds = files_df.agg(F.min("listed_at"), F.max("listed_at")).first()
    baseline_at = baseline_at if baseline_at is not None else bounds[0]
    current_at = current_at if current_at is not None else bounds[1]
    old = files.digests(files_df.where(F.col("listed_at") == F.lit(baseline_at)))
    new = files.digests(files_df.where(F.col("listed_at") == F.lit(current_at)))
    path = LakeLayout(workspace(spark, "audit")).fingerprints
    controls.compare_with_last(old, path)
    return controls.compare_with_last(new, path)


def land_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land app_logs as team-day CSV files in a new raw zone and read the landed files back."""
    base = workspace(spark, "landing")
    land(table(spark, tables_dir, "app_logs"), base)
    raw = (spark.read.options(**CSV_OPTIONS).schema(
        "event_ts STRING, app_id STRING, env STRING, level STRING, status_code STRING, "
        "response_time_ms STRING, request_id STRING, message STRING")
        .csv(LakeLayout(base).raw_day_glob("*", "*", "*")))
    path = decoded_path("_metadata.file_path")
    year, month, day = landing_parts(path)
    return raw.select("*", source_team(path).alias("source_team"), year.alias("year"), month.alias("month"),
                      day.alias("day"))


def archive_logs(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Archive landing days before the cutoff (default: the last landing day) and reconcile."""
    base = landed_lake(spark, tables_dir)
    if cutoff is None:
        cutoff = landing_days(table(spark, tables_dir, "app_logs"))[-1]
    return archive.archive_raw_days(spark, base, cutoff)


def archive_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all landing days and index which files hold an application's events of a date."""
    base = workspace(spark, "archive")
    archive.archive_rows(table(spark, tables_dir, "app_logs"), base)
    archive.index_archive(spark, base)
    return archive.read_file_index(spark, base)


def restore_archived_logs(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Archive all landing days, restore the raw files of a range of them (default: all) and read those back."""
    base = workspace(spark, "archive")
    archive.archive_rows(table(spark, tables_dir, "app_logs"), base)
    return archive.restore_raw_logs(spark, base, workspace(spark, "restored"), first_day, last_day)


def audit_row_count_check(spark: SparkSession, tables_dir: str, run_time: str = "2026-01-26T02:00:00Z",
                          run_date: str = "2026-01-26") -> DataFrame:
    """Append one row-count check per raw partition to the audit checks table."""
    from logvault.plans.audit import row_count_checks
    base = landed_lake(spark, tables_dir)
    raw_table = cat.create_raw_logs_table(spark, _database(spark), base)
    location = LakeLayout(workspace(spark, "audit")).audit_checks
    records = row_count_checks(cat.partition_inventory(spark, raw_table), run_time, run_date)
    cat.append_audit_checks(records, location)
    checks = cat.create_audit_checks_table(spark, _database(spark), location)
    return spark.table(checks).where(F.col("check_date") == run_date)


def lake_control_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit checks of a lake after its daily runs and controls, the last day's controls in a run of their own."""
    base = land_tables(spark, tables_dir, workspace(spark, "controlled-lake"))
    cat.append_audit_checks(table(spark, tables_dir, "audit_checks"), LakeLayout(base).audit_checks)
    days = landing_days(table(spark, tables_dir, "app_logs"))
    daily_job.run_daily_job(spark, base, days)
    for run in filter(None, (days[:-1], days[-1:])):
        controls.run_controls(spark, base, run)
    return cat.read_audit_checks(spark, LakeLayout(base).audit_checks)


def lake_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes of every partition that the daily job wrote for all landing days."""
    return controls.take_manifest(spark, processed_lake(spark, tables_dir))


def _database(spark: SparkSession) -> str:
    from logvault.plans.catalog import lake_database
    return lake_database(spark)


def record_audit_evidence(spark: SparkSession, tables_dir: str, day=None, fmt: str = "parquet",
                          run_id: str = "run-1", application_id: str = "application-0001",
                          version: int = 1_769_400_000_000) -> DataFrame:
    """Run the daily job for a landing day and record audit evidence cells per metrics partition."""
    from logvault.plans.audit import audit_evidence_cells
    logs = table(spark, tables_dir, "app_logs")
    day = parse_day(day or landing_days(logs)[0])
    base = land_tables(spark, tables_dir, workspace(spark, "evidence-lake"))
    result = daily_job.run_daily_job(spark, base, [day], fmt)
    metrics = daily_job.read_app_metrics(spark, base, fmt)
    cells = audit_evidence_cells(metrics, result, base, fmt, run_id, application_id, version)
    path = LakeLayout(base).keyed_table("audit_index")
    append_cells(cells, path, AUDIT_INDEX)
    return read_cells(spark, path, AUDIT_INDEX).where(F.col("row_key").endswith(f"#{run_id}")).select(*CELL_COLUMNS)


def reprocess_late_logs(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Process landing days in order up to P; return P's affected dates' rebuilt metrics."""
    use_utc(spark)
    logs = table(spark, tables_dir, "app_logs")
    days = landing_days(logs)
    day = parse_day(day or days[len(days) // 2])
    base = land_tables(spark, tables_dir, workspace(spark, "late-lake"))
    earlier = [d for d in days if d < day]
    if earlier:
        daily_job.run_daily_job(spark, base, earlier)
    result = daily_job.run_daily_job(spark, base, [day])
    late = [d for d in result.affected_dates if d < day]
    return daily_job.read_app_metrics(spark, base).where(F.col("event_date").isin(late))


def sink_repartitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events written with exactly one file per (event_date, app_id) directory."""
    from logvault.operators.rules import valid_logs
    from logvault.plans.logs import enriched_rows
    from logvault.sinks import write_dataset
    path = workspace(spark, "events-one-file")
    write_dataset(valid_logs(enriched_rows(spark, tables_dir)), path, "parquet", ["event_date", "app_id"],
                  one_file_per_partition=True)
    return spark.read.schema(_events_read_schema()).parquet(path).select(
        "event_timestamp", "level", "status_code", "response_time_ms", "request_id", "source_team",
        "sla_breached", "event_date", "app_id")


def _events_read_schema():
    from pyspark.sql.types import StructType
    return StructType([f for f in daily_job.EVENTS_SCHEMA.fields if f.name != "landing_date"])


def sink_coalesced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team metrics written as one file and read back."""
    from logvault.plans.logs import daily_team_metrics
    path = workspace(spark, "team-metrics-one-file")
    write_single_file(daily_team_metrics(spark, tables_dir), path)
    return spark.read.parquet(path)


def incident_error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with its application's metrics on the incident's date."""
    from logvault.plans.cells import incident_state
    from logvault.plans.logs import daily_app_metrics
    incidents = incident_state(spark, tables_dir)
    metrics = daily_app_metrics(spark, tables_dir).select(
        F.col("event_date").alias("__date"), F.col("app_id").alias("__app"), "event_count", "error_count",
        "error_rate", "sla_breach_count")
    joined = incidents.join(metrics, (incidents["incident_date"] == metrics["__date"])
                            & (incidents["app_id"] == metrics["__app"]), "left")
    return joined.select("row_key", "incident_date", "app_id", "status", "event_count", "error_count",
                         "error_rate", "sla_breach_count")

