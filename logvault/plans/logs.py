"""Log reports and jobs run over a folder of tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Reports over log rows read ``app_logs`` (team log lines exactly as
deposited) and the two lookups; those that concern the lake's files or published
datasets first land the rows as raw CSV (``staging``) and read the files back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.functions import landing_date
from logvault.model import APP_METRICS_SCHEMA, ENRICHED_COLUMNS, LakeLayout
from logvault.operators import enrich as enrich_ops
from logvault.operators import metrics as metric_ops
from logvault.operators import reports
from logvault.operators.rules import LENIENT_RULES, rejected_logs as reject_rows, split_lenient, valid_logs
from logvault.plans import daily_job
from logvault.plans.staging import first_landing_day, processed_lake, table
from logvault.session import use_utc, workspace
from logvault.sinks import write_dataset
from logvault.sources.raw import parse_day


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich_ops.enrich_logs(table(spark, tables_dir, "app_logs"),
                                  table(spark, tables_dir, "app_reference"),
                                  table(spark, tables_dir, "app_sla"))


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_logs(enriched_rows(spark, tables_dir))


def enrich_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line typed and enriched with lineage, time, flags and lookups."""
    return enriched_rows(spark, tables_dir)


def rejected_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: rows failing validation, written under the audit zone by team."""
    rejects = reject_rows(enriched_rows(spark, tables_dir))
    path = LakeLayout(workspace(spark, "rejects")).rejects("parquet")
    write_dataset(rejects, path, "parquet", ["source_team"])
    stored = spark.read.schema(rejects.schema).parquet(path)
    return stored.select(*ENRICHED_COLUMNS, "rejection_reason")


def daily_app_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and application: volume, errors, latency, SLA breaches, error rate."""
    return metric_ops.daily_app_metrics(valid_rows(spark, tables_dir)).select(*APP_METRICS_SCHEMA.fieldNames())


def daily_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job over every landing day; return the published application metrics."""
    return daily_job.read_app_metrics(spark, processed_lake(spark, tables_dir))


def daily_team_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.daily_team_metrics(valid_rows(spark, tables_dir))


def daily_metrics_by_criticality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date and application criticality: events, applications, errors, SLA breaches."""
    return metric_ops.daily_criticality_metrics(valid_rows(spark, tables_dir))


def daily_metrics_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient variant: metrics over every joined row; four rules split the rows."""
    enriched = enriched_rows(spark, tables_dir)
    valid, rejected = split_lenient(enriched)
    base = LakeLayout(workspace(spark, "lenient"))
    write_dataset(valid, base.events("parquet"), "parquet", ["event_date"])
    write_dataset(rejected, base.rejects("parquet"), "parquet", ["source_team"])
    return metric_ops.daily_app_metrics(enriched).select(*APP_METRICS_SCHEMA.fieldNames())


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.row_counts(enriched_rows(spark, tables_dir))


def filter_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_errors(enriched_rows(spark, tables_dir)).select(
        "event_timestamp", "app_id", "level", "status_code", "response_time_ms", "message")


def filter_slow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_slow(enriched_rows(spark, tables_dir)).select(
        "event_timestamp", "app_id", "level", "status_code", "response_time_ms")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.select_columns(enriched_rows(spark, tables_dir))


def unknown_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_apps(enriched_rows(spark, tables_dir), table(spark, tables_dir, "app_reference"))


def events_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.events_by_app(table(spark, tables_dir, "app_logs"))


def events_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.events_by_level(table(spark, tables_dir, "app_logs"))


def latency_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_by_app(enriched_rows(spark, tables_dir))


def latency_by_app_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_by_app_level(enriched_rows(spark, tables_dir))


def value_frequencies(spark: SparkSession, tables_dir: str, column: str = "level") -> DataFrame:
    return reports.value_frequencies(table(spark, tables_dir, "app_logs"), column)


def sum_and_mean(spark: SparkSession, tables_dir: str, key: str = "app_id",
                 value: str = "response_time_ms") -> DataFrame:
    return reports.sum_and_mean(enriched_rows(spark, tables_dir), key, value)


def error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.error_signatures(table(spark, tables_dir, "app_logs"))


def redelivered_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.redelivered_rows(table(spark, tables_dir, "app_logs"))


def silent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return metric_ops.silent_periods(table(spark, tables_dir, "app_logs"), table(spark, tables_dir, "app_reference"))


def top_errors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_errors(enriched_rows(spark, tables_dir), k)


def quality_report(spark: SparkSession, tables_dir: str, threshold: float = reports.REJECT_RATE_THRESHOLD
                   ) -> DataFrame:
    """Reject counts per depositing team, written to the audit zone."""
    report = reports.quality_report(enriched_rows(spark, tables_dir), threshold)
    path = LakeLayout(workspace(spark, "quality")).quality_reports
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hourly_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.hourly_error_profile(valid_rows(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.late_arrivals(valid_rows(spark, tables_dir), landing_date("source_file"))


def team_sla_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.team_sla_summary(valid_rows(spark, tables_dir))


def latency_percentiles_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.latency_percentiles(valid_rows(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_ops.approx_distinct_requests(valid_rows(spark, tables_dir))


def raw_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The raw rows of one landing day, named by their files' paths (default: the first day)."""
    day = parse_day(day or first_landing_day(spark, tables_dir))
    return table(spark, tables_dir, "app_logs").where(landing_date("source_file") == F.lit(day))


def raw_events_by_app(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return reports.raw_events_by_app(raw_day(spark, tables_dir, day))


def raw_events_by_app_level(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return reports.raw_events_by_app_level(raw_day(spark, tables_dir, day))


def raw_errors_by_app(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return reports.raw_errors_by_app(raw_day(spark, tables_dir, day))


def raw_errors_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_errors_by_app(table(spark, tables_dir, "app_logs"))


def metrics_date(spark: SparkSession, tables_dir: str, date=None) -> str:
    return str(date or first_landing_day(spark, tables_dir))


def scan_partition_pruned(spark: SparkSession, tables_dir: str, date=None, app_id: str | None = None
                          ) -> DataFrame:
    """One date and application read from the written events; only that partition is scanned."""
    base = processed_lake(spark, tables_dir)
    date = metrics_date(spark, tables_dir, date)
    events = daily_job.read_events(spark, base)
    if app_id is None:
        app_id = busiest_app(spark, tables_dir)
    return (events.where((F.col("event_date") == F.lit(date).cast("date")) & (F.col("app_id") == app_id))
            .select("event_timestamp", "app_id", "level", "response_time_ms", "sla_breached"))


def busiest_app(spark: SparkSession, tables_dir: str) -> str:
    """The application with the most log rows (ties by id), a natural default to inspect."""
    top = (table(spark, tables_dir, "app_logs").where(F.col("app_id").isNotNull())
           .groupBy("app_id").count().orderBy(F.desc("count"), "app_id").first())
    return top["app_id"]


def rejected_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each team's rejected rows develop from landing day to landing day, by reason."""
    return metric_ops.reason_trend(enriched_rows(spark, tables_dir))


def metrics_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily figures that late logs changed."""
    return metric_ops.metrics_restatements(valid_rows(spark, tables_dir))


def audit_evidence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application days whose metrics have no audit evidence."""
    return metric_ops.evidence_gaps(valid_rows(spark, tables_dir), table(spark, tables_dir, "audit_puts"))
