"""Ad hoc reports over log rows: filters, projections, counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvault.functions import iso_timestamp, landing_date
from logvault.model import LOG_COLUMNS
from logvault.operators.joins import bounded_broadcast
from logvault.operators.rules import REJECTION_REASONS, STRICT_RULES, is_valid, rejection_reason

# Latency above which a row is "slow" for filter_slow, in milliseconds.
SLOW_THRESHOLD_MS = 800
# Reject rate above which a team is flagged by the quality report.
REJECT_RATE_THRESHOLD = 0.05


def filter_errors(rows: DataFrame) -> DataFrame:
    """Rows whose level is exactly 'ERROR' (case- and space-sensitive)."""
    return rows.where(F.col("level") == "ERROR")


def filter_slow(rows: DataFrame, threshold_ms: int = SLOW_THRESHOLD_MS) -> DataFrame:
    """Rows strictly slower than the threshold; NULL latency is dropped."""
    return rows.where(F.col("response_time_ms") > F.lit(threshold_ms))


def select_columns(rows: DataFrame) -> DataFrame:
    return rows.select("event_timestamp", "app_id", "level", "response_time_ms")


def unknown_apps(enriched: DataFrame, apps: DataFrame) -> DataFrame:
    """Rows without an application name, with why: NULL id, no registry match, or a NULL name."""
    registered = apps.where(F.col("app_id").isNotNull()).select(F.col("app_id").alias("__known")).distinct()
    rows = enriched.where(F.col("app_name").isNull())
    rows = rows.join(bounded_broadcast(registered), rows["app_id"] == F.col("__known"), "left")
    cause = (F.when(F.col("app_id").isNull(), "null_app_id")
             .when(F.col("__known").isNull(), "no_match")
             .otherwise("null_name"))
    return rows.select("app_id", "source_team", "event_ts", "request_id", "level", cause.alias("cause"))


def row_counts(enriched: DataFrame) -> DataFrame:
    """Totals in one pass: all rows, ERROR rows, valid and rejected rows."""
    valid = is_valid()
    return enriched.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_if(F.col("level") == "ERROR").alias("error_rows"),
                        F.count_if(valid).alias("valid_rows"),
                        F.count_if(~valid).alias("rejected_rows"))


def count_by(rows: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def events_by_app(rows: DataFrame) -> DataFrame:
    return count_by(rows, "app_id").orderBy(F.desc("count"), F.asc_nulls_first("app_id"))


def events_by_level(rows: DataFrame) -> DataFrame:
    return count_by(rows, "level").orderBy(F.desc("count"), F.asc_nulls_first("level"))


def latency_by_app(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.avg("response_time_ms").alias("avg_response_time_ms"),
                 F.max("response_time_ms").alias("max_response_time_ms"))
            .orderBy(F.desc_nulls_last("avg_response_time_ms"), F.asc_nulls_first("app_id")))


def latency_by_app_level(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("app_id", "level")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.avg("response_time_ms").alias("avg_response_time_ms"))
            .orderBy(F.asc_nulls_first("app_id"), F.asc_nulls_first("level")))


def raw_events_by_app(day_rows: DataFrame) -> DataFrame:
    return (count_by(day_rows, "app_id", name="event_count")
            .orderBy(F.desc("event_count"), F.asc_nulls_first("app_id")))


def raw_events_by_app_level(day_rows: DataFrame) -> DataFrame:
    return (count_by(day_rows, "app_id", "level", name="event_count")
            .orderBy(F.asc_nulls_first("app_id"), F.asc_nulls_first("level")))


def raw_errors_by_app(rows: DataFrame) -> DataFrame:
    """ERROR rows per application; applications without errors are absent."""
    return (count_by(filter_errors(rows), "app_id", name="error_count")
            .orderBy(F.desc("error_count"), F.asc_nulls_first("app_id")))


def value_frequencies(rows: DataFrame, column: str = "level") -> DataFrame:
    """Count and share of the total per distinct value of ``column``.

    Only the total of the counts is gathered; the values stay distributed, however many there are.
    """
    counts = count_by(rows.select(F.col(column).cast("string").alias("value")), "value")
    return counts.withColumn("share", F.col("count") / counts.agg(F.sum("count")).scalar())


def sum_and_mean(rows: DataFrame, key: str = "app_id", value: str = "response_time_ms") -> DataFrame:
    v = F.col(value)
    return (rows.groupBy(F.col(key).cast("string").alias("key"))
            .agg(F.sum(v).cast("long").alias("total"),
                 F.avg(v).alias("mean"),
                 F.count(v).alias("value_count")))


def top_errors(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent (application, status, message) among ERROR rows, ranked."""
    counts = count_by(filter_errors(enriched), "app_id", "status_code", "message", name="error_count")
    order = [F.desc("error_count"), F.asc_nulls_first("app_id"),
             F.asc_nulls_first("status_code"), F.asc_nulls_first("message")]
    ranked = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return ranked.select(rank.cast("int").alias("rank"), "app_id", "status_code", "message", "error_count")


def quality_report(enriched: DataFrame, threshold: float = REJECT_RATE_THRESHOLD) -> DataFrame:
    """Per depositing team: totals, valid rows, rejects per reason and the reject rate."""
    reason = rejection_reason(STRICT_RULES)
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(reason.isNull()).alias("valid_rows")]
    aggs += [F.count_if(reason == r).alias(r) for r in REJECTION_REASONS]
    report = enriched.groupBy("source_team").agg(*aggs)
    rate = (F.col("total_rows") - F.col("valid_rows")) / F.col("total_rows")
    return (report.withColumn("reject_rate", rate)
            .withColumn("above_threshold", F.col("reject_rate") > F.lit(threshold)))


def apps_by_error_rate(metrics: DataFrame, date: str) -> DataFrame:
    """One date's application metrics, worst error rate first."""
    return (metrics.where(F.col("event_date") == F.lit(date))
            .select(F.date_format("event_date", "yyyy-MM-dd").alias("event_date"), "app_id",
                    "event_count", "error_count", "error_rate", "sla_breach_count")
            .orderBy(F.desc_nulls_last("error_rate"), F.asc("app_id")))


def error_rate_report(metrics: DataFrame, date: str) -> DataFrame:
    """One date's applications with error rate in percent (2 decimals, half away from zero)."""
    return (metrics.where(F.col("event_date") == F.lit(date))
            .orderBy(F.desc_nulls_last("error_rate"), F.desc_nulls_last("sla_breach_count"), F.asc("app_id"))
            .select(F.date_format("event_date", "yyyy-MM-dd").alias("event_date"), "app_id", "owner_team",
                    "event_count", "error_count",
                    F.round(F.col("error_rate") * 100, 2).alias("error_rate_percent"),
                    "sla_breach_count"))


def error_signatures(logs: DataFrame) -> DataFrame:
    """Kinds of ERROR per application, with how often and when they occurred.

    A kind is the message's first line with every number masked, so errors that differ in ids, times or stack traces are one.
    """
    first_line = F.regexp_extract("message", r"\A[^\n\r]*", 0)
    return (logs.where(F.col("level") == "ERROR")
            .groupBy("app_id", F.regexp_replace(first_line, "[0-9]+", "#").alias("signature"))
            .agg(F.count(F.lit(1)).alias("error_count"), F.min(iso_timestamp("event_ts")).alias("first_seen"),
                 F.max(iso_timestamp("event_ts")).alias("last_seen")))


def redelivered_rows(logs: DataFrame) -> DataFrame:
    """Per raw file, how many of its rows had already been delivered, by the same or another file.

    Rows equal in all log columns are copies if they have a request id. The one in the file that landed first is the original. Only
    digests of rows are shuffled, combined first, and originals are counted for each file, so no set of copies is gathered.
    """
    row = F.sha2(F.to_json(F.struct(*LOG_COLUMNS)), 256)
    place = F.struct(landing_date("source_file").alias("day"), "source_file")
    originals = (logs.where("request_id IS NOT NULL").groupBy(row.alias("row")).agg(F.min(place).alias("first"))
                 .groupBy(F.col("first.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("originals")))
    files = logs.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"), F.count("request_id").alias("with_id"))
    again = F.col("with_id") - F.coalesce("originals", F.lit(0))
    return (files.join(originals, "source_file", "left")
            .select("source_file", "row_count", again.alias("redelivered_count"), (again / F.col("row_count")).alias("redelivered_share")))
