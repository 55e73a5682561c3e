"""Daily metrics over enriched log rows.

Flag counts are sums of the flag cast to an integer, so a group whose flag is NULL
on every row (no level, or no SLA) reports NULL rather than 0: "unknown" is kept
apart from "none". All aggregates here are algebraic, so Spark combines them
partially before the shuffle and only one row per group and task crosses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvault.functions import iso_timestamp, landing_date
from logvault.model import APP_ATTRIBUTES, APP_METRICS_SCHEMA
from logvault.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast, lookup_join
from logvault.operators.rules import rejection_reason


def flag_count(flag: str) -> Column:
    return F.sum(F.col(flag).cast("int")).cast("long")


def daily_app_metrics(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per event date and application with volume, errors, latency and SLA breaches.

    ``keys`` are the columns to group by, by default with the application's attributes.
    """
    return (enriched
            .groupBy(*(keys or ["event_date", "app_id", *APP_ATTRIBUTES]))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 flag_count("is_error").alias("error_count"),
                 flag_count("is_warning").alias("warning_count"),
                 F.avg("response_time_ms").alias("avg_response_time_ms"),
                 F.max("response_time_ms").alias("max_response_time_ms"),
                 flag_count("sla_breached").alias("sla_breach_count"))
            .withColumn("error_rate", F.col("error_count") / F.col("event_count")))


def with_current_attributes(metrics: DataFrame, apps: DataFrame,
                            broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Metrics by date and application with the attributes that the lookup has now.

    Events keep the attributes of the day they were processed. Grouping by those would split an
    application's day in two once its owner changes.
    """
    return lookup_join(metrics, apps, "app_id", APP_ATTRIBUTES, broadcast_max_rows).select(*APP_METRICS_SCHEMA.fieldNames())


def daily_team_metrics(enriched: DataFrame) -> DataFrame:
    """One row per event date and depositing team (the directory's team, not the owner)."""
    return (enriched
            .groupBy("event_date", "source_team")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("app_id").alias("application_count"),
                 flag_count("is_error").alias("error_count"),
                 F.avg("response_time_ms").alias("avg_response_time_ms")))


def daily_criticality_metrics(valid: DataFrame) -> DataFrame:
    """One row per event date and application criticality: the business impact of a day.

    Criticality has a handful of values, so each group is large; the aggregates are
    partial before the shuffle and no group is gathered whole.
    """
    return (valid
            .groupBy("event_date", "criticality")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("app_id").alias("application_count"),
                 flag_count("is_error").alias("error_count"),
                 flag_count("sla_breached").alias("sla_breach_count"))
            .withColumn("error_rate", F.col("error_count") / F.col("event_count")))


def hourly_error_profile(valid: DataFrame) -> DataFrame:
    """Events and ERROR rows per UTC day, hour and application; empty hours are absent."""
    return (valid
            .groupBy("event_date", "event_hour", "app_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("level") == "ERROR").alias("error_count")))


def late_arrivals(valid: DataFrame, landing_date: Column) -> DataFrame:
    """Valid rows whose event date is earlier than their landing day, per both days."""
    return (valid
            .withColumn("landing_date", landing_date)
            .where(F.col("event_date") < F.col("landing_date"))
            .groupBy("landing_date", "event_date")
            .agg(F.count(F.lit(1)).alias("late_rows"))
            .withColumn("days_late", F.datediff("landing_date", "event_date"))
            .select("landing_date", "event_date", "days_late", "late_rows"))


def team_sla_summary(valid: DataFrame) -> DataFrame:
    """SLA breaches per day and owning team over rows that have an SLA verdict."""
    return (valid
            .groupBy("event_date", "owner_team")
            .agg(F.count_distinct("app_id").alias("application_count"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.count("sla_breached").alias("sla_rows"),
                 F.count_if(F.col("sla_breached")).alias("breach_count"))
            .withColumn("breach_rate",
                        F.when(F.col("sla_rows") > 0, F.col("breach_count") / F.col("sla_rows"))))


def latency_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per day and application.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy), merged across tasks, so a hot application never gathers
    its latencies in one place.
    """
    pct = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (valid
            .groupBy("event_date", "app_id")
            .agg(F.count(F.lit(1)).alias("event_count"), pct.alias("p"))
            .select("event_date", "app_id", "event_count",
                    F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"),
                    F.col("p")[2].alias("p99_ms")))


def approx_distinct_requests(valid: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct request ids per day and application (HyperLogLog++ sketch)."""
    return (valid
            .groupBy("event_date", "app_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.approx_count_distinct("request_id", relative_sd).alias("distinct_requests")))


def reason_trend(enriched: DataFrame) -> DataFrame:
    """Per landing day, team and rejection reason: rejected rows and their share of all rows landed.

    Rows are counted per reason first, so the totals are sums over a few counts for each team and day.
    """
    counts = (enriched.groupBy(landing_date("source_file").alias("landing_date"), "source_team",
                               rejection_reason().alias("rejection_reason"))
              .agg(F.count(F.lit(1)).alias("rejected_rows")))
    team_day = Window.partitionBy("landing_date", "source_team")
    return (counts.withColumn("day_rows", F.sum("rejected_rows").over(team_day)).where("rejection_reason IS NOT NULL")
            .withColumn("rejected_share", F.col("rejected_rows") / F.col("day_rows")))


def metrics_restatements(valid: DataFrame) -> DataFrame:
    """Application days whose rows landed on several days: figures after the first day and after all."""
    landed = (valid.groupBy("event_date", "app_id", landing_date("source_file").alias("landing_date"))
              .agg(F.count(F.lit(1)).alias("events"), flag_count("is_error").alias("errors")))
    days = landed.groupBy("event_date", "app_id").agg(
        F.min(F.struct("landing_date", "events", "errors")).alias("first"), F.max("landing_date").alias("last_landing_date"),
        F.count(F.lit(1)).alias("landings"), F.sum("events").alias("events"), F.sum("errors").alias("errors"))
    return days.where("landings > 1").select(
        "event_date", "app_id", F.col("first.landing_date").alias("first_landing_date"), "last_landing_date",
        (F.col("landings") - 1).alias("restatement_count"), F.col("first.events").alias("first_event_count"),
        F.col("events").alias("final_event_count"), (F.col("first.errors") / F.col("first.events")).alias("first_error_rate"),
        (F.col("errors") / F.col("events")).alias("final_error_rate"))


def silent_periods(logs: DataFrame, apps: DataFrame) -> DataFrame:
    """Every unbroken run of whole hours in which a registered application logged nothing.

    The hours run from the earliest landing day to the end of the latest. Each application's hours are first reduced to the
    distinct ones, so what a window sees grows with the calendar, not with the logs.
    """
    days = logs.agg(F.min(landing_date("source_file")).alias("first"), F.max(landing_date("source_file")).alias("last")).first()
    start, stop = (F.unix_date(F.lit(day).cast("date")).cast("long") * 24 for day in days)
    stop = stop + 24
    registered = apps.where("app_id IS NOT NULL").select("app_id").distinct()
    hour = F.floor(F.unix_seconds(iso_timestamp("event_ts")) / 3600)
    heard = (logs.select("app_id", hour.alias("hour")).where((F.col("hour") >= start) & (F.col("hour") < stop)).distinct()
             .join(bounded_broadcast(registered), "app_id", "left_semi"))
    ends = registered.select("app_id", F.explode(F.array(start - 1, stop)).alias("hour"))  # heard just before and after
    following = F.lead("hour").over(Window.partitionBy("app_id").orderBy("hour"))
    gaps = heard.unionByName(ends).select("app_id", (F.col("hour") + 1).alias("from"), following.alias("until")).where("until > from")
    return gaps.select("app_id", F.timestamp_seconds(F.col("from") * 3600).alias("silent_from"),
                       F.timestamp_seconds(F.col("until") * 3600).alias("silent_until"), (F.col("until") - F.col("from")).alias("silent_hours"))


def evidence_gaps(valid: DataFrame, audit_puts: DataFrame) -> DataFrame:
    """Application days with valid rows but no recorded output path of the metrics control."""
    written = valid.groupBy("event_date", "app_id").agg(F.max(landing_date("source_file")).alias("last_landing_date"))
    # Audit keys are date, control, application and run id; any run's evidence counts.
    proven = (audit_puts.where("family = 'proof' AND qualifier = 'hdfs_path'")
              .select(F.regexp_extract("row_key", "(?s)^(.*)#[^#]*$", 1).alias("proven")).distinct())
    key = F.concat(F.date_format("event_date", "yyyyMMdd"), F.lit("#daily_app_metrics#"), F.col("app_id"))
    return written.join(proven, key == F.col("proven"), "left_anti")
