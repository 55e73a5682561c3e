"""Typing and enrichment of raw log rows.

A raw log row holds eight text fields and the path of its file. Enrichment types
the numbers and the time, adds lineage, flags and a latency bucket, then adds the
application's registry attributes and its SLA, keeping rows without a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.functions import iso_timestamp, source_team, strict_int, utc_date, utc_hour
from logvault.model import APP_ATTRIBUTES, ENRICHED_COLUMNS, SLA_ATTRIBUTES
from logvault.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, lookup_join

# Latency bucket bounds in milliseconds: below FAST is 'fast', below MEDIUM is
# 'medium', anything else (NULL included) is 'slow'.
FAST_BELOW_MS = 300
MEDIUM_BELOW_MS = 1000


def latency_bucket(latency: Column, fast_below: int = FAST_BELOW_MS,
                   medium_below: int = MEDIUM_BELOW_MS) -> Column:
    return (F.when(latency < fast_below, "fast")
            .when(latency < medium_below, "medium")
            .otherwise("slow"))


def type_log_fields(logs: DataFrame) -> DataFrame:
    """Type status and latency strictly; text columns stay as they are."""
    return logs.withColumns({
        "status_code": strict_int("status_code"),
        "response_time_ms": strict_int("response_time_ms"),
    })


def derive_fields(logs: DataFrame) -> DataFrame:
    """Add lineage, UTC time fields, level flags and the latency bucket."""
    ts = iso_timestamp("event_ts")
    return (logs
            .withColumn("source_team", source_team("source_file"))
            .withColumn("event_timestamp", ts)
            .withColumns({
                "event_date": utc_date("event_timestamp"),
                "event_hour": utc_hour("event_timestamp"),
                "is_error": F.col("level") == "ERROR",
                "is_warning": F.col("level") == "WARN",
                "latency_bucket": latency_bucket(F.col("response_time_ms")),
            }))


def join_referentials(logs: DataFrame, apps: DataFrame, sla: DataFrame,
                      broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Add application attributes and SLA, then ``sla_breached`` (strict, NULL without SLA)."""
    joined = lookup_join(logs, apps, "app_id", APP_ATTRIBUTES, broadcast_max_rows)
    joined = lookup_join(joined, sla, "app_id", SLA_ATTRIBUTES, broadcast_max_rows)
    return joined.withColumn("sla_breached", F.col("response_time_ms") > F.col("max_response_time_ms"))


def enrich_logs(logs: DataFrame, apps: DataFrame, sla: DataFrame,
                broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Raw rows (eight text columns and ``source_file``) to enriched rows."""
    typed = derive_fields(type_log_fields(logs))
    return join_referentials(typed, apps, sla, broadcast_max_rows).select(*ENRICHED_COLUMNS)
