"""Schemas, lake layout and keyed-table specifications.

The lake has four zones under one base path: ``raw`` (files exactly as the teams
deposit them), ``archive`` (long-term compact copies), ``processed`` (published
results) and ``audit`` (evidence of what ran and what was rejected).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column order of a team log file; every field is read as text and typed later.
LOG_COLUMNS = [
    "event_ts",
    "app_id",
    "env",
    "level",
    "status_code",
    "response_time_ms",
    "request_id",
    "message",
]

RAW_LOG_SCHEMA = StructType([StructField(c, StringType()) for c in LOG_COLUMNS])

APP_REFERENCE_SCHEMA = StructType(
    [
        StructField("app_id", StringType()),
        StructField("app_name", StringType()),
        StructField("owner_team", StringType()),
        StructField("criticality", StringType()),
        StructField("business_domain", StringType()),
    ]
)

APP_SLA_SCHEMA = StructType(
    [
        StructField("app_id", StringType()),
        StructField("max_response_time_ms", IntegerType()),
        StructField("sla_level", StringType()),
    ]
)

APP_ATTRIBUTES = ["app_name", "owner_team", "criticality", "business_domain"]
SLA_ATTRIBUTES = ["max_response_time_ms", "sla_level"]

# Columns of an enriched log row, in output order.
ENRICHED_COLUMNS = [
    "event_ts",
    "app_id",
    "env",
    "level",
    "status_code",
    "response_time_ms",
    "request_id",
    "message",
    "source_file",
    "source_team",
    "event_timestamp",
    "event_date",
    "event_hour",
    "is_error",
    "is_warning",
    "latency_bucket",
    *APP_ATTRIBUTES,
    *SLA_ATTRIBUTES,
    "sla_breached",
]

APP_METRICS_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("app_id", StringType()),
        StructField("app_name", StringType()),
        StructField("owner_team", StringType()),
        StructField("criticality", StringType()),
        StructField("business_domain", StringType()),
        StructField("event_count", LongType()),
        StructField("error_count", LongType()),
        StructField("warning_count", LongType()),
        StructField("avg_response_time_ms", DoubleType()),
        StructField("max_response_time_ms", IntegerType()),
        StructField("sla_breach_count", LongType()),
        StructField("error_rate", DoubleType()),
    ]
)

ENRICHED_SCHEMA = StructType(
    [
        *[StructField(c, StringType()) for c in LOG_COLUMNS[:4]],
        StructField("status_code", IntegerType()),
        StructField("response_time_ms", IntegerType()),
        StructField("request_id", StringType()),
        StructField("message", StringType()),
        StructField("source_file", StringType()),
        StructField("source_team", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("event_date", DateType()),
        StructField("event_hour", IntegerType()),
        StructField("is_error", BooleanType()),
        StructField("is_warning", BooleanType()),
        StructField("latency_bucket", StringType()),
        *[StructField(c, StringType()) for c in APP_ATTRIBUTES],
        StructField("max_response_time_ms", IntegerType()),
        StructField("sla_level", StringType()),
        StructField("sla_breached", BooleanType()),
    ]
)

OUTPUT_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class LakeLayout:
    """Paths of the lake's zones and datasets under one base path."""

    base: str

    def _join(self, *parts: str) -> str:
        return "/".join([self.base.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self._join("raw")

    def raw_team_logs(self, team: str) -> str:
        return self._join("raw", team, "application_logs")

    def raw_day_glob(self, year: str, month: str, day: str) -> str:
        """Every team's files of one landing day."""
        return self._join("raw", "*", "application_logs", f"year={year}", f"month={month}", f"day={day}", "*")

    @property
    def referentials(self) -> str:
        return self._join("raw", "referentials")

    @property
    def app_reference_csv(self) -> str:
        return self._join("raw", "referentials", "app_reference.csv")

    @property
    def app_sla_csv(self) -> str:
        return self._join("raw", "referentials", "app_sla.csv")

    def events(self, fmt: str) -> str:
        return self._join("processed", "logs", f"events_{fmt}")

    def app_metrics(self, fmt: str) -> str:
        return self._join("processed", "logs", f"daily_app_metrics_{fmt}")

    def team_metrics(self, fmt: str) -> str:
        return self._join("audit", "spark", f"daily_team_metrics_{fmt}")

    def rejects(self, fmt: str) -> str:
        return self._join("audit", "spark", f"rejected_logs_{fmt}")

    @property
    def archive_logs(self) -> str:
        return self._join("archive", "application_logs")

    @property
    def archive_index(self) -> str:
        return self._join("archive", "file_index")

    @property
    def audit_checks(self) -> str:
        return self._join("audit", "hive", "checks")

    @property
    def quality_reports(self) -> str:
        return self._join("audit", "quality", "reports")

    @property
    def manifests(self) -> str:
        return self._join("audit", "manifests")

    @property
    def fingerprints(self) -> str:
        return self._join("audit", "fingerprints")

    def keyed_table(self, name: str) -> str:
        return self._join("processed", "keyed", name)


@dataclass(frozen=True)
class KeyedTableSpec:
    """A keyed, versioned table: its name and how many versions each family keeps."""

    name: str
    families: dict

    def cap(self, family: str) -> int:
        return self.families[family]


# Families of each keyed table with the number of versions each keeps.
APPLICATION_EVENTS = KeyedTableSpec("application_events", {"event": 1, "tech": 1, "audit": 3})
INCIDENTS = KeyedTableSpec("incidents", {"identity": 1, "state": 5, "links": 1, "audit": 5})
AUDIT_INDEX = KeyedTableSpec("audit_index", {"proof": 1, "quality": 3, "lineage": 1})

CELL_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version", LongType()),
        StructField("value", StringType()),
    ]
)
