"""A lake of a few log rows, made up for the tests."""

from __future__ import annotations

from logvault.model import LakeLayout
from logvault.sinks import land_lookup, land_raw_logs

COLUMNS = "event_ts string, app_id string, env string, level string, status_code string, response_time_ms string, request_id string, message string, source_file string"


def land_events(spark, base, events):
    """Land rows of (team, landing day, event time, app_id, latency)."""
    rows = [(at, app, "prod", "INFO", "200", latency, f"req-{i}", "line one\nline two",
             f"/lake/raw/{team}/application_logs/year=2026/month=01/day={day}/a.csv") for i, (team, day, at, app, latency) in enumerate(events)]
    land_raw_logs(spark.createDataFrame(rows, COLUMNS), base)


def land_apps(spark, base, owners, most_ms=100):
    """Land both lookups: each application's owner, and one SLA for all."""
    layout = LakeLayout(base)
    apps = [(app, app.upper(), owner, "high", "cards") for app, owner in owners.items()]
    land_lookup(spark.createDataFrame(apps, "app_id string, app_name string, owner_team string, criticality string, business_domain string"),
                layout.app_reference_csv)
    land_lookup(spark.createDataFrame([(app, most_ms, "gold") for app in owners], "app_id string, max_response_time_ms int, sla_level string"),
                layout.app_sla_csv)
