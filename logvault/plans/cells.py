"""Keyed-table reads and builds run over a folder of tables.

The put tables (``event_puts``, ``incident_puts``, ``audit_puts``) hold every put
ever made to the three keyed tables; reads resolve them into stored cells first.
Default arguments pick natural inputs from the data itself: the event rows that
incidents link to, the busiest application's key range, every open incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.model import APP_ATTRIBUTES, APPLICATION_EVENTS, AUDIT_INDEX, INCIDENTS, LakeLayout
from logvault.operators import cells as ops
from logvault.operators import indexes
from logvault.operators.rules import valid_logs
from logvault.plans.staging import table
from logvault.session import checkpoint_root, use_utc, workspace
from logvault.sinks.keyed import append_cells, append_new_rows, grow_request_index, read_cells

_REQUEST_INDEXES: dict = {}  # path and state of the events indexed, by working folder and tables

PUT_TABLES = {
    "application_events": ("event_puts", APPLICATION_EVENTS),
    "incidents": ("incident_puts", INCIDENTS),
    "audit_index": ("audit_puts", AUDIT_INDEX),
}


def puts(spark: SparkSession, tables_dir: str, keyed_table: str) -> DataFrame:
    return table(spark, tables_dir, PUT_TABLES[keyed_table][0])


def cells_retain_versions(spark: SparkSession, tables_dir: str, keyed_table: str = "incidents") -> DataFrame:
    name, spec = PUT_TABLES[keyed_table]
    return ops.retain_versions(table(spark, tables_dir, name), spec)


def midpoint_version(cells: DataFrame) -> int:
    row = cells.agg(F.min("version"), F.max("version")).first()
    return (row[0] + row[1]) // 2


def cells_put(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Store the incidents' puts older than ``version``, then upsert the rest as one batch."""
    all_puts = table(spark, tables_dir, "incident_puts")
    version = midpoint_version(all_puts) if version is None else version
    path = LakeLayout(workspace(spark, "keyed")).keyed_table("incidents")
    append_cells(ops.declared(all_puts.where(F.col("version") < version), INCIDENTS), path, INCIDENTS)
    append_cells(all_puts.where(F.col("version") >= version), path, INCIDENTS)
    return read_cells(spark, path, INCIDENTS)


def open_incidents(spark: SparkSession, tables_dir: str, base_path: str = "/lake", version: int = 1_768_608_000_000) -> DataFrame:
    """Incidents for applications and days with slow responses, stored in a new incidents table."""
    from logvault.plans.logs import valid_rows
    cells = indexes.incidents_of_slow_events(valid_rows(spark, tables_dir), table(spark, tables_dir, "app_reference"), base_path, version)
    path = LakeLayout(workspace(spark, "keyed")).keyed_table("incidents")
    append_new_rows(cells, path, INCIDENTS)
    return read_cells(spark, path, INCIDENTS)


def event_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_puts")


def linked_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event row keys that incidents link to (some of which do not exist)."""
    links = table(spark, tables_dir, "incident_puts").where(
        (F.col("family") == "links") & (F.col("qualifier") == "first_event_rowkey"))
    return links.select(F.col("value").alias("row_key")).distinct()


def get_rows(spark: SparkSession, tables_dir: str, keys=None) -> DataFrame:
    keys = linked_event_keys(spark, tables_dir) if keys is None else keys
    return ops.get_rows(event_cells(spark, tables_dir), keys, APPLICATION_EVENTS)


def get_family(spark: SparkSession, tables_dir: str, keys=None, family: str = "event") -> DataFrame:
    keys = linked_event_keys(spark, tables_dir) if keys is None else keys
    return ops.get_family(event_cells(spark, tables_dir), keys, family, APPLICATION_EVENTS)


def get_cell(spark: SparkSession, tables_dir: str, keys=None, column: str = "event:level") -> DataFrame:
    keys = linked_event_keys(spark, tables_dir) if keys is None else keys
    return ops.get_cell(event_cells(spark, tables_dir), keys, column, APPLICATION_EVENTS)


def get_versions(spark: SparkSession, tables_dir: str, keys=None, column: str = "state:status",
                 n: int = 10) -> DataFrame:
    incident = table(spark, tables_dir, "incident_puts")
    keys = incident.select("row_key").distinct() if keys is None else keys
    return ops.get_versions(incident, keys, column, n, INCIDENTS)


def scan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current cell in key order with its 1-based position."""
    from logvault.operators.ordering import with_position
    current = ops.current_cells(event_cells(spark, tables_dir), APPLICATION_EVENTS)
    ordered = current.orderBy(F.col("row_key").cast("binary"), F.col("family").cast("binary"),
                              F.col("qualifier").cast("binary"))
    return with_position(spark, ordered).select("position", *ops.CELL_COLUMNS)


def busiest_application_range(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Key range of the application with the most event rows: ['app#', 'app$')."""
    keys = event_cells(spark, tables_dir).select(ops.key_part(1).alias("app")).groupBy("app").count()
    app = keys.orderBy(F.desc("count"), "app").first()["app"]
    return f"{app}#", f"{app}$"


def scan_key_range(spark: SparkSession, tables_dir: str, start: str | None = None,
                   stop: str | None = None) -> DataFrame:
    if start is None and stop is None:
        start, stop = busiest_application_range(spark, tables_dir)
    return ops.scan(event_cells(spark, tables_dir), start=start, stop=stop, spec=APPLICATION_EVENTS)


def scan_prefix(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    if prefix is None:
        prefix = busiest_application_range(spark, tables_dir)[0]
    return ops.scan(event_cells(spark, tables_dir), prefix=prefix, spec=APPLICATION_EVENTS)


def scan_columns(spark: SparkSession, tables_dir: str, columns=("event:level", "tech:hdfs_path"),
                 start: str | None = None, stop: str | None = None) -> DataFrame:
    return ops.scan(event_cells(spark, tables_dir), start=start, stop=stop, columns=list(columns),
                    spec=APPLICATION_EVENTS)


def scan_value_filter(spark: SparkSession, tables_dir: str, column: str = "state:status",
                      value: str = "OPEN", filter_if_missing: bool = False) -> DataFrame:
    return ops.scan_value_filter(table(spark, tables_dir, "incident_puts"), column, value,
                                 filter_if_missing, INCIDENTS)


def scan_limit(spark: SparkSession, tables_dir: str, n: int = 100, start: str | None = None) -> DataFrame:
    return ops.scan_limit(event_cells(spark, tables_dir), n, start, APPLICATION_EVENTS)


def incident_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.incident_state(table(spark, tables_dir, "incident_puts"))


def incident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, errors, SLA breaches and worst latency of each incident's application while the incident lasted."""
    from logvault.operators.enrich import enrich_logs
    use_utc(spark)
    # One row an application, so that repeated lookup rows repeat no event; a breach of any copy's SLA is one.
    apps = table(spark, tables_dir, "app_reference").groupBy("app_id").agg(*(F.max(c).alias(c) for c in APP_ATTRIBUTES))
    sla = table(spark, tables_dir, "app_sla").groupBy("app_id").agg(
        F.min("max_response_time_ms").alias("max_response_time_ms"), F.max("sla_level").alias("sla_level"))
    valid = valid_logs(enrich_logs(table(spark, tables_dir, "app_logs"), apps, sla))
    return indexes.incident_impact(table(spark, tables_dir, "incident_puts"), valid)


def incident_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.incident_resolution_time(table(spark, tables_dir, "incident_puts"))


def audit_evidence_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.audit_evidence_index(table(spark, tables_dir, "audit_puts"))


def incident_first_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.incident_first_event(incident_state(spark, tables_dir), event_cells(spark, tables_dir))


def incidents_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexes.incidents_per_day(table(spark, tables_dir, "incident_puts"))


def rekey_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-id index, written range-partitioned and sorted by its key, read back."""
    path = LakeLayout(workspace(spark, "keyed")).keyed_table("application_events_by_request")
    grow_request_index(event_cells(spark, tables_dir), path)
    return spark.read.parquet(path)


def request_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session's stored request index, grown first if the events have changed since it was last read."""
    cells, key = event_cells(spark, tables_dir), (checkpoint_root(spark), tables_dir)
    state = tuple(cells.agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first())
    path, seen = _REQUEST_INDEXES.get(key, (None, None))
    path = path or LakeLayout(workspace(spark, "keyed")).keyed_table("application_events_by_request")
    if seen != state:
        grow_request_index(cells, path)
        _REQUEST_INDEXES[key] = path, state
    return spark.read.parquet(path)


def salted_scan(spark: SparkSession, tables_dir: str, buckets: int = 16, start: str | None = None,
                stop: str | None = None) -> DataFrame:
    """Store the events under salted keys, then answer a range scan across all salts."""
    if start is None and stop is None:
        start, stop = busiest_application_range(spark, tables_dir)
    stored = ops.retain_versions(event_cells(spark, tables_dir), APPLICATION_EVENTS)
    path = LakeLayout(workspace(spark, "keyed")).keyed_table("application_events_salted")
    salted = indexes.salted_cells(stored, buckets)
    salted.repartitionByRange("row_key").sortWithinPartitions("family", "row_key").write.partitionBy("family").parquet(path)
    return indexes.salted_scan(spark.read.parquet(path).select(*ops.CELL_COLUMNS), buckets, start, stop)


def event_index(spark: SparkSession, tables_dir: str, version: int = 1_768_608_000_000) -> DataFrame:
    """Valid log rows as application_events cells, written by family and sorted by key."""
    from logvault.plans.logs import enriched_rows
    cells = indexes.event_index(valid_logs(enriched_rows(spark, tables_dir)), version)
    path = LakeLayout(workspace(spark, "keyed")).keyed_table("application_events")
    (cells.repartitionByRange("row_key").sortWithinPartitions("family", "row_key")
     .write.partitionBy("family").parquet(path))
    return spark.read.parquet(path).select(*ops.CELL_COLUMNS)


def lookup_by_request(spark: SparkSession, tables_dir: str, request_ids: list[str] | None = None) -> DataFrame:
    """Event cells of the given requests (default: those that incidents link to), by the stored index."""
    if request_ids is None:
        asked = linked_event_keys(spark, tables_dir).select(F.get(F.split("row_key", "#", 4), F.lit(3)).alias("request_id"))
    else:
        asked = spark.createDataFrame([(r,) for r in request_ids], "request_id string")
    events = ops.declared(event_cells(spark, tables_dir), APPLICATION_EVENTS)
    return indexes.lookup_by_request(request_index(spark, tables_dir), events, asked)
