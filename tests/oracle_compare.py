"""Comparing a Spark query's rows with a DuckDB statement's rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["app_logs", "app_reference", "app_sla", "event_puts", "incident_puts", "audit_puts", "audit_checks",
          "log_text", "lake_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def differences(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    if spark_rows == sql_rows:
        return []
    a, b = list(spark_rows), list(sql_rows)
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return [f"spark rows {len(a)} vs sql rows {len(b)}", f"only in spark: {only_a}", f"only in sql: {only_b}"]
