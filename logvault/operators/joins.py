"""Lookup joins whose broadcast is bounded by a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups above this many rows are joined with a shuffle instead of a broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven under the bound.

    ``max_rows=None`` disables the hint; adaptive execution may still choose a
    broadcast at run time from the measured size.
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def lookup_join(left: DataFrame, lookup: DataFrame, key: str, columns: list[str],
                max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Left equi-join adding ``columns`` of ``lookup``; each matching copy gives a row."""
    right = lookup.select(F.col(key).alias(f"__{key}"), *columns)
    right = bounded_broadcast(right, max_rows)
    joined = left.join(right, left[key] == right[f"__{key}"], "left")
    return joined.drop(f"__{key}")


def duplicated_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once (NULL keys never match and are ignored)."""
    return (lookup.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1))


class LookupNotUniqueError(ValueError):
    """A lookup repeats an application id, which would duplicate log rows in the join."""


def check_lookups_unique(apps: DataFrame, sla: DataFrame) -> None:
    for name, lookup in (("app_reference", apps), ("app_sla", sla)):
        dups = [r["app_id"] for r in duplicated_keys(lookup, "app_id").limit(5).collect()]
        if dups:
            raise LookupNotUniqueError(f"{name} repeats app_id values, for example {dups}")
