"""Keyed, versioned tables stored as cells.

A cell is ``(row_key, family, qualifier)``; each put adds a ``version`` (epoch
milliseconds) with a text ``value``. A family keeps only its newest N versions.
Keys and values compare as bytes (Spark's default string order), never as numbers.
Puts of one cell with equal version are one version whose value is the greatest;
identical puts count once.

Everything is a bulk DataFrame operation. Key predicates are applied before
version resolution, so they reach the Parquet scan; value predicates only ever
look at resolved (newest) values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvault.model import KeyedTableSpec

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
# Key sets up to this size are broadcast to the scan's tasks.
SMALL_KEY_SET = 100_000


class UndeclaredFamilyError(ValueError):
    """A put names a column family the table does not declare."""


def family_cap(spec: KeyedTableSpec, family: Column | None = None) -> Column:
    """Versions kept by each row's family, NULL for an undeclared family."""
    family = family if family is not None else F.col("family")
    caps = F.create_map(*[x for name, n in spec.families.items() for x in (F.lit(name), F.lit(n))])
    return caps[family]


def declared(cells: DataFrame, spec: KeyedTableSpec) -> DataFrame:
    return cells.where(F.col("family").isin(list(spec.families)))


def retain_versions(puts: DataFrame, spec: KeyedTableSpec) -> DataFrame:
    """The stored cells: for each cell its newest versions, as many as its family keeps.

    Repeated puts of one version are first combined to its greatest value, before any shuffle; then
    each task keeps only the versions that can still count.
    """
    versions = declared(puts, spec).groupBy(*CELL, "version").agg(F.max("value").alias("value"))
    newest = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("version")))
    return (versions.withColumn("__rank", newest)
            .where((F.col("__rank") <= max(spec.families.values())) & (F.col("__rank") <= family_cap(spec)))
            .select(*CELL_COLUMNS))


def current_cells(cells: DataFrame, spec: KeyedTableSpec | None = None) -> DataFrame:
    """Newest version of every cell with that version's greatest value.

    ``max`` of the (version, value) pair is an ordinary aggregate, so partial
    aggregation runs before the shuffle and no cell's history is gathered whole.
    """
    if spec is not None:
        cells = declared(cells, spec)
    newest = F.max(F.struct("version", "value")).alias("__v")
    return (cells.groupBy(*CELL).agg(newest)
            .select(*CELL, F.col("__v.version").alias("version"), F.col("__v.value").alias("value")))


def check_families(batch: DataFrame, spec: KeyedTableSpec) -> None:
    bad = [r[0] for r in batch.where(~F.col("family").isin(list(spec.families)) | F.col("family").isNull())
           .select("family").distinct().limit(5).collect()]
    if bad:
        raise UndeclaredFamilyError(f"{spec.name} declares {sorted(spec.families)}, batch names {bad}")


def put_cells(store: DataFrame, batch: DataFrame, spec: KeyedTableSpec) -> DataFrame:
    """Upsert a batch into stored cells; a batch with an undeclared family is refused whole."""
    check_families(batch, spec)
    return retain_versions(store.select(*CELL_COLUMNS).unionByName(batch.select(*CELL_COLUMNS)), spec)


def key_in_range(start: str | None = None, stop: str | None = None) -> Column:
    """start <= row_key < stop by bytes; either bound may be open."""
    conds = []
    if start is not None:
        conds.append(F.col("row_key") >= F.lit(start))
    if stop is not None:
        conds.append(F.col("row_key") < F.lit(stop))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def with_keys(cells: DataFrame, keys) -> DataFrame:
    """Cells of the given keys: a list (pushed to the scan) or a DataFrame of ``row_key``."""
    if isinstance(keys, DataFrame):
        return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return cells.where(F.col("row_key").isin(list(keys)))


def get_rows(cells: DataFrame, keys, spec: KeyedTableSpec | None = None) -> DataFrame:
    return current_cells(with_keys(cells, keys), spec)


def get_family(cells: DataFrame, keys, family: str, spec: KeyedTableSpec) -> DataFrame:
    if family not in spec.families:
        raise UndeclaredFamilyError(f"{spec.name} has no family {family!r}")
    return current_cells(with_keys(cells, keys).where(F.col("family") == family), spec)


def split_column(column: str) -> tuple[str, str]:
    family, sep, qualifier = column.partition(":")
    if not sep:
        raise ValueError(f"column must be family:qualifier, got {column!r}")
    return family, qualifier


def only_columns(cells: DataFrame, columns) -> DataFrame:
    pairs = [split_column(c) for c in columns]
    cond = reduce(lambda a, b: a | b,
                  [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in pairs], F.lit(False))
    return cells.where(cond)


def get_cell(cells: DataFrame, keys, column: str, spec: KeyedTableSpec | None = None) -> DataFrame:
    return get_rows(only_columns(cells, [column]), keys, spec).select("row_key", "version", "value")


def get_versions(cells: DataFrame, keys, column: str, n: int, spec: KeyedTableSpec) -> DataFrame:
    """Up to ``n`` retained versions of one column, newest first; never beyond the family's cap."""
    if n < 1:
        raise ValueError("n must be at least 1")
    family, _ = split_column(column)
    if family not in spec.families:
        raise UndeclaredFamilyError(f"{spec.name} has no family {family!r}")
    retained = retain_versions(only_columns(with_keys(cells, keys), [column]), spec)
    rank = F.row_number().over(Window.partitionBy("row_key").orderBy(F.desc("version")))
    limit = min(n, spec.cap(family))
    return (retained.withColumn("rank", rank.cast("int")).where(F.col("rank") <= limit)
            .select("row_key", "rank", "version", "value"))


def scan(cells: DataFrame, start: str | None = None, stop: str | None = None, prefix: str | None = None,
         columns=None, spec: KeyedTableSpec | None = None) -> DataFrame:
    """Current cells of rows in a key range and/or with a key prefix, optionally some columns."""
    selected = cells.where(key_in_range(start, stop))
    if prefix:
        selected = selected.where(F.col("row_key").startswith(prefix))
    if columns is not None:
        selected = only_columns(selected, columns)
    return current_cells(selected, spec)


def scan_value_filter(cells: DataFrame, column: str, value: str, filter_if_missing: bool = False,
                      spec: KeyedTableSpec | None = None) -> DataFrame:
    """Whole rows whose newest value of ``column`` equals ``value`` exactly.

    A row lacking the column passes unless ``filter_if_missing``. Only the newest
    version is tested, so an old matching version never lets a row through.
    """
    current = current_cells(cells, spec)
    family, qualifier = split_column(column)
    tested = current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if filter_if_missing:
        passing = tested.where(F.col("value") == F.lit(value)).select("row_key")
        return current.join(passing, "row_key", "left_semi")
    failing = tested.where(F.col("value") != F.lit(value)).select("row_key")
    return current.join(failing, "row_key", "left_anti")


def scan_limit(cells: DataFrame, n: int, start: str | None = None,
               spec: KeyedTableSpec | None = None) -> DataFrame:
    """All current cells of the first ``n`` row keys at or after ``start``.

    Only ``n`` keys are kept from a top-n over distinct keys, so the semi-join
    side is bounded by ``n`` and broadcast.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    selected = cells.where(key_in_range(start, None))
    if spec is not None:
        selected = declared(selected, spec)
    keys = selected.select("row_key").distinct().orderBy("row_key").limit(n)
    keys = F.broadcast(keys) if n <= SMALL_KEY_SET else keys
    return current_cells(selected.join(keys, "row_key", "left_semi"), spec)


def key_part(i: int, key: str = "row_key") -> Column:
    """The i-th (1-based) '#'-separated part of a row key."""
    return F.split_part(F.col(key), F.lit("#"), F.lit(i))


def pivot_newest(current: DataFrame, columns: dict) -> DataFrame:
    """One row per key with chosen columns' newest values (conditional aggregation).

    ``columns`` maps an output name to ``family:qualifier``.
    """
    aggs = []
    for name, col in columns.items():
        family, qualifier = split_column(col)
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.struct("version", "value")))["value"].alias(name))
    return current.groupBy("row_key").agg(*aggs, F.max("version").alias("updated_at_ms"))
