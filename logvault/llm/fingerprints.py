"""Link documents whose SimHash fingerprints almost agree, by comparing tiles of fingerprints.

Different fingerprints are sorted by how many bits are set in each of their quarters and packed into
tiles. Two fingerprints differ in at least as many bits as these counts do, so most pairs of tiles
need no look; the others are compared whole with exclusive-or and bit counts. The comparison is exact.
Its work still grows with the square of the number of different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from logvault.llm.common import saved, small_side, table
from logvault.llm.components import components

SEED = 42
TILE = 512
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_each: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included, A-Z in lower case; 0 without words.

    A text with fewer words is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()  # splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    each = min(words_each, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][:len(words) - each + 1].tolist()
    ends = ends[each - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = [xxh64_intdigest(joined[s:e], SEED)
                  for s, e in zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(text: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in text], np.uint64).view(np.int64))


def _quarter_counts(bits: str) -> list[Column]:
    """How many bits are set in each quarter of a fingerprint."""
    return [F.bit_count(F.col(bits).bitwiseAND(F.lit(0xFFFF << k if k < 48 else -(1 << 48)))) for k in (0, 16, 32, 48)]


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's fingerprints, sorted by their quarters' counts, as one row."""
    parts = [(int(batch["block"].iloc[0]), batch["bits"].to_numpy(np.int64)) for batch in batches if len(batch)]
    if parts:
        bits = np.concatenate([b for _, b in parts])
        counts = np.bitwise_count(bits.view(np.uint16).reshape(-1, 4))
        order = np.lexsort(counts.T[::-1])
        totals = counts.sum(axis=1)
        yield pd.DataFrame({"block": [parts[0][0]], "least": [int(totals.min())], "most": [int(totals.max())],
                            "packed": [bits[order].tobytes()]})


def _tiles(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest counts of each tile's quarters."""
    counts = np.bitwise_count(bits.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    starts = np.arange(0, len(bits), TILE)
    return np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of the members ``a`` and ``b``, pair by pair; ``group`` holds each member's first known fellow."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group[:] = group[group]


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that connect all that are linked within ``radius`` bits between two sorted blocks (or within one)."""
    bits = left if right is None else np.r_[left, right]
    other, offset = (left, 0) if right is None else (right, len(left))
    group = np.arange(len(bits))
    (low_a, high_a), (low_b, high_b) = _tiles(left), _tiles(other)
    for i in range(len(low_a)):
        gap = np.maximum(np.maximum(low_a[i] - high_b, low_b - high_a[i]), 0).sum(axis=1)
        for j in np.flatnonzero(gap <= radius):
            if right is None and j < i:
                continue
            x, y = left[i * TILE:(i + 1) * TILE], other[j * TILE:(j + 1) * TILE]
            a, b = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
            if len(a):
                _join_groups(group, a + i * TILE, b + j * TILE + offset)
    moved = np.flatnonzero(group != np.arange(len(bits)))
    return bits[moved], bits[group[moved]]


def link_fingerprints(bits: DataFrame, radius: int = 4, block_rows: int = 32_768) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints (column ``bits``, no value twice) within ``radius`` bits.

    Only as many links leave a task as it has fingerprints, however dense a group is.
    """
    blocks = max(1, -(-bits.count() // block_rows))
    packed = saved(bits.repartitionByRange(blocks, *_quarter_counts("bits"), "bits").select(F.spark_partition_id().alias("block"), "bits")
                   .mapInPandas(_packed, "block int, least int, most int, packed binary"), "simhash-blocks")
    sizes = packed.select("block", "least", "most", (F.length("packed") / 8).alias("rows"))
    last = packed.agg(F.max("block")).first()[0]
    later = sizes.select(F.col("block").alias("a"), F.col("least").alias("least_a"), F.col("most").alias("most_a"), F.col("rows").alias("rows_a"),
                         F.explode(F.sequence("block", F.lit(last).cast("int"))).alias("block"))
    pairs = saved(later.join(sizes, "block").where((F.col("least") - F.col("most_a") <= radius) & (F.col("least_a") - F.col("most") <= radius))
                  .select("a", F.col("block").alias("b"), (F.col("rows_a") * F.col("rows")).alias("compared")), "simhash-pairs")
    left, right = (packed.select(F.col("block").alias(s), F.col("packed").alias(f"packed_{s}")) for s in "ab")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [linked(np.frombuffer(x, np.int64), None if a == b else np.frombuffer(y, np.int64), radius)
                     for a, b, x, y in batch[["a", "b", "packed_a", "packed_b"]].itertuples(index=False)]
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    # Full blocks are much work for few bytes, so each such pair gets a task of its own; smaller ones share tasks.
    compared = pairs.agg(F.sum("compared")).first()[0] or 0
    both = pairs.join(left, "a").join(right, "b").repartition(max(1, round(compared / block_rows ** 2)), "a", "b")
    return both.mapInPandas(compare, "a long, b long")


def similar_fingerprints(docs: DataFrame, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    Rows are linked if the fingerprints of their ``text`` differ in ``radius`` bits at most. ``component_id`` is the smallest
    ``doc_id`` reachable by links, NULL if no row there has one. NULL and blank texts have the fingerprint zero and are
    linked like any other. Repeated rows come back as often as they stand in ``docs``. No rows give no rows.
    """
    rows = saved(docs.select("doc_id", _fingerprints("text").alias("bits")), "simhash-rows")
    bits = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-bits")
    parts = components(saved(link_fingerprints(bits.select("bits"), radius), "simhash-links"))
    placed = saved(bits.join(parts, bits["bits"] == parts["id"], "left").select("bits", "first", F.coalesce("component", "bits").alias("component")),
                   "simhash-components")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = saved(placed.join(smallest, "component").select("bits", "component_id"), "simhash-found")
    return rows.join(small_side(found), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints."""
    return similar_fingerprints(table(spark, tables_dir, "documents"))
