"""Find exact copies of documents with counting quotient filters.

A quotient filter splits a fingerprint into a quotient, which names a run, and a
remainder, which is stored in the run in sorted order with its count. Two filters merge
without loss by merging their runs, so each task fills one over its own documents.
Only fingerprints counted more than once have their texts compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import ascii_lower, saved, table

RUNS = "run long, remainders binary, counts binary"
FILTER_ROWS = 1 << 21  # a task with more rows fills several filters


def _runs(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The filter's runs, given its entries in any order; equal entries are added up."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders, counts = quotients[order], remainders[order], counts[order]
    new = np.flatnonzero(np.r_[True, (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])])
    quotients, remainders, counts = quotients[new], remainders[new], np.add.reduceat(counts, new)
    edges = np.r_[np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]), len(quotients)]
    return pd.DataFrame({
        "run": quotients[edges[:-1]].astype(np.int64),
        "remainders": [remainders[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])],
        "counts": [counts[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])],
    })


def _fill(quotient_bits: int, filter_rows: int = FILTER_ROWS):
    shift = np.uint64(64 - quotient_bits)

    def filled(held: list[np.ndarray]) -> pd.DataFrame:
        prints = np.concatenate(held).view(np.uint64)
        return _runs(prints >> shift, prints & ((np.uint64(1) << shift) - np.uint64(1)), np.ones(len(prints), np.int64))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            if len(batch):
                held.append(batch["fingerprint"].to_numpy(np.int64))
            if sum(map(len, held)) >= filter_rows:
                yield filled(held)
                held = []
        if held:
            yield filled(held)
    return fill


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    remainders = np.frombuffer(b"".join(runs["remainders"]), np.uint64)
    return _runs(np.full(len(remainders), runs["run"].iloc[0]), remainders,
                 np.frombuffer(b"".join(runs["counts"]), np.int64))


def _repeated(quotient_bits: int):
    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift = np.uint64(64 - quotient_bits)
        for batch in batches:
            for run, remainders, counts in batch.itertuples(index=False):
                often = np.frombuffer(remainders, np.uint64)[np.frombuffer(counts, np.int64) > 1]
                yield pd.DataFrame({"fingerprint": ((np.uint64(run) << shift) | often).view(np.int64)})
    return repeated


def repeated_fingerprints(prints: DataFrame, run_size: int = 4096) -> DataFrame:
    """Fingerprints (column ``fingerprint``, 64 bits) that occur more than once.

    The number of runs follows the number of rows, so a run holds about ``run_size``
    different fingerprints at any scale.
    """
    rows = prints.count()
    bits = max(1, (rows // run_size).bit_length())
    runs = prints.mapInPandas(_fill(bits), RUNS)
    return (runs.groupBy("run").applyInPandas(_merge, RUNS)
            .mapInPandas(_repeated(bits), "fingerprint long"))


def find_copies(docs: DataFrame) -> DataFrame:
    """For each document, the copy that stays and the size of its group.

    Texts are equal if they are the same after lower-casing A-Z; a NULL text is empty.
    Of equal texts the row with the largest ``doc_id`` stays. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``. A repeated row counts
    in its group's size, and all rows with the ``doc_id`` that stays are kept. A row without ``doc_id``
    stays only where no copy has one. No rows give no rows.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    digests = saved(texts.select("doc_id", "fingerprint", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")),
                    "copies-digests")
    again = saved(repeated_fingerprints(digests.select("fingerprint")), "copies-repeated")
    # Grouping by the text itself compares bytes; copies are combined before the shuffle.
    groups = (texts.join(again, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among the documents."""
    return find_copies(table(spark, tables_dir, "documents"))
