"""Score documents with an n-gram language model of the whole corpus (stupid backoff).

A word is as likely as its share among the words that follow the same context. Where the n-gram is
too rare, the context loses its first word and the score a constant factor.

Documents are dealt into blocks of a few megabytes. Each block lists its different n-grams once, sorted by hash, with how often
it has them. The lists are cut at fixed hashes, so that every part of the count table meets
its n-grams from all blocks, and each block gets back the counts of its own, in the same order. However
frequent an n-gram is, it travels once for each block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logvault.llm.common import saved, table

FACTOR = np.uint64(0x9E3779B97F4A7C15)
HASH_BITS = 56
BLOCK_BYTES = 8_000_000


def gram_hashes(text: str | None, order: int) -> np.ndarray:
    """For each word a column: hashes of the n-grams that end there, 1 to ``order`` words long.

    Longer n-grams than the words so far have hash 0.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros((order, len(words)), np.uint64)
    for n in range(1, min(order, len(words)) + 1):
        total = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            total = (total ^ (total >> np.uint64(29))) * FACTOR + hashes[k:len(hashes) - n + 1 + k]
        grams[n - 1, n - 1:] = (total ^ (total >> np.uint64(32))) * FACTOR >> np.uint64(64 - HASH_BITS)
    return grams


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by place value: high bytes that are mostly zero take no room."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _listed(order: int, parts: int):
    """A block's different n-grams and their counts, cut into ``parts`` ranges of hashes."""
    edges = np.array([(k << HASH_BITS) // parts for k in range(parts + 1)], np.uint64)

    def run(docs: pd.DataFrame) -> pd.DataFrame:
        grams, times = np.unique(np.concatenate([gram_hashes(t, order).ravel() for t in docs["text"]]), return_counts=True)
        cuts = np.searchsorted(grams, edges)
        rows = [(docs["block"].iat[0], k, pack(np.diff(grams[a:b], prepend=np.uint64(0))), pack(times[a:b]))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pd.DataFrame(rows, columns=["block", "part", "grams", "times"])
    return run


def _counted(lists: pd.DataFrame) -> pd.DataFrame:
    """Counts over all blocks, for each block in the order of its own n-grams."""
    grams = [np.cumsum(unpack(g), dtype=np.uint64) for g in lists["grams"]]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(at, np.concatenate([unpack(t) for t in lists["times"]]))[at]
    counts = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
    return pd.DataFrame({"block": lists["block"], "part": lists["part"], "counts": [pack(c) for c in counts]})


def _scored(order: int, min_times: int, backoff: float):
    """Each document's sum of log scores; words scored alone (``n_alone``) still lack the size of the corpus."""
    def run(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        each = [gram_hashes(t, order) for t in docs["text"]]
        sizes = np.array([g.shape[1] for g in each])
        grams = np.concatenate(each, axis=1)
        own, at = np.unique(grams, return_inverse=True)
        total = np.concatenate([np.empty(0, np.uint64), *map(unpack, counts.sort_values("part")["counts"])])
        if len(own) != len(total):
            raise ValueError("a block's documents changed between counting and scoring")
        times = np.where(grams > 0, total[at.reshape(grams.shape)], 0).astype(float)
        scores, waiting = np.zeros(grams.shape[1]), np.ones(grams.shape[1], bool)
        for n in range(order, 1, -1):
            found = np.flatnonzero(waiting & (times[n - 1] >= min_times) & (grams[n - 1] > 0))
            scores[found] = np.log(times[n - 1, found] / times[n - 2, found - 1]) + (order - n) * math.log(backoff)
            waiting[found] = False
        scores[waiting] = np.log(times[0, waiting]) + (order - 1) * math.log(backoff)
        doc = np.repeat(np.arange(len(docs)), sizes)
        return pd.DataFrame({"doc_id": docs["doc_id"], "text_hash": docs["text_hash"], "n_words": sizes,
                             "n_alone": np.bincount(doc, waiting, len(docs)).astype(np.int64),
                             "total": np.bincount(doc, scores, len(docs))})
    return run


def score_fluency(docs: DataFrame, order: int = 3, min_times: int = 2, backoff: float = 0.4) -> DataFrame:
    """Mean log score per word of each document under a model of all documents.

    Returns ``doc_id``, ``text_hash``, ``n_words`` and ``log_score`` for each row of ``docs``. Words are separated by ASCII white
    space, A-Z in lower case. An n-gram counts if the corpus has it ``min_times`` or more, else its last words do,
    at ``backoff`` times the score. A document without words, also a NULL text, has a NULL score. Repeated rows count each
    time in the model and get the same score. No rows give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(8, -(-size // BLOCK_BYTES))
    # The partition's number spreads rows that are equal in every column.
    dealt = rows.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash", F.spark_partition_id()), F.lit(blocks)))
    lists = dealt.groupBy("block").applyInPandas(_listed(order, blocks), "block long, part long, grams binary, times binary")
    counts = lists.groupBy("part").applyInPandas(_counted, "block long, part long, counts binary")
    scored = saved(dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        _scored(order, min_times, backoff), "doc_id string, text_hash long, n_words long, n_alone long, total double"), "fluency-scores")
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    score = (F.col("total") - F.col("n_alone") * math.log(max(words, 1))) / F.col("n_words")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text_hash", "n_words",
                         F.when(F.col("n_words") > 0, score).alias("log_score"))


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fluency of every document."""
    return score_fluency(table(spark, tables_dir, "documents")).select("doc_id", "n_words", "log_score")
