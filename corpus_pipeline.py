"""From raw documents to sharded training data, in five stages.

Each stage takes what the one before it kept, written as Parquet, and returns documents;
the last adds where each document goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import saved, table
from logvault.llm.leaks import find_leaks
from logvault.llm.mixing import mix_sources
from logvault.llm.near import near_copies
from logvault.llm.shards import assign_shards
from logvault.llm.toxicity import score_toxicity

MAX_TOXICITY = 0.3
SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less likely toxic than ``MAX_TOXICITY``."""
    names = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    scored = score_toxicity(docs.withColumnsRenamed(names), table(spark, tables_dir, "labels"))
    return scored.where(F.col("toxicity") < MAX_TOXICITY).drop("toxicity").toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id only if all are."""
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)  # greater than any id
    key = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    groups = near_copies(docs.select(key.alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, key == others["other"], "left_anti")


def _same_row(docs: DataFrame, decided: DataFrame) -> Column:
    """Whether an operator decided this for a row: its id and text agree."""
    return docs["doc_id"].eqNullSafe(decided["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(decided["text_hash"])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = find_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id", "text_hash").distinct()
    return docs.join(leaks, _same_row(docs, leaks), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    repeats = mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "text_hash", "repeats").where("repeats > 0").distinct()
    copies = repeats.select("doc_id", "text_hash", F.explode(F.expr("sequence(1, repeats)")))
    return docs.alias("docs").join(copies, _same_row(docs, copies)).select("docs.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it, instead of any such columns that they had."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).drop("shard", "slot")
    places = assign_shards(docs.select("doc_id", "text"), SHARDS).select("doc_id", "text_hash", "shard", "slot")
    once = docs.dropDuplicates(["doc_id", "text"])  # copies have a place each
    return once.alias("docs").join(places, _same_row(once, places)).select("docs.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
