"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import WORD, running_total, saved, table


def water_level(sources: DataFrame, total: float) -> float:
    """The words that a weight of 1 gets, once full sources have passed on their excess.

    ``sources`` has ``weight`` and ``most``, the words at which a source is full. Each round
    clamps the sources above their limit and raises the level for the others.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level > F.col("most")
        clamped, free = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                    F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not free:
            return float("inf")
        higher = (total - clamped) / free
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), share: float = 1.0,
                max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    Sources in code point order, NULL last, get ``weights`` in turn. A source is repeated ``max_epochs``
    times at most; what it can't give goes to the others by weight. Whole repetitions take every
    document; a rest takes seeded documents, the last of them a short one, so that a source comes
    close to its target. Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (words), ``source_size``,
    ``target``, ``repeats`` and ``taken`` (``repeats`` times ``size``) for each row of ``docs``. A document without
    words has size 0. No rows give no rows.
    """
    rows = saved(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
    ranked = running_total(sizes, "all", [F.col("source").asc_nulls_last()], F.lit(1), "mix-sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("before") % len(weights) + 1).cast("int"))
    sources = saved(ranked.select("source", F.col("before").alias("source_no"), "source_size", weight.alias("weight"),
                                  (F.col("source_size") * float(max_epochs)).alias("most")), "mix-weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least("most", F.col("weight") * water_level(sources, total * share))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (sources.select(F.col("source").alias("of_source"), "source_no", "source_size", target.alias("target"))
               .withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.col("whole")))
    joined = rows.join(targets, rows["source"].eqNullSafe(targets["of_source"])).drop("of_source")
    # Drawn documents come first, long before short, then the others, short before long: the cut falls among short ones.
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    joined = joined.withColumn("draw", draw).withColumn(
        "place", F.when(F.col("draw") < F.col("part"), -F.col("size")).otherwise(F.col("size")))
    order = [F.col("place"), F.col("draw"), F.col("doc_id"), F.col("text_hash")]
    drawn = running_total(joined, "source_no", order, F.col("size"), "mix-drawn")
    extra = F.col("before") + F.col("size") / 2 <= F.col("part") * F.col("source_size")
    repeats = F.col("whole") + F.when(extra & (F.col("part") > 0), 1).otherwise(0)
    return drawn.select("doc_id", "source", "text_hash", "size", "source_size", "target", repeats.alias("repeats"),
                        (repeats * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes from each document."""
    mix = mix_sources(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
