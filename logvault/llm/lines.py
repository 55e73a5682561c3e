"""Drop lines that many documents share: menus, notices, licence headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import ASCII_SPACE, ascii_lower, saved, table


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    Lines are compared trimmed of ASCII white space and with A-Z in lower case; shorter
    ones than ``min_chars`` always stay. The document with the largest ``doc_id`` that
    holds a line keeps it. Returns ``doc_id``, ``text`` (what is left), ``n_lines`` (before)
    and ``n_dropped``, one row for each row of ``docs``; other columns are ignored.

    A NULL or empty text is one empty line. A repeated row counts as one document and
    each copy is returned. A row without ``doc_id`` doesn't count as a document, but
    loses the lines that enough others hold. No rows give no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.withColumn("text_hash", F.xxhash64("text"))
    lines = (rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
             .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
             .where(F.length("line") >= min_chars)
             .withColumn("line", ascii_lower(F.col("line")))
             # Two hashes with different seeds make a 128-bit key.
             .select("doc_id", "text_hash", "position", F.xxhash64("line").alias("h1"),
                     F.xxhash64(F.lit(1), "line").alias("h2")))
    shared = saved(lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
                   .groupBy("h1", "h2").agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "lines-shared")
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"))
               .agg(F.collect_set("position").alias("dropped")))
    at = rows["doc_id"].eqNullSafe(dropped["in_doc"]) & (rows["text_hash"] == dropped["in_text"])
    split = rows.join(dropped, at, "left").select("doc_id", F.split("text", "\n", -1).alias("lines"), "dropped", "text")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return split.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document before and after, with a digest of the text that stays."""
    kept = drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
