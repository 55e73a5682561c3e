"""Word counts and user map/reduce steps over the raw log text (``log_text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.operators import text as ops
from logvault.operators import usercode
from logvault.plans.staging import table
from logvault.session import workspace
from logvault.sinks import write_text_pairs
from logvault.usercode import WORDCOUNT_MAPPER, WORDCOUNT_REDUCER


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_text").select("value")


def parse_pairs(text_lines: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """'key<TAB>value' lines back into columns (the value read as BIGINT)."""
    return text_lines.select(F.split_part("value", F.lit("\t"), F.lit(1)).alias(key),
                             F.split_part("value", F.lit("\t"), F.lit(2)).cast("long").alias(value))


def with_key(text_lines: DataFrame) -> DataFrame:
    """'key<TAB>value' lines with their key beside them."""
    return text_lines.select(F.split_part("value", F.lit("\t"), F.lit(1)).alias("key"), "value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ASCII-white-space separated words, written as Parquet (replacing) and read back."""
    path = workspace(spark, "word-count")
    ops.word_count(lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def word_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classic keyed count, written as 'word<TAB>count' in word order; fails on existing output."""
    path = workspace(spark, "wordcount-by-key")
    counts = ops.word_count(lines(spark, tables_dir), ops.CLASSIC_WHITESPACE)
    write_text_pairs(counts, path)
    return parse_pairs(spark.read.text(path))


def top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return ops.top_words(ops.word_count(lines(spark, tables_dir)), k)


def user_mapper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usercode.apply_mapper(lines(spark, tables_dir), usercode.word_mapper)


def user_reducer(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = usercode.apply_mapper(lines(spark, tables_dir), usercode.word_mapper)
    return usercode.apply_reducer(pairs, usercode.sum_reducer)


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-map to words, combine counts by addition, write 'word<TAB>count' text and read it back."""
    counts = usercode.reduce_by_key(lines(spark, tables_dir), str.split, lambda a, b: a + b)
    path = workspace(spark, "reduce-by-key")
    write_text_pairs(counts, path, sort=False)
    return parse_pairs(spark.read.text(path))


def pipe_map_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship the example mapper and reducer, run map, combine, shuffle and sort, reduce; write text.

    The reducer's sums can be summed again, so it also combines each task's pairs: however common a word is, it crosses the
    shuffle once for each task.
    """
    mapper = usercode.ship_script(spark, WORDCOUNT_MAPPER)
    reducer = usercode.ship_script(spark, WORDCOUNT_REDUCER)
    mapped = usercode.pipe_through(lines(spark, tables_dir), mapper)
    combined = usercode.pipe_through(with_key(mapped).sortWithinPartitions(F.col("key").cast("binary")), reducer)
    reduced = usercode.pipe_through(usercode.shuffle_sorted(with_key(combined)), reducer)
    path = workspace(spark, "pipe-map-reduce")
    reduced.write.mode("errorifexists").text(path)
    return parse_pairs(spark.read.text(path))
