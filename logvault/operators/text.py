"""Word counts over text lines, JVM-side.

Three tokenisers exist in the lake's tooling and they disagree on what a space
is, so the separator set is a parameter, spelled out as a character class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"
# The classic keyed word count's separators: space, tab, line feed, carriage return, form feed.
CLASSIC_WHITESPACE = "[ \\t\\n\\r\\f]+"
# What a general-purpose scripting language's default split() treats as white space:
# the ASCII set, the file/group/record/unit separators U+001C-U+001F, next line U+0085,
# no-break space U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and
# paragraph separators U+2028-U+2029, narrow no-break U+202F, medium mathematical
# space U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
                      "\\u2028\\u2029\\u202F\\u205F\\u3000]+")


def words(lines: DataFrame, separators: str = ASCII_WHITESPACE, column: str = "value") -> DataFrame:
    """One row per token; empty tokens (from leading separators or blank lines) are dropped."""
    tokens = lines.select(F.explode(F.split(F.col(column), separators)).alias("word"))
    return tokens.where(F.col("word") != "")


def word_count(lines: DataFrame, separators: str = ASCII_WHITESPACE, column: str = "value") -> DataFrame:
    """Occurrences per distinct word (exact text); counts combine before the shuffle."""
    return words(lines, separators, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent words, ties by word in code point order, ranked from 1."""
    order = [F.desc("count"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")
