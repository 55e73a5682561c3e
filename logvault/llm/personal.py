r"""Find personal data, by patterns and by the words that stand before it.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers. These
seeds induce lexical patterns: the word before an identifier. Words that mostly stand before
known identifiers are trusted, and so is what else stands behind them. The form of such values is a
pattern in turn, which leads to values of the same form behind other words. Values of unknown kind that
gain enough trust are reported too, with kind ``id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logvault.llm.common import ASCII_SPACE, saved, table

# Each pattern starts only where a run of its first characters starts (or the match before it ended),
# and repeats without going back, so that long runs cost no more than their length.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Any token with a digit or an @: what contextual patterns may discover.
    "id": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+",
}
KINDS = list(PATTERNS)
NEEDS = {"email": "@", "phone": "+"}
CONTEXT_CHARS = 64  # a longer word before a value counts by its end
LAST_WORD = r"([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$"
RUN_WITH_DIGIT = "(?<![A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+"


def _hits(text: Column, kind: str) -> Column:
    """The matches of one pattern in order, each with the length and end of the gap before it."""
    pattern = F.lit(PATTERNS[kind])
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.split(text, PATTERNS[kind], -1).alias("gap"))
    hits = F.transform(F.filter(pairs, lambda x: x["value"].isNotNull()), lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("skip"),
        F.right(F.rtrim(x["gap"], F.lit(ASCII_SPACE)), F.lit(CONTEXT_CHARS)).alias("context"), x["value"].alias("value")))
    some = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]" if kind != "id" else "[0-9@]")
    return F.when(some, hits).otherwise(F.array().cast(
        "array<struct<kind:int,nth:int,skip:int,context:string,value:string>>"))


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return (F.when(kind == 0, True)
            .when(kind == 1, F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)))
            .when(kind == 2, count.between(13, 19) & _luhn(digits))
            .when(kind == 3, count.between(9, 15))
            .otherwise(False))


def value_form(value: Column) -> Column:
    """What values of one make have in common: length, cases of letters, and everything but the runs with digits."""
    cases = F.concat(F.when(value.rlike("[a-z]"), "a").otherwise(""), F.when(value.rlike("[A-Z]"), "A").otherwise(""))
    return F.concat_ws(" ", F.length(value), cases, F.regexp_replace(value, RUN_WITH_DIGIT, "0"))


def score_patterns(found: DataFrame, rounds: int = 8, prior: float = 2.0) -> DataFrame:
    """Trust in each unknown value, from a graph of patterns and the values that match them.

    ``found`` has ``pattern``, ``value`` and ``seed`` (true for known identifiers). A pattern is as good as the mean trust of its
    different values. A value is as good as the mean of its patterns, where a pattern with n other values weighs n / (n + ``prior``), and
    weights below 1 in all leave the rest untrusted. Seeds keep trust 1. Each round is two aggregations. Returns ``value`` and ``trust``.
    """
    edges = saved(found.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "personal-edges")
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("trust"))
    others = F.count(F.lit(1)) - 1
    for _ in range(rounds):
        patterns = (edges.join(values, "value").groupBy("pattern")
                    .agg(F.avg("trust").alias("good"), (others / (others + prior)).alias("weight")))
        trust = F.sum(F.col("good") * F.col("weight")) / F.greatest(F.lit(1.0), F.sum("weight"))
        values = saved(edges.join(patterns, "pattern").groupBy("value")
                       .agg(F.when(F.max("seed"), 1.0).otherwise(trust).alias("trust")), "personal-trust")
    return values.join(edges.where("NOT seed").select("value").distinct(), "value", "left_semi")


def find_personal_data(docs: DataFrame, min_trust: float = 0.6, min_id_chars: int = 8) -> DataFrame:
    """One row for each piece of personal data: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``value``.

    Positions count code points from 0, ``end`` is exclusive. Kinds ``email``, ``ip``, ``card`` and ``phone`` are
    the patterns' matches that pass their checks; ``id`` are values of at least ``min_id_chars`` that their patterns
    reveal and that overlap no other match. NULL and empty texts have none. Rows that repeat both ``doc_id`` and text
    count once, and a NULL ``doc_id`` is a value like others.
    """
    text = F.coalesce("text", F.lit(""))
    hits = F.concat(*[_hits(F.col("text"), kind) for kind in KINDS])
    rows = (docs.select("doc_id", text.alias("text")).where(F.col("text").rlike("[0-9@]"))
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(hits).alias("hit"))
            .select("doc_id", "text_hash", "hit.*").dropDuplicates(["doc_id", "text_hash", "kind", "nth"]))
    in_text = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    placed = rows.withColumn("end", F.sum(F.col("skip") + F.length("value")).over(in_text))
    placed = placed.withColumn("start", F.col("end") - F.length("value"))
    # Behind another value, that one's last word is the word before.
    placed = placed.withColumn("context", F.when(F.col("context") != "", F.col("context")).otherwise(F.lag("value").over(in_text)))
    known = _valid(F.col("kind"), F.col("value"))
    word = F.translate(F.lower(F.regexp_extract(F.coalesce("context", F.lit("")), LAST_WORD, 1)), "123456789", "000000000")
    spans = saved(placed.where(known | (F.col("kind") == KINDS.index("id")))
                  .select("doc_id", "text_hash", "kind", "start", "end", "value", word.alias("context")), "personal-spans")
    # An unknown token counts only where no known match touches it.
    known = F.col("kind") < KINDS.index("id")
    text_order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "kind")
    last_end = F.max(F.when(known, F.col("end"))).over(text_order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(known, F.col("start"))).over(text_order.rowsBetween(1, Window.unboundedFollowing))
    free = (spans.withColumn("before", F.coalesce(last_end, F.lit(0))).withColumn("after", next_start)
            .where(known | ((F.length("value") >= min_id_chars) & (F.col("before") <= F.col("start"))
                            & (F.col("after").isNull() | (F.col("after") >= F.col("end")))))
            .drop("before", "after"))
    free = saved(free, "personal-free")
    form = F.when(~known, F.concat(F.lit("form "), value_form(F.col("value"))))
    before = F.when(F.col("context") != "", F.concat(F.lit("before "), F.col("context")))
    trust = score_patterns(free.select(F.explode(F.array_compact(F.array(before, form))).alias("pattern"), "value", known.alias("seed")))
    trusted = trust.where(F.col("trust") >= min_trust).select("value")
    found = free.where(known).unionByName(free.where(~known).join(trusted, "value", "left_semi"))
    names = reduce(lambda c, k: c.when(F.col("kind") == KINDS.index(k), k), KINDS, F)
    return found.select("doc_id", "text_hash", names.alias("kind"), "start", "end", "value")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: identifiers of each kind, and where they stand."""
    docs = table(spark, tables_dir, "documents")
    found = find_personal_data(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"),
                                             "start", "end", "kind"))).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.coalesce("spans", F.array().cast("array<struct<order:long,start:long,end:long,kind:string>>"))
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (docs.select("doc_id").join(found, "doc_id", "left").withColumn("spans", spans).select(
        "doc_id", *map(number, KINDS[:-1]), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans")))
