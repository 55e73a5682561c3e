"""Link documents whose word shingles mostly agree, with a grouped prefix join.

Two sets with a Jaccard similarity of 80 % must share one of the first fifth of their shingles, in any
order that all documents use. The order here puts common shingles last, so shared passages
do not bring documents together. Documents with the same prefix and size form one group, groups are
compared by prefix, and their members are verified with whole sets.

Pairs that are connected already need no check. So each set of documents with a common shingle is first
compared with its most central member only; what is still apart then is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logvault.llm.common import saved, small_side, table
from logvault.llm.components import components

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words_each: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different shingles, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # splits at ASCII white space
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    each = min(words_each, len(words))
    total = np.full(len(words) - each + 1, each, np.uint64)
    for k in range(each):
        total = total * FACTOR + hashes[k:len(hashes) - each + 1 + k]
    total ^= total >> np.uint64(31)
    return np.unique((total * FACTOR).view(np.int64))


def bitmap(shingles: np.ndarray) -> bytes:
    """A few bits for each shingle: those at its hash, modulo a power of two."""
    bits = np.zeros(1 << max(6, (2 * len(shingles)).bit_length()), bool)
    bits[shingles & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_shared(x: bytes, n_x: int, y: bytes, n_y: int) -> int:
    """How many shingles two sets can share at most, by their bitmaps: a bit that only one has is a shingle that only it has."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
            n_x, n_y = n_y, n_x
        a = a[:len(a) // 2] | a[len(a) // 2:]
    return min(n_x - int(np.bitwise_count(a & ~b).sum()), n_y - int(np.bitwise_count(b & ~a).sum()))


def _common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        every = np.concatenate([*map(shingle_hashes, batch["text"]), np.empty(0, np.int64)])
        every.sort()
        third = every[2:][every[2:] == every[:-2]]  # the third and later copies
        shingle, more = np.unique(third, return_counts=True)
        yield pd.DataFrame({"shingle": shingle, "docs": more + 2})


def common_shingles(texts: DataFrame, max_rows: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, ``max_rows`` at most, and their counts.

    They only decide the order of shingles, which may be any: results don't depend on them.
    """
    counts = saved(texts.mapInPandas(_common, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
                   .where("docs >= 10"), "near-common")
    least = 10
    while counts.where(F.col("docs") >= least).count() > max_rows:
        least *= 2
    rows = counts.where(F.col("docs") >= least).toPandas().sort_values("shingle")
    return rows["shingle"].to_numpy(np.int64), rows["docs"].to_numpy(np.int64)


def _prefixes(texts: DataFrame, percent: int) -> DataFrame:
    """``id``, ``n`` (set size), ``set_hash``, the first shingles (``prefix``) and the set's ``bitmap`` of each text."""
    shared = texts.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, docs = shared.value
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_hashes(text)
                n = len(shingles)
                first = n - (percent * n + 99) // 100 + 1 if n else 0
                order = shingles
                if len(common) and n:
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    order = shingles[np.argsort(np.where(common[at] == shingles, docs[at], 0), kind="stable")]
                rows.append((key, n, xxh3_64_intdigest(shingles.tobytes()) >> 1, order[:first], bitmap(shingles)))
            yield pd.DataFrame(rows, columns=["id", "n", "set_hash", "prefix", "bitmap"])

    return texts.mapInPandas(run, "id long, n long, set_hash long, prefix array<long>, bitmap binary")


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_hashes(t).tobytes() for t in batch["text"]]})


def _verify(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                both = np.concatenate([np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _possible(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = np.array([most_shared(*row) for row in zip(batch["map_a"], batch["n_a"], batch["map_b"], batch["n_b"])], np.int64)
            yield batch.loc[100 * shared >= percent * (batch["n_a"] + batch["n_b"] - shared), ["a", "b"]]
    return run


def _links(pairs: DataFrame, texts: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar. Whole sets are compared only where the bitmaps leave it open."""
    pairs = saved(pairs, "near-candidates")
    map_a, map_b = (maps.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"map_{s}")) for s in "ab")
    pairs = saved(pairs.join(map_a, "a").join(map_b, "b").mapInPandas(_possible(percent), "a long, b long").distinct(), "near-pairs")

    def sets(side: str) -> DataFrame:
        ids = small_side(pairs.select(F.col(side).alias("id")).distinct())
        return (texts.join(ids, "id", "left_semi").mapInPandas(_sets, "id long, shingles binary")
                .select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")))

    both = sets("a").join(small_side(pairs), "a").join(sets("b"), "b")
    return saved(both.select("a", "b", "set_a", "set_b").mapInPandas(_verify(percent), "a long, b long"), "near-links")


def _labelled(hits: DataFrame, links: DataFrame) -> DataFrame:
    """``hits`` with each document's component so far."""
    return hits.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _similar_size(a: str, b: str, percent: int):
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def link_similar(texts: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Set sizes (``id``, ``n``, ``same_as``: the smallest id with the same set) and links (``a``, ``b``) of texts.

    ``texts`` has ``id`` and ``text``. The links connect the same ids as all pairs whose Jaccard similarity is
    at least ``percent`` would, apart from ids with the same set.
    """
    prefixes = saved(_prefixes(texts, percent), "near-prefixes")
    maps = prefixes.select("id", "n", "bitmap")
    heads = prefixes.where("n > 0").groupBy("n", "set_hash").agg(F.min("id").alias("same_as"))
    sizes = saved(prefixes.select("id", "n", "set_hash").join(heads, ["n", "set_hash"], "left")
                  .select("id", "n", F.coalesce("same_as", "id").alias("same_as")), "near-sizes")
    others = sizes.where("id != same_as").select("id")
    # Groups: same prefix, same size. Only their first members' prefixes are compared.
    slim = prefixes.where("n > 0").select("id", "n", F.xxhash64("prefix").alias("prefix_hash")).join(others, "id", "left_anti")
    slim = saved(slim, "near-slim")
    groups = slim.groupBy("n", "prefix_hash").agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("members"))
    members = saved(slim.join(groups, ["n", "prefix_hash"]).select("id", "n", "group", "members"), "near-groups")
    skipped = small_side(others.unionByName(members.where("id != group").select("id")))
    first = prefixes.where("n > 0").join(skipped, "id", "left_anti").select(
        F.col("id").alias("group"), F.posexplode("prefix").alias("place", "shingle"))
    alone = members.where("id = group AND members > 1").select("group", "members")
    shared = (first.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle")
              .unionByName(first.join(alone, "group").select("shingle")).distinct())
    hits = first.join(shared.hint("shuffle_hash"), "shingle").join(members, "group").select("shingle", "place", "id", "n")
    # How much of a document's prefix is shared tells how central it is.
    hits = saved(hits, "near-hits")
    central = hits.groupBy("id").agg((F.count(F.lit(1)) / F.max("n")).alias("central"))
    hits = saved(hits.join(central, "id"), "near-hits")
    hubs = hits.groupBy("shingle").agg(F.max(F.struct("central", (-F.col("id")).alias("minus"), "n")).alias("hub"))
    stars = (hits.join(hubs, "shingle").where((F.col("id") != -F.col("hub.minus")) & _similar_size("n", "hub.n", percent))
             .select(F.col("id").alias("a"), (-F.col("hub.minus")).alias("b")).distinct())
    links = _links(stars, texts, maps, percent)
    # Documents still apart: all but each shingle's largest component, against all of the shingle.
    apart = saved(_labelled(hits, links).select("shingle", "place", "id", "n", "component"), "near-apart")
    parts = apart.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("docs"))
    largest = (parts.groupBy("shingle").agg(F.max(F.struct("docs", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("shingle", F.col("main.component").alias("main")))
    mixed = saved(apart.join(largest, "shingle"), "near-mixed")
    small, other = (mixed.select("shingle", F.col("id").alias(side), F.struct("n", "place", "component").alias(f"of_{side}"), "main")
                    for side in "ab")
    small = small.where("of_a.component != main").drop("main")
    # Nothing before the first shingle that two texts share is common to them, so what follows it must be enough.
    rest = F.least(F.col("of_a.n") - F.col("of_a.place"), F.col("of_b.n") - F.col("of_b.place"))
    pairs = (small.join(other, "shingle")
             .where((F.col("of_a.component") != F.col("of_b.component"))
                    & ((F.col("of_b.component") == F.col("main")) | (F.col("a") < F.col("b")))
                    & _similar_size("of_a.n", "of_b.n", percent)
                    & (rest * (100 + percent) >= (F.col("of_a.n") + F.col("of_b.n")) * percent))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return sizes, links.unionByName(_links(pairs, texts, maps, percent))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    Texts are compared as sets of 5-word shingles, A-Z in lower case; a link needs a Jaccard similarity of ``percent``.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, once for each document.
    NULL and blank texts have no shingles and stay alone. Repeated rows are one document, different texts with one ``doc_id`` are
    connected, and rows without ``doc_id`` are left out. No rows give no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes, links = link_similar(rows.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text"), percent)
    same = sizes.where("id != same_as").select(F.col("id").alias("a"), F.col("same_as").alias("b"))
    parts = components(links.unionByName(same))
    found = sizes.select("id", "n").distinct().join(parts, "id", "left")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the documents."""
    return near_copies(table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
