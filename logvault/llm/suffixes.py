"""Remove text that stood in the corpus before, byte for byte, wherever it stands.

Every string of ``width`` bytes has an anchor, the 32-byte piece in it with the smallest hash, so equal strings
have equal anchors. Strings that start side by side and share an anchor form a stretch. Only
stretches whose anchor occurs again are looked at:

1. Each task sorts its stretches as suffixes by anchor and text and writes them front-coded: how many bytes are as before,
   and the rest. Equal stretches travel once.
2. The runs are exchanged by anchor and merged with a loser tree that knows common prefixes: two suffixes are compared
   only from where they may differ. Equal neighbours are repeats.
3. Different stretches with the same anchor may still share strings; their strings are compared in order of position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logvault.llm.common import running_total, saved, table

PIECE = 32
STRETCH = 64  # strings in a stretch, at most
FACTOR = 0x9E3779B97F4A7C15
BUCKET_BYTES = 32_000_000
GONE = "kind string, doc long, start long, end long, text binary"


def _slide(values: np.ndarray, size: int, smaller: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``size`` neighbours."""
    done = 1
    while 2 * done <= size:
        values = smaller(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return smaller(values[:len(values) - rest], values[rest:]) if rest else values


def _pieces(data: bytes) -> np.ndarray:
    """Hash of the ``PIECE`` bytes from each position."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    done, power = 1, FACTOR
    while done < PIECE:
        values = values[:-done] * np.uint64(power) + values[done:]
        done, power = 2 * done, power * power % 2**64
    values = (values ^ (values >> np.uint64(29))) * np.uint64(FACTOR)
    return values ^ (values >> np.uint64(32))


def anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string from each position, and the anchors by their own positions."""
    if len(data) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    pieces, size = _pieces(data), width - PIECE + 1
    lowest = _slide(pieces, size, np.minimum)
    around = np.concatenate([np.zeros(size - 1, np.uint64), lowest, np.zeros(size - 1, np.uint64)])
    return lowest, pieces[_slide(around, size, np.maximum) == pieces]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which the first ``known`` bytes are not read again."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differ.bit_length() + 7) // 8


def front_code(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted keys as lengths of prefixes shared with the key before, lengths of the rests, and the rests."""
    same = [0, *(shared_prefix(a, b, 0) for a, b in zip(keys, keys[1:]))]
    rests = [k[s:] for k, s in zip(keys, same)]
    return np.array(same, np.uint16).tobytes(), np.array([len(r) for r in rests], np.uint16).tobytes(), b"".join(rests)


def read_run(same: bytes, sizes: bytes, rests: bytes, docs: bytes, starts: bytes) -> Iterator[tuple[int, bytes, int, int]]:
    """(bytes shared with the key before, key, doc, start) of a front-coded run."""
    key, at = b"", 0
    for shared, size, doc, start in zip(np.frombuffer(same, np.uint16).tolist(), np.frombuffer(sizes, np.uint16).tolist(),
                                        np.frombuffer(docs, np.int64).tolist(), np.frombuffer(starts, np.int64).tolist()):
        key = key[:shared] + rests[at:at + size]
        at += size
        yield shared, key, doc, start


def merge_runs(runs: list[Iterator[tuple[int, bytes, int, int]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merge sorted runs; the first number becomes the prefix shared with the key that came out before.

    Each run's head knows how much it shares with the last winner. Of two heads the one that shares more is smaller;
    only if both share as much are they read, from there on. The loser then knows what it shares with the winner.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads: list = [next(r, None) for r in runs] + [None] * (size - len(runs))
    shares = [0] * size
    losers = [0] * size

    def winner_of(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        both = shared_prefix(x, y, shares[a])
        first, last = (b, a) if x[both:both + 1] > y[both:both + 1] else (a, b)
        shares[last] = both
        return first, last

    row = list(range(size))
    level = size
    while level > 1:
        level //= 2
        games = [winner_of(row[2 * i], row[2 * i + 1]) for i in range(level)]
        for i, (first, last) in enumerate(games):
            losers[level + i] = last
        row = [first for first, _ in games]
    best = row[0]
    while heads[best] is not None:
        _, key, doc, start = heads[best]
        yield shares[best], key, doc, start
        heads[best] = next(runs[best], None)
        shares[best] = heads[best][0] if heads[best] else 0
        at = (size + best) // 2
        while at:
            best, losers[at] = winner_of(best, losers[at])
            at //= 2


def _list_anchors(width: int, buckets: int):
    """Each batch's anchors by bucket, with a document that has them; those seen twice are known to repeat (bucket -1)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [anchors((t or "").encode(), width)[1] for t in batch["text"]]
            docs = np.repeat(batch["doc"].to_numpy(np.int64), [len(a) for a in own])
            anchor, at, times = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
            first = np.full(len(anchor), np.iinfo(np.int64).max)
            np.minimum.at(first, at, docs)
            again = times[at] > 1
            pairs = pd.DataFrame({"anchor": anchor[at[again]].view(np.int64), "doc": docs[again]}).drop_duplicates()
            rows = [(-1, pairs["anchor"].to_numpy().tobytes(), pairs["doc"].to_numpy().tobytes(), b"")]
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edges)):
                part = order[edges[b]:edges[b + 1]]
                rows.append((b, anchor[part].tobytes(), first[part].tobytes(), times[part].astype(np.int64).tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "anchors", "docs", "times"])
    return run


def _repeated(parts: pd.DataFrame) -> pd.DataFrame:
    anchor, doc, times = (np.frombuffer(b"".join(parts[c]), np.int64) for c in ("anchors", "docs", "times"))
    _, at = np.unique(anchor, return_inverse=True)
    total = np.bincount(at, times).astype(np.int64)[at] if len(at) else at
    again = total > 1
    return pd.DataFrame({"anchor": anchor[again], "doc": doc[again], "total": total[again]})


def _local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for anchor, doc in zip(batch["anchors"], batch["docs"]):
            yield pd.DataFrame({"anchor": np.frombuffer(anchor, np.int64), "doc": np.frombuffer(doc, np.int64), "total": 0})


def _sorted_runs(width: int, buckets: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[bool, int], list] = {}
            for doc, text, repeated, frequent in zip(batch["doc"], batch["text"], batch["anchors"], batch["frequent"]):
                data, frequent = text.encode(), set(frequent)
                lowest, _ = anchors(data, width)
                new = np.r_[True, lowest[1:] != lowest[:-1]]
                edges = np.r_[np.flatnonzero(new), len(lowest)]
                values = lowest[edges[:-1]]
                for i in np.flatnonzero(np.isin(values.view(np.int64), repeated)):
                    anchor = values[i]
                    name, often = int(anchor).to_bytes(8, "big"), int(anchor.view(np.int64)) in frequent
                    for start in range(edges[i], edges[i + 1], STRETCH):
                        end = min(start + STRETCH, edges[i + 1])
                        key = name + data[start:end - 1 + width]
                        # Stretches of very frequent anchors are dealt by their text: no task gets them all.
                        bucket = int.from_bytes(xxh3_128_digest(key)[:4], "big") if often else int(anchor)
                        found.setdefault((often, bucket % buckets), []).append((key, doc, start))
            rows, gone = [], []
            for (often, bucket), stretches in found.items():
                stretches.sort()
                kept = []
                for x in stretches:
                    if kept and kept[-1][0] == x[0]:
                        if kept[-1] != x:  # else a repeated row
                            gone.append((x[2] + len(x[0]) - 8, *x[1:]))
                    else:
                        kept.append(x)
                docs, starts = (np.array([x[k] for x in kept], np.int64).tobytes() for k in (1, 2))
                rows.append((bucket, often, *front_code([x[0] for x in kept]), docs, starts))
            ends, docs, starts = (np.array([x[k] for x in gone], np.int64).tobytes() for k in range(3))
            rows.append((-1, False, ends, b"", b"", docs, starts))
            yield pd.DataFrame(rows, columns=["bucket", "often", "same", "sizes", "rests", "docs", "starts"])
    return run


def _merged(width: int):
    """Repeats among a bucket's runs, whose anchors are all frequent or all not; first stretches of frequent ones are passed on."""
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        firsts: list[tuple[int, int, bytes]] = []

        def compare_strings() -> None:
            seen: set[bytes] = set()
            for doc, start, text in sorted(firsts):
                for k in range(len(text) - width + 1):
                    string = text[k:k + width]
                    if string in seen:
                        if out and out[-1][:2] == ("gone", doc) and start + k <= out[-1][3] and start + k >= out[-1][2]:
                            out[-1] = ("gone", doc, out[-1][2], start + k + width, None)
                        else:
                            out.append(("gone", doc, start + k, start + k + width, None))
                    else:
                        seen.add(string)
            firsts.clear()

        last, place = b"", (0, 0)
        columns = [parts[c] for c in ("same", "sizes", "rests", "docs", "starts")]

        often = bool(parts["often"].iat[0])

        def settle() -> None:
            """The stretch that ended is the first of its kind."""
            if often:
                out.append(("open", *place, place[1] + len(last) - 8, last[8:]))
            else:
                firsts.append((*place, last[8:]))

        for shared, key, doc, start in merge_runs([read_run(*x) for x in zip(*columns)]):
            if shared == len(key) == len(last):
                place, later = sorted((place, (doc, start)))
                if place != later:
                    out.append(("gone", *later, later[1] + len(key) - 8, None))
                continue
            if last:
                settle()
            if key[:8] != last[:8]:
                compare_strings()
            last, place = key, (doc, start)
        if last:
            settle()
        compare_strings()
        return pd.DataFrame(out, columns=["kind", "doc", "start", "end", "text"])
    return run


def _strings(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, start, text in zip(batch["doc"], batch["start"], batch["text"]):
                n = len(text) - width + 1
                yield pd.DataFrame({"string": [xxh3_128_digest(text[k:k + width]) for k in range(n)],
                                    "doc": doc, "start": np.arange(start, start + n)})
    return run


def _unpack_gone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ends, docs, starts in zip(batch["same"], batch["docs"], batch["starts"]):
            doc, start, end = (np.frombuffer(x, np.int64) for x in (docs, starts, ends))
            yield pd.DataFrame({"doc": doc, "start": start, "end": end})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, starts, ends in zip(batch["doc"], batch["text"], batch["starts"], batch["ends"]):
            data, spans = text.encode(), []
            for start, end in sorted(zip(starts, ends)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc, sum(b - a for a, b in spans), len(spans), kept))
        yield pd.DataFrame(rows, columns=["doc", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame, width: int = 100, frequent_from: int = 10_000) -> DataFrame:
    """Documents without the bytes covered by a string of ``width`` UTF-8 bytes that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. Returns ``doc_id``, ``text_hash``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept`` for each row of ``docs``: the bytes that stay, as a cut may split a character,
    or NULL if all do. A NULL text is empty. Rows with the same ``doc_id`` and text count as one and get the same result; different texts
    with one ``doc_id`` are different documents. ``frequent_from`` is the least number of places from which an anchor's stretches
    are spread over all tasks. Rows without ``doc_id`` come after all others. No rows give no rows.
    """
    if width < 2 * PIECE:
        raise ValueError(f"width must be at least {2 * PIECE}")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.withColumn("doc", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    slim = saved(rows.select("doc_id", "doc", "text_hash", F.octet_length("text").cast("long").alias("n_bytes")), "suffixes-rows")
    if not slim.groupBy("doc").agg(F.count_distinct("text_hash").alias("texts")).where("texts > 1").isEmpty():
        # Different texts share an id: number them in its place.
        order = [F.col("doc"), F.col("text_hash")]
        numbers = running_total(slim.select("doc", "text_hash").distinct().withColumn("all", F.lit(0)), "all", order,
                                F.lit(1), "suffixes-numbers").select("doc", "text_hash", F.col("before").alias("number"))
        rows, slim = (x.join(numbers, ["doc", "text_hash"]).drop("doc").withColumnRenamed("number", "doc") for x in (rows, slim))
    # Of equal texts only the first is searched; the others repeat it.
    heads = saved(slim.groupBy("text_hash").agg(F.min("doc").alias("head"), F.max("n_bytes").alias("n_bytes")), "suffixes-heads")
    total = heads.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(8, -(-total // BUCKET_BYTES))
    placed = slim.join(heads.select("text_hash", "head"), "text_hash").withColumn("copy", F.col("doc") != F.col("head"))
    texts = rows.where(F.octet_length("text") >= width).select("doc", "text")
    # A batch of documents makes a row for each bucket. Files hold about a quarter of that, however much a task reads.
    rows_a_file = buckets // 4 + 1
    listed = saved(texts.mapInPandas(_list_anchors(width, buckets), "bucket long, anchors binary, docs binary, times binary"),
                   "suffixes-anchors", rows_a_file)
    found = "anchor long, doc long, total long"
    repeated = saved(listed.where("bucket >= 0").groupBy("bucket").applyInPandas(_repeated, found)
                     .unionByName(listed.where("bucket < 0").mapInPandas(_local, found)), "suffixes-repeated")
    often = saved(repeated.where(F.col("total") > frequent_from).select("anchor").distinct(), "suffixes-frequent")
    wanted = (repeated.join(placed.where("copy").select("doc"), "doc", "left_anti")
              .join(often.withColumn("often", F.lit(True)), "anchor", "left")
              .groupBy("doc").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("often"), F.col("anchor"))).alias("frequent")))
    searched = saved(texts.join(wanted, "doc"), "suffixes-searched")
    runs = saved(searched.mapInPandas(_sorted_runs(width, buckets), "bucket long, often boolean, same binary, sizes binary, rests binary, "
                                      "docs binary, starts binary"), "suffixes-runs", rows_a_file)
    merged = saved(runs.where("bucket >= 0").groupBy("bucket", "often").applyInPandas(_merged(width), GONE), "suffixes-merged")
    gone = merged.where("kind = 'gone'").select("doc", "start", "end").unionByName(
        runs.where("bucket < 0").mapInPandas(_unpack_gone, "doc long, start long, end long"))
    if not often.isEmpty():
        strings = saved(merged.where("kind = 'open'").mapInPandas(_strings(width), "string binary, doc long, start long"), "suffixes-strings")
        first = strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"))
        gone = gone.unionByName(strings.join(first, "string").where(F.struct("doc", "start") != F.col("first"))
                                .select("doc", "start", (F.col("start") + width).alias("end")))
    spans = gone.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    cut = searched.select("doc", "text").join(spans, "doc").mapInPandas(_cut, "doc long, n_removed long, n_spans long, kept binary")
    result = placed.join(cut.dropDuplicates(["doc"]), "doc", "left")
    copy = F.col("copy") & (F.col("n_bytes") >= width)
    return result.select(
        "doc_id", "text_hash", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.lit("").cast("binary")).otherwise(F.col("kept")).alias("kept"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that repeat earlier text, per document, with a digest of what stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = drop_repeated_strings(docs)
    whole = docs.select("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("whole_sha256"))
    return cut.join(whole, "doc_id").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), "whole_sha256").alias("kept_sha256"))
