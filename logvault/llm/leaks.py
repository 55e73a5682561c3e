"""Find benchmark passages in a corpus, also reworded ones.

Passages are TF-IDF vectors. A randomised singular value decomposition, summed over all tasks,
gives a space of their main directions; windows of a document close to a benchmark passage in that space are
compared word by word: by the longest common subsequence and by whether the passage's answer,
its last part, is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import saved, table

WINDOW, STRIDE = 32, 16
PASSAGE_WORDS = 64
SENT_AT_ONCE = 1 << 18  # bytes of a matrix in one row
PAIRED_AT_ONCE = 1 << 20  # words whose pairs are counted together
BLOCK_WORDS = 4096  # different words of the passages searched at a time; every task counts their pairs in one matrix
PASSAGE_WEIGHT = 50.0  # when the space is fitted, a benchmark passage counts as much as so many passages of documents
CORPUS_WEIGHT = 1000.0  # and all documents together as much as so many average ones, at most
SEPARATORS = bytes(32 if chr(c).isascii() and not chr(c).isalnum() else c for c in range(256))
MATCH = "doc_id long, text_hash long, item_id long, at_word long, cosine double, common double"


def words_of(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return (text or "").encode().lower().translate(SEPARATORS).split()


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for w in b:
        hit = free & places.get(w, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


@dataclass
class ShortItems:
    """Items with too few words for a comparison in the space; they are looked up word for word."""

    items: dict[tuple[bytes, ...], list[int]]
    sizes: dict[bytes, set[int]]  # by first word

    def found(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(first word, item) of the items that stand in a text."""
        if self.sizes.keys() & set(words):
            for start, word in enumerate(words):
                for n in self.sizes.get(word, ()):
                    for item in self.items.get(tuple(words[start:start + n]), ()):
                        yield start, item


def short_items(block: list[tuple[int, list[bytes]]]) -> ShortItems:
    short = ShortItems({}, {})
    for item, words in block:
        short.items.setdefault(tuple(words), []).append(item)
        short.sizes.setdefault(words[0], set()).add(len(words))
    return short


@dataclass
class Space:
    """A block of benchmark passages and the space in which windows are compared with them."""

    items: list[int]
    passages: list[list[bytes]]
    ids: dict[bytes, int]  # 0 is every word that no passage has
    weights: np.ndarray  # inverse document frequency by id
    products: np.ndarray  # by id and passage: of a word, as the space shows it, with the passage
    reach: np.ndarray  # by id: the most that a word adds to its window's product with any passage

    def near(self, ids: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, float]]:
        """(first word, passage, cosine) of the windows near a passage."""
        starts = np.arange(0, max(1, len(ids) - WINDOW + STRIDE), STRIDE)
        ends = np.minimum(starts + WINDOW, len(ids))
        total, most = (np.r_[0.0, np.cumsum(x)] for x in (self.weights[ids] ** 2, self.reach[ids]))
        length = np.sqrt(total[ends] - total[starts])
        # Where even the most that the words can add is too little, no passage is near.
        able = np.flatnonzero(most[ends] - most[starts] >= min_cosine * length - 1e-9)
        for i in able:
            window = ids[starts[i]:ends[i]]
            words, times = np.unique(window[window > 0], return_counts=True)
            vector = times * self.weights[words]
            rest = np.count_nonzero(window == 0) * self.weights[0] ** 2
            cosines = vector @ self.products[words] / np.sqrt((vector ** 2).sum() + rest)
            for q in np.flatnonzero(cosines >= min_cosine):
                yield int(starts[i]), int(q), float(cosines[q])


def _image(weights: np.ndarray, basis: np.ndarray, rows_each: int):
    """Rows of A'A times ``basis``, from the same rows of ``corpus_counts``. A are all passages' word counts in TF-IDF form."""
    weighted = weights[:, None] * basis

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["total"]):
                rows = np.frombuffer(counts, np.int64).reshape(-1, len(basis)).astype(np.float32)
                image = weights[part * rows_each:][:len(rows), None] * (rows @ weighted)
                yield pd.DataFrame({"part": [part], "total": [image.astype(np.float32).tobytes()]})
    return run


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(parts["total"].iloc[0]) // 4, np.int64)
    for part in parts["total"]:
        total += np.frombuffer(part, np.uint32)
    return pd.DataFrame({"part": parts["part"].iloc[:1], "total": [total.tobytes()]})


def _add_pairs(pairs: np.ndarray, words: np.ndarray, passages: np.ndarray) -> None:
    """Count each two places of a passage once, in the row of the later word and the column of the earlier one."""
    for apart in range(1, PASSAGE_WORDS):
        first = np.flatnonzero(passages[apart:] == passages[:-apart])
        if not len(first):
            break
        np.add.at(pairs.reshape(-1), words[first + apart] * len(pairs) + words[first], np.uint32(1))


def _count_words(ids: dict[bytes, int], rows_each: int):
    """A task's part of ``corpus_counts``: rows in parts from 0, and in how many documents each word stands as part -1."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, alone = np.zeros(len(ids) + 2, np.uint32), np.zeros(len(ids) + 1, np.int64)
        pairs = np.zeros((len(ids) + 1, len(ids) + 1), np.uint32)
        words, passages, waiting, before = [], [], 0, 0
        for batch in batches:
            for text in batch["text"]:
                row = np.array([ids.get(w, 0) for w in words_of(text)], np.int64)
                at = np.flatnonzero(row)
                if len(at):
                    docs[np.unique(row[at])] += 1
                    words.append(row[at])
                    passages.append(at // PASSAGE_WORDS + before)
                    waiting, before = waiting + len(at), before + len(row) // PASSAGE_WORDS + 1
                if waiting >= PAIRED_AT_ONCE:
                    alone += np.bincount(np.concatenate(words), minlength=len(alone))
                    _add_pairs(pairs, np.concatenate(words), np.concatenate(passages))
                    words, passages, waiting = [], [], 0
            docs[-1] += len(batch)
        if waiting:
            alone += np.bincount(np.concatenate(words), minlength=len(alone))
            _add_pairs(pairs, np.concatenate(words), np.concatenate(passages))
        yield pd.DataFrame({"part": [-1], "total": [docs.tobytes()]})
        for part, start in enumerate(range(0, len(pairs), rows_each)):
            rows = pairs[start:start + rows_each] + pairs[:, start:start + rows_each].T
            each = np.arange(len(rows))
            rows[each, start + each] += alone[start:start + rows_each].astype(np.uint32)
            yield pd.DataFrame({"part": [part], "total": [rows.tobytes()]})
    return run


def corpus_counts(docs: DataFrame, ids: dict[bytes, int]) -> tuple[np.ndarray, DataFrame]:
    """In how many documents each listed word stands, the last entry counting all documents; and how often each two listed words
    stand in one passage, over every passage of every document.

    The second is C'C, C having a row of word counts for each passage; its rows are packed in ``total``, in the order of ``part``.
    """
    counted = saved(docs.select("text").mapInPandas(_count_words(ids, _rows_each(ids)), "part int, total binary")
                    .groupBy("part").applyInPandas(_added, "part int, total binary"), "leaks-counts", 64)
    frequencies = counted.where("part < 0").first()
    return (np.frombuffer(frequencies["total"], np.int64) if frequencies else np.zeros(len(ids) + 2)), counted.where("part >= 0")


def _rows_each(ids: dict[bytes, int]) -> int:
    return max(1, SENT_AT_ONCE // (4 * (len(ids) + 1)))


def _fitting(block: list[tuple[int, list[bytes]]], most_passages: int) -> int:
    """How many of the first passages can be searched together."""
    words: set[bytes] = set()
    for n, (_, passage) in enumerate(block):
        words.update(passage)
        if n == most_passages or n and len(words) > BLOCK_WORDS:
            return n
    return len(block)


def blocks_of(benchmark: DataFrame, min_words: int, most_items: int, most_passages: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The passages of benchmark texts with their items, in blocks. Only items too long for a block are divided.

    If fewer than ``min_words`` words remain for an item's last passage, it starts earlier, so that no word is left out.
    """
    block, items = [], 0
    for item, text in benchmark.toLocalIterator():
        words = words_of(text)
        parts = [words[start:start + PASSAGE_WORDS] for start in range(0, len(words), PASSAGE_WORDS)]
        if len(parts) > 1 and len(parts[-1]) < min_words:
            parts[-1] = words[-PASSAGE_WORDS:]
        new = [(item, part) for part in parts]
        if block and (items == most_items or _fitting(block + new, most_passages) < len(block) + len(new)):
            yield block
            block, items = [], 0
        block, items = block + new, items + 1
        while (fitting := _fitting(block, most_passages)) < len(block):
            yield block[:fitting]
            block, items = block[fitting:], 1
    if block:
        yield block


def fit_space(docs: DataFrame, block: list[tuple[int, list[bytes]]], rank: int) -> Space:
    """The space of a block of benchmark passages, fitted on them and on all documents."""
    items, passages = [item for item, _ in block], [passage for _, passage in block]
    ids = {w: i for i, w in enumerate(sorted({w for p in passages for w in p}), 1)}
    frequencies, counts = corpus_counts(docs, ids)
    weights = np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + 0.1
    weights[0] = np.median(weights[1:])
    weights = weights.astype(np.float32)
    rank = min(rank, len(ids), 2 * len(passages))
    basis = np.random.default_rng(7).standard_normal((len(ids) + 1, rank), np.float32)
    basis[0] = 0
    share = min(1.0, CORPUS_WEIGHT / max(1.0, frequencies[-1]))
    scaled = (weights * np.sqrt(share)).astype(np.float32)
    scaled[0] = 0
    rows = [np.array([ids[w] for w in passage]) for passage in passages]
    for _ in range(3):
        basis, _ = np.linalg.qr(basis)
        # One matrix comes back, in parts small enough for a task's result.
        parts = counts.coalesce(8).mapInPandas(_image(scaled, basis, _rows_each(ids)), "part int, total binary").orderBy("part")
        image = b"".join(p["total"] for p in parts.toLocalIterator())
        total = np.frombuffer(image, np.float32).reshape(basis.shape).copy() if image else np.zeros_like(basis)
        for row in rows:
            np.add.at(total, row, weights[row][:, None] * (PASSAGE_WEIGHT * weights[row] @ basis[row]))
        basis = total
    directions, _ = np.linalg.qr(basis)
    queries = []
    for row in rows:
        queries.append(weights[row] @ directions[row] / np.sqrt((weights[row] ** 2).sum()))
    products = directions @ np.array(queries).T
    reach = weights * np.maximum(products.max(axis=1), 0)
    return Space(items, passages, ids, weights, products, reach)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 512, min_cosine: float = 0.35, min_common: float = 0.8,
               min_reworded: float = 0.6, min_words: int = 8, block_items: int = 400) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that stand in documents.

    Returns for each document and item the best match: ``doc_id``, ``text_hash``, ``item_id``, ``at_word`` (where the window
    starts), ``cosine`` and ``common``, the share of the passage's words found in the same order. A match has
    ``min_common`` of them, or ``min_reworded`` if as much as ``min_common`` of the passage's last quarter is there.
    Long items are compared in passages of 64 words. Items with fewer than ``min_words`` words
    match where all their words stand in a row. Items without words and documents without text match nothing. A repeated row is searched like any other,
    but has one match with an item that is searched in several blocks. Word counts come from all documents, and the space is fitted
    on the items and every passage of all documents. At most ``block_items`` items are searched
    at a time, and at most ``rank`` passages, so that the space has a direction for each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")
    found = None
    keyed = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    seen, divided = set(), set()
    for block in blocks_of(keyed, min_words, block_items, rank):
        items = {item for item, _ in block}
        divided |= seen & items
        seen |= items
        long = [(item, passage) for item, passage in block if len(passage) >= min_words]
        short = short_items([(item, passage) for item, passage in block if len(passage) < min_words])
        shared = spark.sparkContext.broadcast((fit_space(docs, long, rank) if long else None, short))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            space, short = shared.value
            for batch in batches:
                rows = []
                for doc, text_hash, text in batch.itertuples(index=False):
                    words, best = words_of(text), {}
                    for start, item in short.found(words):
                        best[item] = (1.0, 1.0, start)
                    ids = np.array([space.ids.get(w, 0) for w in words] if space else [], np.int64)
                    for start, q, cosine in space.near(ids, min_cosine) if len(ids) else ():
                        passage = space.passages[q]
                        region = words[max(0, start - len(passage)):start + WINDOW + len(passage)]
                        common = common_words(passage, region) / len(passage)
                        answer = passage[-(len(passage) // 4 or 1):]
                        if common >= min_common or (common >= min_reworded
                                                    and common_words(answer, region) >= min_common * len(answer)):
                            best[space.items[q]] = max(best.get(space.items[q], (0.0, 0.0, 0)), (common, cosine, start))
                    rows += [(doc, text_hash, item, start, cosine, common) for item, (common, cosine, start) in best.items()]
                yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "item_id", "at_word", "cosine", "common"]).astype({"doc_id": "Int64"})

        # Saved, so that the space can go before the next block's comes.
        part = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(search, MATCH), "leaks-found")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], MATCH)
    if divided:  # their best matches in each block
        again = F.col("item_id").isNull() | F.col("item_id").isin(divided - {None})
        best = found.where(again).groupBy("doc_id", "text_hash", "item_id").agg(F.max(F.struct("common", "cosine", "at_word")).alias("best"))
        found = found.where(~again).unionByName(best.select("doc_id", "text_hash", "item_id", "best.*"))
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
