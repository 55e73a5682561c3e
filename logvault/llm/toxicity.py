"""Score documents for toxicity with two Kneser-Ney language models.

One bigram model learns toxic documents, the other ordinary ones. Both back off to words'
continuation counts, and from there to counts that the classes share, so that only expressions
with a clear preference for toxic text tell the models apart. A document's evidence is the difference of its two
log-likelihoods per word; a logistic curve, fitted on documents that the models have not
seen, turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import saved, table

LETTERS = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
SHARED = 10.0  # counts that both classes lend to each word and pair
MARKED = 1.5  # smaller gains come from topic and language; such words get one shared probability


@dataclass
class Models:
    """Log-likelihood differences, toxic less ordinary: by pair of words, else by the second word."""

    ids: dict[str, int]  # 0 is every word not listed; such words tell nothing
    pairs: np.ndarray  # sorted: first id times number of ids, plus second id
    pair_gain: np.ndarray
    word_gain: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Mean difference per word of each text; 0 for texts without words."""
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            words = [self.ids.get(w, 0) for w in LETTERS.findall((text or "").lower())]
            if words:
                word = np.array(words)
                first = np.r_[0, word[:-1]]
                pair = first * len(self.word_gain) + word
                at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                out[i] = np.where(self.pairs[at] == pair, self.pair_gain[at], self.word_gain[word]).mean()
        return out


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = LETTERS.findall((text or "").lower())
            counts.update((a, b, toxic) for a, b in zip(["", *words], words))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["first", "word", "toxic", "n"])


def _gain(counts: list, shared: list, totals: list) -> Column:
    """Log ratio of the classes' discounted counts, backed by SHARED counts in the ratio of ``shared``; 0 unless it is MARKED."""
    p = [(F.greatest(counts[c] - DISCOUNT, F.lit(0.0)) + SHARED * shared[c] / (shared[0] + shared[1])) / totals[c] for c in (0, 1)]
    return F.when(F.log(p[1] / p[0]) > MARKED, F.log(p[1] / p[0])).otherwise(0.0)


def fit_models(texts: DataFrame) -> Models:
    """Both models from ``text`` and ``toxic`` (0 or 1). Pairs seen once count only as continuations.

    Likelihoods are computed where the counts are. Only what can change a text's evidence is sent to the driver and from
    there to every task: words that mark toxic text and pairs that do so more or less than their second word.
    """
    counted = texts.mapInPandas(_count_pairs, "first string, word string, toxic int, n long")
    toxic = F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)
    pairs = saved(counted.groupBy("first", "word").agg(F.sum(toxic).alias("n1"), F.sum(F.col("n") - toxic).alias("n0")),
                  "toxicity-pairs")
    before = saved(pairs.groupBy("word").agg(F.sum(F.col("n0") + F.col("n1")).alias("seen"),
                                             *[F.count(F.when(F.col(f"n{c}") > 0, 1)).alias(f"kinds{c}") for c in (0, 1)]), "toxicity-words")
    totals = [max(n or 0, 1.0) for n in before.agg(F.sum("kinds0"), F.sum("kinds1")).first()]
    words = before.where("seen > 1").select(
        "word", _gain([F.col("kinds0"), F.col("kinds1")], [F.lit(t) for t in totals], totals).alias("word_gain"))
    after = pairs.groupBy("first").agg(F.sum("n0").alias("after0"), F.sum("n1").alias("after1"))
    seen = [F.col(f"after{c}") + SHARED * totals[c] / sum(totals) for c in (0, 1)]
    pair_gain = _gain([F.col("n0"), F.col("n1")], [seen[0], seen[1] * F.exp("word_gain")], seen)
    telling = (pairs.where("n0 + n1 > 1 AND first != ''").join(words, "word").join(after, "first")
               .select("first", "word", "word_gain", pair_gain.alias("pair_gain")).where("pair_gain != word_gain").toPandas())
    marked = words.where("word_gain > 0").toPandas()
    ids = {w: i for i, w in enumerate(sorted({*marked["word"], *telling["word"], *telling["first"]}), 1)}
    size = len(ids) + 1
    word_gain = np.zeros(size)
    word_gain[[ids[w] for w in marked["word"]]] = marked["word_gain"]
    keys = np.array([ids[a] * size + ids[b] for a, b in zip(telling["first"], telling["word"])], np.int64)
    order = np.argsort(keys)
    return Models(ids, np.r_[keys[order], np.int64(size) * size], np.r_[telling["pair_gain"].to_numpy(float)[order], 0.0], word_gain)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve, for a corpus where ``toxic_share`` of the documents is toxic."""
    scale = evidence.std() or 1.0
    x = np.c_[evidence / scale, np.ones(len(evidence))]
    weight = np.where(toxic == 1, toxic_share / max(toxic.mean(), 1e-9), (1 - toxic_share) / max(1 - toxic.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2),
                               x.T @ (weight * (toxic - p)) - 0.01 * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return beta[0] / scale, beta[1]


def score_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> DataFrame:
    """``docs`` with column ``toxicity``, the probability that ``labels`` would call the text toxic.

    Models learn from the texts of ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULLs are left out), ``max_texts`` of each
    class at most, chosen by a hash of ``doc_id``: three quarters for the models, the rest for the curve. Only texts are
    looked at. Texts without words, also NULL ones, get the probability of a text without evidence. If the labelled
    documents are not of both classes, every score is the share of toxic ones (0 without any).
    """
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic_share = shares.get(1, 0) / max(sum(shares.values()), 1)
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for c in (0, 1)]
    texts = saved(docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id")
                  .select("text", "toxic", (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(4)) == 0).alias("curve")), "toxicity-texts")
    split = {(r["curve"], r["toxic"]) for r in texts.select("curve", "toxic").distinct().collect()}
    if len(split) < 4:
        return docs.withColumn("toxicity", F.lit(float(toxic_share)))
    models = spark.sparkContext.broadcast(fit_models(texts.where("NOT curve")))

    @F.pandas_udf("double")
    def evidence(text: pd.Series) -> pd.Series:
        return pd.Series(models.value.evidence(text.tolist()))

    seen = texts.where("curve").select("toxic", evidence("text").alias("evidence")).toPandas()
    slope, offset = fit_curve(seen["evidence"].to_numpy(), seen["toxic"].to_numpy(), toxic_share)
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-(evidence("text") * float(slope) + float(offset)))))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
