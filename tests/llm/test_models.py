"""Language-model scores, toxicity and benchmark leaks."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from llm_tables import texts
from logvault.llm.fluency import score_fluency
from logvault.llm.leaks import common_words, corpus_counts, find_leaks
from logvault.llm.toxicity import score_toxicity


def stupid_backoff(docs, order=3, min_times=2, backoff=0.4):
    split = {i: brute.words((t or "").translate(brute.LOWER)) for i, t in docs}
    counts = Counter(tuple(w[k:k + n]) for w in split.values() for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total = sum(len(w) for w in split.values())

    def score(gram):
        if len(gram) == 1:
            return math.log(counts[gram] / total)
        if counts[gram] >= min_times:
            return math.log(counts[gram] / counts[gram[:-1]])
        return math.log(backoff) + score(gram[1:])

    return {i: (len(w), sum(score(tuple(w[max(0, k - order + 1):k + 1])) + (order - min(k + 1, order)) * math.log(backoff)
                            for k in range(len(w))) / len(w) if w else None) for i, w in split.items()}


def test_fluency(odd_docs, small_docs, no_docs):
    for docs in (odd_docs, small_docs):
        want = stupid_backoff(texts(docs))
        for r in score_fluency(docs).collect():
            assert (r["n_words"], r["log_score"]) == (want[r["doc_id"]][0], pytest.approx(want[r["doc_id"]][1]))
    assert score_fluency(no_docs).count() == 0


def test_toxicity_of_unseen_documents(spark, odd_docs, no_docs):
    rng = random.Random(1)  # made-up texts: toxic ones have a few words of their own
    rows = []
    for i in range(900):
        toxic = int(i % 3 == 0)
        words = [f"w{int(rng.paretovariate(0.8)) % 5000}" for _ in range(80)]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(80), rng.choice(["nastyone", "nastytwo"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "truth AS toxic", "'x' AS text")
    scored = score_toxicity(docs, labels).where("doc_id >= 600").collect()
    right = sum((r["toxicity"] >= 0.5) == r["truth"] for r in scored)
    assert right >= 0.97 * len(scored)
    assert score_toxicity(odd_docs, labels.limit(0)).where("toxicity = 0").count() == odd_docs.count()
    assert score_toxicity(no_docs, labels).count() == 0


def test_common_words():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.choice("abcd").encode() for _ in range(rng.randrange(1, 30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(a, b) == best[-1][-1]


def test_leaks(spark, odd_docs, no_docs):
    rng = random.Random(3)
    items = [" ".join(f"q{rng.randrange(3000)}" for _ in range(rng.choice([12, 40, 150]))) for _ in range(30)]

    def filler(n):
        return " ".join(f"q{rng.randrange(3000)}" for _ in range(n))

    rows, want = [], set()
    for i in range(120):
        text = filler(rng.randrange(0, 300))
        if i % 2:
            k = rng.randrange(30)
            words = items[k].split()
            if i % 4 == 1:  # reworded: every sixth word differs
                words[::6] = ["other"] * len(words[::6])
            text += " " + " ".join(words).upper() + ". " + filler(50)
            want.add((i, k))
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark, block_items=20).collect()}
    assert not got - want and len(got) >= 0.95 * len(want)
    assert find_leaks(odd_docs, benchmark).count() == 0 and find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_document_counts_when_the_space_is_fitted(spark):
    docs = spark.range(0, 3000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id", F.lit(" other")).alias("text"))
    standing, counts = corpus_counts(docs, {f"w{i}".encode(): i + 1 for i in range(3000)})
    rows = np.concatenate([np.frombuffer(r["total"], np.int64).reshape(-1, 3001) for r in counts.orderBy("part").collect()])
    assert (rows == np.diag([0] + [1] * 3000)).all()
    assert standing.tolist() == [0] + [1] * 3000 + [3000]


def test_words_of_every_passage_are_counted_in_pairs(spark):
    rng = random.Random(6)  # made-up texts
    rows = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(200)))) for i in range(60)] + [(60, None), (61, "")]
    ids = {f"w{i}".encode(): i + 1 for i in range(30)}
    want = np.zeros((31, 31), np.int64)
    for _, text in rows:
        words = [ids.get(w.encode(), 0) for w in (text or "").split()]
        for start in range(0, len(words), 64):
            row = np.bincount(words[start:start + 64], minlength=31)
            row[0] = 0
            want += np.outer(row, row)
    _, counts = corpus_counts(spark.createDataFrame(rows, "doc_id long, text string"), ids)
    assert (np.concatenate([np.frombuffer(r["total"], np.int64).reshape(-1, 31) for r in counts.orderBy("part").collect()]) == want).all()
