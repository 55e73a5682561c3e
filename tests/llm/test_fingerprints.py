"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

import brute
from llm_tables import texts, tuples
from logvault.llm.fingerprints import link_fingerprints, linked, similar_fingerprints, simhash_dedup
from logvault.llm.components import components

COLUMNS = "doc_id", "fingerprint", "component_id"


def test_documents(spark, small_tables, small_docs, odd_docs):
    assert tuples(simhash_dedup(spark, small_tables), *COLUMNS) == brute.fingerprints(texts(small_docs))
    assert tuples(similar_fingerprints(odd_docs), *COLUMNS) == brute.fingerprints(texts(odd_docs))


def test_rows_without_an_id_or_repeated_and_no_rows(spark, no_docs):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (3, "a b"), (3, "a b")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in similar_fingerprints(docs).collect()]
    assert sorted(found, key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert similar_fingerprints(no_docs).count() == 0


def made_fingerprints(rng, chains, length):
    """Fingerprints in chains, each a few bits from the one before, made up for the test."""
    out = []
    for _ in range(chains):
        bits = rng.getrandbits(64)
        for _ in range(length):
            out.append(bits)
            for b in rng.sample(range(64), rng.choice([2, 4, 4, 5])):
                bits ^= 1 << b
    return np.unique(np.array(out, np.uint64).view(np.int64))


def groups(bits, a, b):
    part = {x: x for x in bits.tolist()}
    for x, y in zip(a, b):
        low, high = sorted((part[x], part[y]))
        part = {k: low if v == high else v for k, v in part.items()}
    return part


@pytest.mark.parametrize("block_rows", [100, 5000])
def test_links_over_blocks_connect_what_all_pairs_connect(spark, block_rows):
    bits = made_fingerprints(random.Random(3), 40, 20)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4)
    want = groups(bits, bits[a].tolist(), bits[b].tolist())
    links = link_fingerprints(spark.createDataFrame([(x,) for x in bits.tolist()], "bits long"), 4, block_rows)
    got = {**{x: x for x in want}, **{r["id"]: r["component"] for r in components(links).collect()}}
    assert got == want


def test_a_dense_group_gives_few_links():
    bits = np.array([1 << i | 1 << j for i in range(60) for j in range(i)], np.int64)  # all within 4 bits of each other
    a, b = linked(bits, None, 4)
    assert len(a) == len(bits) - 1 and len(set(groups(bits, a.tolist(), b.tolist()).values())) == 1
