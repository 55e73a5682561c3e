"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import brute
from logvault.llm.near import bitmap, most_shared, shingle_hashes

COLUMNS = "doc_id", "n_shingles", "component_id"


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_bitmaps_never_rule_out_shared_shingles():
    rng = random.Random(6)  # made-up texts
    for n, m in ((1, 1), (30, 33), (60, 70), (900, 1100), (5000, 5000)):
        words = [str(rng.randrange(10**6)) for _ in range(n)]
        other = [str(rng.randrange(10**6)) for _ in range(m)]
        for share in (0.0, 0.5, 0.9, 1.0):
            a, b = (shingle_hashes(" ".join(w)) for w in (words, words[:int(n * share)] + other[int(n * share):]))
            shared, bound = len(set(a) & set(b)), most_shared(bitmap(a), len(a), bitmap(b), len(b))
            assert shared <= bound <= shared + 0.6 * min(len(a), len(b))
            assert bound == most_shared(bitmap(b), len(b), bitmap(a), len(a))
