"""Line and exact deduplication, shards and source mixes against plain Python versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

import brute
from logvault.llm.copies import _fill, _merge, _repeated
from logvault.llm.shards import CELLS, deal


def test_one_more_shard_moves_few_rows():
    per_cell = {c: 3 for c in range(CELLS)}

    def owner(shards):
        out = [0] * (3 * CELLS)
        for s in deal(per_cell, shards):
            out[s["start"]:s["end"]] = [s["shard"]] * (s["end"] - s["start"])
        return out

    moved = sum(a != b for a, b in zip(owner(16), owner(17))) / (3 * CELLS)
    assert moved < 0.35  # dealing anew by remainder would move 94 %


def test_a_cell_with_most_rows_is_spread():
    counts = Counter()
    for s in deal({5: 100_000, 9: 3, 60_000: 1}, 7):
        counts[s["shard"]] += s["end"] - s["start"]
    assert sum(counts.values()) == 100_004 and max(counts.values()) - min(counts.values()) <= 1


def test_quotient_filter_holds_all_batches_of_a_task():
    prints = np.random.default_rng(3).integers(-50, 50, 1000) << 56
    batches = [pd.DataFrame({"fingerprint": part}) for part in np.split(prints, 10)]
    for rows, filters in ((10**6, 1), (250, 4)):
        found = list(_fill(3, rows)(iter([*batches, batches[0][:0]])))
        merged = pd.concat([_merge(runs) for _, runs in pd.concat(found).groupby("run")])
        assert len(found) == filters and len(merged) == merged["run"].nunique()
        assert sum(np.frombuffer(c, np.int64).sum() for c in merged["counts"]) == 1000
        repeated = {x for frame in _repeated(3)(iter([merged])) for x in frame["fingerprint"]}
        assert repeated == {x for x in prints if (prints == x).sum() > 1}
