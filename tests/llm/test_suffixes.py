"""Repeated byte strings against a plain search, and the merge of sorted runs."""

from __future__ import annotations

import hashlib
import random

import brute
from llm_tables import texts
from logvault.llm.suffixes import drop_repeated_strings, front_code, merge_runs, read_run


def results(docs, **options):
    whole = dict(texts(docs))
    out = []
    for r in drop_repeated_strings(docs, **options).collect():
        kept = (whole[r["doc_id"]] or "").encode() if r["kept"] is None else bytes(r["kept"])
        out.append((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_merge_of_front_coded_runs():
    rng = random.Random(6)
    for runs in (1, 2, 3, 7, 8):
        keys = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(1, 30)))
                for _ in range(runs)]
        number = (0).to_bytes(8, "little")
        merged = list(merge_runs([read_run(*front_code(k), number * len(k), number * len(k)) for k in keys]))
        assert [m[1] for m in merged] == sorted(x for k in keys for x in k)
        for (_, a, *_), (shared, b, *_) in zip(merged, merged[1:]):
            assert a[:shared] == b[:shared] and a[shared:shared + 1] != b[shared:shared + 1] or a == b and shared == len(a)
