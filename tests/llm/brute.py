"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import functools
import hashlib
import math
import re

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_lines(docs, min_chars=40, min_docs=5):
    """(doc_id, n_lines, n_dropped, digest) of each document."""
    holders = {}
    split = {i: (t or "").split("\n") for i, t in docs}
    key = {i: [x.strip(SPACE).translate(LOWER) for x in lines] for i, lines in split.items()}
    for i, keys in key.items():
        for k in keys:
            holders.setdefault(k, set()).add(i)
    out = []
    for i, lines in split.items():
        kept = [x for x, k in zip(lines, key[i])
                if len(k) < min_chars or len(holders[k]) < min_docs or i == max(holders[k])]
        out.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(out)


def copies(docs):
    """(doc_id, keep_id, group_size, kept, digest) of each document."""
    groups = {}
    for i, t in docs:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), sha(t)) for t, ids in groups.items() for i in ids)


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    w = words((text or "").translate(LOWER))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def near_copies(docs, percent=80):
    """(doc_id, number of shingles, smallest doc_id reachable by links) of each document."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) \
                    and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return sorted((i, len(sets[i]), top(i)) for i in ids)


def repeated_bytes(docs, width=100):
    """(doc_id, n_bytes, n_removed, n_spans, digest): bytes under a string of ``width`` bytes seen before."""
    seen, out = set(), []
    for i, t in sorted(docs):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - width + 1):
            if b[s:s + width] in seen:
                gone[s:s + width] = b"\1" * width
            seen.add(b[s:s + width])
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        v = int(d) * (1 + k % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[str]:
    """kind:start:end of each identifier that the patterns find."""
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def fingerprints(docs, radius=4):
    """(doc_id, fingerprint, smallest doc_id reachable by links) of each document."""
    bits = {}
    for i, t in docs:
        w = words((t or "").translate(LOWER))
        each = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in each) > len(each))
    part = {i: i for i in bits}
    for i in sorted(bits):
        for j in bits:
            if part[i] != part[j] and (bits[i] ^ bits[j]).bit_count() <= radius:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    return sorted((i, f"{bits[i]:016x}", part[i]) for i in bits)


def clusters(vectors, size=64, count=16, rounds=3):
    """(vec_id, cluster, squared distance) of each vector, and the centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:count]]

    def place(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    return sorted((i, place(v)[1], place(v)[0]) for i, v in kept), centres


def cheapest_edits(turns):
    """(cost, edits) that make roles take turns, over edit scripts for every length of the pattern.

    A turn is its role's initial, in upper case if truncated, or ``x`` if it has to go.
    """
    def script(pattern):
        @functools.cache
        def rest(i, j):
            if i == len(turns) and j == len(pattern):
                return 0, ""
            ways = []
            if i < len(turns):
                ways.append((3, "D", i + 1, j))
            if j < len(pattern) and pattern[j] != "s":
                ways.append((2, "I", i, j + 1))
            if i < len(turns) and j < len(pattern) and turns[i] != "x":
                same = turns[i].lower() == pattern[j]
                if same or pattern[j] != "s":
                    ways.append((2 * (not same) + turns[i].isupper(), "K" if same else "R", i + 1, j + 1))
            return min(((c + rest(a, b)[0], e + rest(a, b)[1]) for c, e, a, b in ways), default=(10**9, ""))
        return rest(0, 0)
    return min(script(start + "ua" * n) for n in range(len(turns) + 2) for start in ("", "s") if n or not start)
