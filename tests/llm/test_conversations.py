"""Repair of conversations against edit scripts for every length of the pattern."""

from __future__ import annotations

import hashlib
import random

import pytest

import brute
from logvault.llm import conversations
from logvault.llm.conversations import Conversation, audit_conversations, repair_conversations

ROLE = {"s": "system", "u": "user", "a": "assistant", "o": "other", " ": " "}


def plain_audit(rows):
    """The columns of an audit after conv_id, from (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    faults, letters, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for _, role, text in rows:
        kept = text.strip(brute.SPACE)
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[0] if role[0] in "sua" else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *faults.values(), illegal, *brute.cheapest_edits(letters)


def plain_repair(rows, audit):
    rows, out, wanted = iter(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))), [], "user"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit != "D":
            out.append((wanted if edit in "RI" else role, text))
            wanted = "assistant" if out[-1][0][0] == "u" else "user"
    return out


@pytest.fixture(scope="module")
def made():
    """Conversations with every kind of fault, made up for the test."""
    rng = random.Random(11)
    out = {}
    for conv in range(150):
        turns = sorted(rng.sample(range(-2, 12), rng.randrange(1, 8)))
        texts = ["Yes.", "No!", "Why?  \n", "so then", "", " \t", f"Text {conv}."]
        out[conv] = [(None if k == 0 and conv % 9 == 0 else t, ROLE[rng.choice("suauauao")], rng.choice(texts)) for k, t in enumerate(turns)]
    out[150] = [(1, None, "Hello."), (2, "user", None), (3, "assistant", "Hello." * 5000)]
    return out


def test_audits_and_repairs(spark, made):
    rows = [(c, t, r, x, "clash") for c, turns in made.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = audit_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {c: plain_audit(turns) for c, turns in made.items()}
    repaired = {}
    for r in sorted(repair_conversations(turns, audits).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
        lines = "\n".join(f"{role}:{text}" for role, text in repaired[r["conv_id"]])
        assert r["sha256_so_far"] == hashlib.sha256(lines.encode()).hexdigest()
    assert repaired == {c: p for c, turns in made.items() if (p := plain_repair(turns, found[c][-1]))}
    assert audit_conversations(turns.limit(0)).count() == 0 == repair_conversations(turns.limit(0), audits.limit(0)).count()


def test_rows_without_a_conversation_are_one(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (2**60 + 1, 1, "user", "Hi.")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r["audit"] for r in audit_conversations(turns).collect()}
    assert found == {None: "KK", 2**60 + 1: "KI"}


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_pieces_give_the_edits_of_the_whole(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    for k in range(400):
        letters = "".join(rng.choice("suaUAuaxSo" if k % 2 else "uaUA") for _ in range(rng.randrange(9)))
        conversation = Conversation(1)
        for x in letters:
            conversation.add(1, x.lower(), "blank" if x == "x" else "truncated" if x.isupper() else None)
        assert conversation.result()[-2:] == brute.cheapest_edits(letters), letters
