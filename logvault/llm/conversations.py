"""Repair the turns of conversations: find the cheapest edits after which user and assistant take turns.

A repaired conversation is ``user, assistant`` any number of times, after a system turn or not. Its turns are
aligned with every length of that pattern by the Wagner-Fischer recurrence. One table of costs, counted from the end,
serves all lengths, and only cells within reach of a known solution's cost are filled. Among
equally cheap alignments the edits, read back from the table, are compared as text.

Long conversations are aligned in pieces. A piece is solved for each role that may come first and each that
may follow, so that joining the pieces gives the same edits as one table would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

PIECE = 64  # turns aligned at once
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
TURNS = {"su", "ua", "au"}
AUDIT = ("conv_id {type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
NEVER = 1 << 40


class Alignments:
    """Costs of aligning the rests of ``turns`` with the rests of a pattern after which ``follower`` comes.

    ``turns`` has a letter for each turn: the role's initial, in upper case if the text is truncated, or ``x`` if the
    turn has to go. ``costs[i][n]`` is the cost from turn ``i`` on if ``n`` turns of the pattern are left.
    """

    def __init__(self, turns: str, follower: str):
        self.turns, self.last = turns, OTHER[follower]
        most = min(self._known(first, follower) for first in "ua") + INSERT
        size, more, fewer = len(turns), most // INSERT, most // DELETE
        self.costs = [[NEVER] * (size + more + 2) for _ in range(size + 1)]
        for i in range(size, -1, -1):
            row, rest = self.costs[i], size - i
            for n in range(max(0, rest - fewer), rest + more + 1):
                if i == size:
                    row[n] = INSERT * n
                    continue
                below = self.costs[i + 1]
                cost = DELETE + below[n]
                if n:
                    cost = min(cost, INSERT + row[n - 1], self.match(i, n) + below[n - 1])
                row[n] = cost

    def _known(self, role: str, follower: str) -> int:
        """Cost of keeping every turn that may stay, from ``role`` on."""
        cost = 0
        for turn in self.turns:
            cost += DELETE if turn == "x" else REROLE * (turn.lower() != role) + TRUNCATED * turn.isupper()
            role = role if turn == "x" else OTHER[role]
        return cost + INSERT * (role != follower)

    def role(self, n: int) -> str:
        """The pattern's role if ``n`` turns of it are left."""
        return self.last if n % 2 else OTHER[self.last]

    def match(self, i: int, n: int) -> int:
        turn = self.turns[i]
        return NEVER if turn == "x" else REROLE * (turn.lower() != self.role(n)) + TRUNCATED * turn.isupper()

    def edits(self, i: int, n: int) -> str:
        """The cheapest edits from turn ``i`` on, the least as text: Delete, Insert, Keep, Rerole."""
        out = []
        while i < len(self.turns) or n:
            cost = self.costs[i][n]
            if i < len(self.turns) and cost == DELETE + self.costs[i + 1][n]:
                out.append("D")
                i += 1
            elif n and cost == INSERT + self.costs[i][n - 1]:
                out.append("I")
                n -= 1
            else:
                out.append("K" if self.turns[i].lower() == self.role(n) else "R")
                i, n = i + 1, n - 1
        return "".join(out)

    def best(self, i: int, first: str, least: int) -> tuple[int, str]:
        """Cost and edits of the best pattern that starts with ``first`` and has ``least`` turns or more."""
        start = least + (self.role(least) != first)
        row = self.costs[i]
        cost = min(row[start::2], default=NEVER)
        if cost >= NEVER:
            return NEVER, ""
        return cost, min(self.edits(i, n) for n in range(start, len(row), 2) if row[n] == cost)


@lru_cache(maxsize=50_000)
def align(turns: str) -> dict[tuple[str, str], tuple[int, str]]:
    """Cost and edits of a piece by what stands before it and after it.

    That is ``""`` (nothing yet), ``s`` (a system turn), or the role that comes next: ``u`` or ``a``.
    """
    gone = (DELETE * len(turns), "D" * len(turns))
    found = {("", ""): gone, ("s", "s"): gone}
    for follower in "ua":
        table = Alignments(turns, follower)
        for first in "ua":
            found[first, follower] = table.best(0, first, 0)
        found["s", follower] = table.best(0, "u", 1)
        found["", follower] = found["s", follower]
        for i, turn in enumerate(turns):  # the pattern's system turn; those before it go
            if turn in "sS":
                before = DELETE * i + TRUNCATED * (turn == "S")
                cost, edits = table.best(i + 1, "u", 1)
                found["", follower] = min(found["", follower], (before + cost, "D" * i + "K" + edits))
                rest = len(turns) - i - 1
                alone = (before + DELETE * rest, "D" * i + "K" + "D" * rest)
                found["", "s"] = min(found.get(("", "s"), alone), alone)
    return {k: v for k, v in found.items() if v[0] < NEVER}


class Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns_known = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.open: list[str] = []
        self.best = {"": (0, "")}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns_known += 1
        if self.last_initial is not None:
            self.illegal += self.last_initial + initial not in TURNS
        self.last_initial = initial
        if fault:
            self.faults[fault] += 1
        known = initial if initial in ("s", "u", "a") else "o"
        self.open.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        if len(self.open) == PIECE:
            self._close()

    def _close(self) -> None:
        """Join the open piece to those before it."""
        joined: dict[str, tuple[int, str]] = {}
        for (before, after), (cost, edits) in align("".join(self.open)).items():
            if before in self.best:
                whole = (self.best[before][0] + cost, self.best[before][1] + edits)
                joined[after] = min(joined.get(after, whole), whole)
        self.best, self.open = joined, []

    def result(self) -> tuple:
        if self.open:
            self._close()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns_known
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *min(self.best[k] for k in ("", "u") if k in self.best))


def _in_order(turns: DataFrame, *more: Column) -> DataFrame:
    """Each conversation's rows in one task, by turn; turns with one number by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *more, "turn", "role", F.substring("text", 1, 16), F.xxhash64("text"))


def _judge(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, out = None, []
        for batch in batches:
            for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
                if conversation is None or conversation.conv_id != conv_id:
                    if conversation:
                        out.append(conversation.result())
                    conversation = Conversation(conv_id)
                conversation.add(turn, initial, fault)
            if len(out) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if conversation:
            out.append(conversation.result())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and its cheapest repair.

    Returns ``conv_id``; ``gaps``, the numbers missing between its first and last turn; the turns that are ``blank``, ``duplicate`` (same role and
    text as an earlier one) or ``truncated`` (no full stop, question or exclamation mark at the end), each counted once, in this order;
    ``illegal``, the neighbours whose roles may not follow each other; ``cost`` and ``audit``, the edits' initials in order: Keep, Rerole (to
    user or assistant), Delete (blank and duplicate turns have to go) and Insert (an empty turn).

    NULL roles and texts count as blank text. Turns without a number come first and leave no gap. Rows without ``conv_id`` are one
    conversation. No rows give no rows. Texts themselves are not shuffled, only their hashes and first characters, and a
    conversation passes through its task row by row, so that its length is not bounded by memory.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    slim = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 16).alias("text"),
                        F.xxhash64(text).alias("hash_a"), F.hash(text, F.length(text)).alias("hash_b"), last.alias("last"))
    same = Window.partitionBy("conv_id", "role", "hash_a", "hash_b").orderBy("turn")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    judged = (slim.repartition("conv_id").withColumn("copy", F.row_number().over(same))
              .sortWithinPartitions("conv_id", "turn", "role", "text", "hash_a", "copy")
              .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    schema = AUDIT.format(type=turns.schema["conv_id"].dataType.simpleString())
    arrow = pa.schema([("conv_id", _arrow_type(turns)), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string())])
    return judged.mapInArrow(_judge(arrow), schema)


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return to_arrow_type(turns.schema["conv_id"].dataType)


def _repair(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv_id, audit, at, place, wanted, digest = None, "", 0, 0, "u", hashlib.sha256()

        def put(role: str, text: str, edit: str) -> None:
            nonlocal place, wanted
            digest.update((("\n" if place else "") + f"{role}:{text}").encode())
            place, wanted = place + 1, "a" if role[:1] == "u" else "u"
            out.append((conv_id, place, role, text, edit, digest.hexdigest()))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(ROLES[wanted], "", "I")
                at += 1

        for batch in batches:
            for row_id, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if edits is not None:  # stands before the conversation's turns
                    conv_id, audit, at, place, wanted, digest = row_id, edits, 0, 0, "u", hashlib.sha256()
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(ROLES[wanted] if edit == "R" else role, text, edit)
                insert()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out.clear()
    return run


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain once the edits of ``audits`` (from ``audit_conversations``) are made.

    Returns ``conv_id``, ``place`` (from 1), ``role``, ``text``, ``edit`` (``K``, ``R`` or ``I``) and ``sha256_so_far``, the digest of the
    conversation up to this turn as ``role:text`` lines; equal digests mean equal beginnings. Conversations that lose all
    turns have no rows.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                        F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    heads = audits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit",
                          F.lit(0).alias("kind"))
    arrow = pa.schema([("conv_id", _arrow_type(turns)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()),
                       ("sha256_so_far", pa.string())])
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string, edit string, sha256_so_far string"
    return _in_order(rows.unionByName(heads), F.col("kind")).mapInArrow(_repair(arrow), schema)
