"""Deal documents into shards of equal size with a consistent-hash ring.

Every shard owns several places on a ring, and a document belongs to the first place
at or after its own. A full shard takes no more: what is left of its stretch continues
clockwise to the next shard with room. So shards are balanced, copies of a text stay side
by side, and another number of shards moves few documents.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import running_total, saved, table

CELLS = 65_536
RANK_STEPS = 4_096


def _places(shards: int, places_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every place on the ring, clockwise."""
    return sorted((zlib.crc32(f"shard {s} place {p}".encode()) % CELLS, s)
                  for s in range(shards) for p in range(places_per_shard))


def deal(rows_per_cell: dict[int, int], shards: int, places_per_shard: int = 64) -> list[dict]:
    """Stretches of the documents' ring order, each with its shard and first slot there.

    Shards differ by one row at most. The list has a few entries for each place.
    """
    total = sum(rows_per_cell.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    before, at = [0], 0
    for cell in range(CELLS):
        before.append(before[-1] + rows_per_cell.get(cell, 0))
    places, left, given = _places(shards, places_per_shard), [], []
    for cell, shard in places:
        own, at = [(at, before[cell + 1])], before[cell + 1]
        if not left:
            own.append((before[places[-1][0] + 1], total))  # past the last place the ring starts again
        left.append([])
        for start, end in own:
            taken = min(room[shard], end - start)
            room[shard] -= taken
            given.append((start, start + taken, shard))
            left[-1].append((start + taken, end))
    waiting: list[tuple[int, int]] = []
    for i in range(2 * len(places)):
        shard = places[i % len(places)][1]
        if i < len(places):
            waiting += [x for x in left[i] if x[0] < x[1]]
        while waiting and room[shard]:
            start, end = waiting.pop()
            taken = min(room[shard], end - start)
            room[shard] -= taken
            given.append((start, start + taken, shard))
            if start + taken < end:
                waiting.append((start + taken, end))
    slots, out = [0] * shards, []
    for start, end, shard in sorted(given):
        if start < end:
            out.append({"start": start, "end": end, "shard": shard, "slot": slots[shard]})
            slots[shard] += end - start
    return out


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and its slot there, counted from 0 without gaps.

    Returns ``doc_id``, ``text_hash``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` for each row of ``docs``. Row counts of the shards differ by one at most. A NULL text is
    empty, and a NULL ``doc_id`` is a value like others. Copies of a text share their place on the ring, so
    they are split only where a shard is full. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
        .withColumn("cell", F.pmod("text_hash", F.lit(CELLS)).cast("int")).withColumn("all", F.lit(0)), "shards-rows")
    # At most one row for each cell of the ring comes to the driver.
    per_cell = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    stretches = deal(per_cell, shards)
    step = max(1, -(-sum(per_cell.values()) // RANK_STEPS))
    order = [F.col("cell"), F.col("text_hash"), F.xxhash64("doc_id"), F.col("doc_id")]
    ranked = running_total(rows, "all", order, F.lit(1), "shards-ranked").withColumn("step", F.expr(f"before div {step}"))
    dealt = (docs.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(json.dumps(stretches)),
                                          "array<struct<start:long,end:long,shard:int,slot:long>>")))
             .select("*", F.explode(F.sequence(F.expr(f"start div {step}"), F.expr(f"(end - 1) div {step}"))).alias("step")))
    inside = (ranked["step"] == dealt["step"]) & (ranked["before"] >= dealt["start"]) & (ranked["before"] < dealt["end"])
    return ranked.join(F.broadcast(dealt), inside).select(
        "doc_id", "text_hash", "size", "text_crc32", "shard", (F.col("slot") + F.col("before") - F.col("start")).alias("slot"))


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards with equal row counts."""
    return assign_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
