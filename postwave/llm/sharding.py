"""Shards of near-equal size from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring and a key belongs to the next point
clockwise from its hash.  A shard takes keys only up to its capacity; keys that
find it full go on clockwise to the next point whose shard has room.  So loads
are balanced whatever the hashes do, and a new shard moves few keys.

Which keys overflow is settled on counts per stretch of the ring, which are few
however many keys there are; the keys themselves are ranked within their own
stretch and never gathered.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 32
#: Stretches of the ring that are ranked apart, so that no long gap between
#: two points becomes one large task.
CELL_BITS = 12


def ring_points(shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """``(place, shard)`` of every virtual node, clockwise."""
    def place(shard: int, k: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=RING_BITS // 8).digest(), "big")
    return sorted((place(s, k), s) for s in range(shards) for k in range(points_per_shard))


def assign_cells(counts: dict[int, int], shards: int, points_per_shard: int,
                 load_factor: float) -> list[tuple[int, int, int, int, int]]:
    """Send each cell's keys clockwise to shards with room.

    Returns ``(cell, rank_from, rank_to, shard, slot_from)``: the keys of a
    cell from one rank up to another, and their first place in the shard.
    Keys are offered one point further each turn, so a shard serves the keys
    that hash to it before it takes another's overflow.
    """
    points = ring_points(shards, points_per_shard)
    total = sum(counts.values())
    if load_factor > 1:
        room = [-int(-total * load_factor // shards)] * shards
    else:  # exact balance: counts differ by one at most
        room = [total // shards + (s < total % shards) for s in range(shards)]
    width = 1 << (RING_BITS - CELL_BITS)
    waiting: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    at = 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell * width:
            at += 1
        waiting[at % len(points)].append((cell, 0, counts[cell]))
    placed, filled = [], [0] * shards
    while waiting:
        onward: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for point in sorted(waiting):
            shard = points[point][1]
            for cell, low, high in waiting[point]:
                taken = min(high - low, room[shard])
                if taken:
                    placed.append((cell, low, low + taken, shard, filled[shard]))
                    room[shard] -= taken
                    filled[shard] += taken
                if low + taken < high:
                    onward[(point + 1) % len(points)].append((cell, low + taken, high))
        waiting = onward
    return placed


def shard_rows(docs: DataFrame, shards: int = 16, points_per_shard: int = 64, load_factor: float = 1.0) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into one of ``shards`` shards.

    Returns ``doc_id, size, text_crc32, shard, slot``: the bytes of the text
    plus one, its checksum, and the row's shard and place in it, counted from
    0 without gaps.  With ``load_factor`` 1 row counts differ by one at most;
    a larger factor lets a shard exceed the mean by that factor, and fewer
    rows move when shards are added.  A null text counts as empty, a row
    without id is placed by its text, and repeated rows each get their slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("_hash", key).withColumn("_cell", F.shiftrightunsigned("_hash", 64 - CELL_BITS))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        assign_cells(counts, shards, points_per_shard, load_factor),
        "_cell long, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_hash", "doc_id", "text_crc32")) - 1
    # at most cells + shards * points rows: small whatever the input
    return (rows.withColumn("_rank", rank.cast("long")).join(F.broadcast(plan), "_cell")
                .where("_rank >= _from AND _rank < _to")
                .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot")))
