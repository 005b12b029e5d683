"""Sharding over fixed virtual slots.

Records are hashed into a fixed number of slots; a small versioned table maps
slots to shards.  Rebalancing edits that table: it moves whole slots, never
single records, so what stays in its slot and shard isn't touched.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def place_slots(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot, with near equal bytes in each shard.

    Without a current map, slots go largest first to the lightest shard.  With
    one, slots move from the heaviest to the lightest shard while that evens
    them out; slots of shards that no longer exist are placed anew.
    """
    placed = {s: k for s, k in (current or {}).items() if k < shards and s in slot_bytes}
    load = dict.fromkeys(range(shards), 0)
    for s, k in placed.items():
        load[k] += slot_bytes[s]
    lightest = [(b, k) for k, b in load.items()]
    heapq.heapify(lightest)
    for s in sorted(slot_bytes.keys() - placed.keys(), key=lambda s: (-slot_bytes[s], s)):
        b, k = heapq.heappop(lightest)
        placed[s] = k
        heapq.heappush(lightest, (b + slot_bytes[s], k))
    return _even_out(placed, slot_bytes, shards) if current else placed


def _even_out(placed: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    held: dict[int, set[int]] = {k: set() for k in range(shards)}
    for s, k in placed.items():
        held[k].add(s)
    load = {k: sum(map(slot_bytes.__getitem__, s)) for k, s in held.items()}
    while True:
        heavy, light = max(load, key=load.get), min(load, key=load.get)
        gap = load[heavy] - load[light]
        fits = [s for s in held[heavy] if 0 < slot_bytes[s] < gap]
        if not fits:
            return placed
        s = min(fits, key=lambda s: (abs(slot_bytes[s] - gap / 2), s))
        held[heavy].remove(s)
        held[light].add(s)
        placed[s] = light
        load[heavy] -= slot_bytes[s]
        load[light] += slot_bytes[s]


def slotted(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) for every row; a missing text has no bytes."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(doc_id), body), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def write_slot_map(
    records: DataFrame, folder: str, version: int, shards: int, current: DataFrame | None = None
) -> DataFrame:
    """Write and return version ``version`` of the map (virtual_slot, shard, slot_bytes, first_slot).

    ``current`` is the version to edit.  At most one row for each virtual slot
    reaches the driver.  ``first_slot`` numbers the records of a shard: it is
    the number of records in the shard's earlier virtual slots.
    """
    spark = records.sparkSession
    sums = {r.virtual_slot: r for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect()}
    old = {r.virtual_slot: r.shard for r in current.collect()} if current is not None else None
    placed = place_slots({s: r.b for s, r in sums.items()}, shards, old)
    rows, used = [], dict.fromkeys(range(shards), 0)
    for s in sorted(placed):
        rows.append((s, placed[s], sums[s].b, used[placed[s]]))
        used[placed[s]] += sums[s].n
    path = f"{folder}/version={version}"
    spark.createDataFrame(rows, "virtual_slot int, shard int, slot_bytes bigint, first_slot bigint").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, its position there, counted from 0.

    Records are numbered inside their virtual slot, by id and checksum; equal
    records take any order among themselves.
    """
    numbered = records.selectExpr(
        "*", "row_number() over (partition by virtual_slot order by doc_id, text_crc32, size) - 1L as place"
    )
    return numbered.join(F.broadcast(slot_map), "virtual_slot").withColumn("slot", F.col("first_slot") + F.col("place"))
