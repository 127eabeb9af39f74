"""Place documents in shards of near equal size through fixed virtual slots.

A document's text decides its slot, so equal texts share one.  A table maps
slots to shards; it is stored in versions, and rebalancing moves few slots in
a new version instead of placing every document anew.  Where a slot outweighs
a whole shard, its heavy texts get slots of their own; only a text that
outweighs a shard by itself is divided, by document.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.textbuffer import unused_name
from stockroom.session import materialize

SLOTS = 4096
PARTS = 1024  # of a text that outweighs a shard
EXTRA_BYTES = 8  # what a document takes besides its text


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + EXTRA_BYTES).cast("long")


@dataclass
class SlotMap:
    version: int
    shards: int
    parts: dict[int, list[int]]  # the shard of each part of a slot
    texts: dict[int, int] = field(default_factory=dict)  # texts, by hash, with a slot of their own


def text_key(text: str = "text") -> Column:
    return F.xxhash64(text)


def part_of(parts: int | Column, part_by: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(part_by), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def with_slot(rows: DataFrame, key: Column, texts: dict[int, int], name: str = "slot") -> DataFrame:
    """Add the slot of each text hash, which is below ``SLOTS`` unless the text has its own."""
    slot = F.pmod(key, F.lit(SLOTS)).cast("int")
    if not texts:
        return rows.withColumn(name, slot)
    own_key, own = unused_name(rows, "own_key"), unused_name(rows, "own_slot")
    # At most SLOTS texts have one.
    pairs = F.from_json(F.lit(json.dumps([{own_key: text, own: at} for text, at in texts.items()])), f"array<struct<{own_key}:long,{own}:int>>")
    table = rows.sparkSession.range(1).select(F.inline(pairs))
    return rows.join(F.broadcast(table), key == F.col(own_key), "left").withColumn(name, F.coalesce(own, slot)).drop(own_key, own)


def slot_sizes(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot, at most twice ``SLOTS`` entries, from columns slot and size."""
    found = rows.groupBy("slot").agg(F.sum("size"), F.count(F.lit(1))).collect()
    return {slot: (size, n) for slot, size, n in found}


def assign(sizes: dict[int, tuple[int, int]], shards: int, divided: dict[int, list[int]] | None = None) -> SlotMap:
    """The first map: the heaviest slot goes to the lightest shard, again and again.

    Slots stay whole but for those in ``divided``, which gives the bytes of their parts.
    """
    rows = sum(n for _, n in sizes.values())
    divided = divided or {}
    # The parts of a whole slot share a shard; they only bound what one task numbers.
    parts = {slot: [0] * (len(divided[slot]) if slot in divided else -(-n * SLOTS // (4 * rows))) for slot, (_, n) in sizes.items()}
    items = [(size, slot, -1) for slot, (size, _) in sizes.items() if slot not in divided]
    items += [(size, slot, part) for slot, own in divided.items() for part, size in enumerate(own)]
    loads = [(0, shard) for shard in range(shards)]
    for size, slot, part in sorted(items, key=lambda x: (-x[0], x[1], x[2])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        if part < 0:
            parts[slot] = [shard] * len(parts[slot])
        else:
            parts[slot][part] = shard
    return SlotMap(0, shards, parts)


def first_map(rows: DataFrame, shards: int) -> SlotMap:
    """The first map for documents given by doc_id, text hash (key) and size."""
    sizes = slot_sizes(with_slot(rows, F.col("key"), {}))
    total = sum(size for size, _ in sizes.values())
    crowded = [slot for slot, (size, _) in sizes.items() if size * shards > total]
    texts, divided = {}, {}
    if crowded:
        heavy = with_slot(rows, F.col("key"), {}).where(F.col("slot").isin(crowded)).groupBy("key", "slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        # Fewer than SLOTS texts can weigh more than an average slot.
        for own, (key, slot, size, n) in enumerate(heavy.where(F.col("size") * SLOTS > total).orderBy("key").collect(), SLOTS):
            texts[key], sizes[own] = own, (size, n)
            sizes[slot] = (sizes[slot][0] - size, sizes[slot][1] - n)
            if size * shards > total:
                divided[own] = [0] * PARTS
        if divided:
            # Fewer than ``shards`` texts, of PARTS parts each.
            parts = with_slot(rows, F.col("key"), texts).where(F.col("slot").isin([*divided])).groupBy("slot", part_of(PARTS).alias("part")).agg(F.sum("size"))
            for slot, part, size in parts.collect():
                divided[slot][part] = size
    found = assign({slot: x for slot, x in sizes.items() if x[1]}, shards, divided)
    found.texts = texts
    return found


def rebalance(old: SlotMap, sizes: dict[int, tuple[int, int]], shards: int, slack: float = 0.02) -> SlotMap:
    """The next version for new sizes or another number of shards, moving only what lies above a fair share.

    A shard may exceed that by ``slack``.  Slots that the old map lacks are new.
    """
    parts = {slot: list(old.parts.get(slot, [-1])) for slot in {*old.parts, *sizes}}
    held: dict[int, list[tuple[float, int, int]]] = {shard: [] for shard in range(shards)}
    moving = []
    for slot, own in parts.items():
        size = sizes.get(slot, (0, 0))[0]
        if len(set(own)) == 1:  # parts on one shard stay together
            held.get(own[0], moving).append((size, slot, -1))
        else:
            for part, shard in enumerate(own):
                held.get(shard, moving).append((size / len(own), slot, part))
    fair = sum(s for s, _ in sizes.values()) / shards
    loads = []
    for shard, items in held.items():
        load = sum(size for size, _, _ in items)
        for item in sorted(items, reverse=True):
            if load > fair * (1 + slack) and load - item[0] >= fair * (1 - slack):
                moving.append(item)
                load -= item[0]
        loads.append((load, shard))
    heapq.heapify(loads)
    for size, slot, part in sorted(moving, reverse=True):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        if part < 0:
            parts[slot] = [shard] * len(parts[slot])
        else:
            parts[slot][part] = shard
    return SlotMap(old.version + 1, shards, parts, old.texts)


def as_table(spark: SparkSession, slots: SlotMap) -> DataFrame:
    """One row per slot: version, shards, slot, the shard of each part, and the hash of the text whose own slot it is, if any."""
    text = {slot: key for key, slot in slots.texts.items()}
    rows = [{"version": slots.version, "shards": slots.shards, "slot": slot, "parts": parts, "text": text.get(slot)} for slot, parts in sorted(slots.parts.items())]
    kind = "array<struct<version:int,shards:int,slot:int,parts:array<int>,text:long>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def save(spark: SparkSession, slots: SlotMap, folder: str) -> None:
    """Add the map to a folder of versions; one that exists is an error."""
    as_table(spark, slots).coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={slots.version}")


def load(spark: SparkSession, folder: str, version: int) -> SlotMap:
    rows = spark.read.parquet(f"{folder.rstrip('/')}/version={version}").collect()
    texts = {r["text"]: r["slot"] for r in rows if r["text"] is not None}
    return SlotMap(version, rows[0]["shards"] if rows else 1, {r["slot"]: list(r["parts"]) for r in rows}, texts)


def place(docs: DataFrame, slots: SlotMap, key: Column, part_name: str = "slot_part") -> DataFrame:
    """Add ``shard`` and the part of its slot (``part_name``) to all rows; a slot that the map lacks goes to shard ``slot modulo shards``.

    ``key`` is the hash of the text.
    """
    slot, parts = unused_name(docs, "slot_key"), unused_name(docs, "slot_shards")
    table = as_table(docs.sparkSession, slots).select(F.col("slot").alias(slot), F.col("parts").alias(parts))
    # The map has at most twice SLOTS rows.
    out = with_slot(docs, key, slots.texts, slot).join(F.broadcast(table), slot, "left")
    part = F.coalesce(part_of(F.size(parts)), F.lit(0))
    shard = F.coalesce(F.get(parts, part), F.pmod(slot, F.lit(slots.shards))).cast("int")
    return out.withColumns({"shard": shard, part_name: F.struct(F.col(slot).alias("slot"), part.alias("part"))}).drop(slot, parts)


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document (doc_id, text) goes: doc_id, size, text_crc32, shard, position, virtual_slot.

    Equal texts share a shard unless they outweigh one.  Positions count from
    0 within a shard without gaps.  A null text has the size of an empty one
    and a null checksum; null texts count as equal.  Repeated rows are placed
    each.
    """
    rows = materialize(docs.select(F.col("doc_id").cast("long"), text_size().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), text_key().alias("key")), "sized")
    placed = place(rows, first_map(rows, shards), F.col("key"))
    # Each part of a slot is numbered by itself, after all that come before it in its shard.
    counts = placed.groupBy("shard", "slot_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("slot_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("slot_part").orderBy("doc_id", "text_crc32")) - 1
    # There are at most a few parts for each slot, and PARTS for each divided text.
    numbered = placed.withColumn("_own", own).join(F.broadcast(starts), "slot_part")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_own")).alias("position"), F.col("slot_part.slot").alias("virtual_slot"))


def sharded(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All documents and columns with ``shard`` (0 to ``shards`` - 1), which replaces a column of that name.

    Equal texts share a shard unless they outweigh one; null texts count as equal.
    """
    rows = docs.select("doc_id", text_size().alias("size"), text_key().alias("key"))
    part = unused_name(docs, "slot_part")
    return place(docs, first_map(rows, shards), text_key(), part).drop(part)
