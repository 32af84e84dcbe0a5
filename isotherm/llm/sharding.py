"""Sharding over fixed virtual slots.

Records hash into thousands of slots, which never change; a small map says
which shard has each slot.  Balancing edits the map, so only the records of
moved slots travel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.storage import stored

SLOTS = 4096


def rebalance(shard_of: np.ndarray, weight: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot map until no exchange between the heaviest and the lightest shard evens them out.

    Each step moves one slot, or swaps two, so that their difference comes
    nearest to zero.
    """
    shard_of = shard_of.copy()
    load = np.bincount(shard_of, weights=weight, minlength=shards).astype(np.int64)
    for _ in range(len(weight) * 4):
        heavy, light = int(load.argmax()), int(load.argmin())
        gap = load[heavy] - load[light]
        mine, other = np.flatnonzero(shard_of == heavy), np.flatnonzero(shard_of == light)
        other = other[np.argsort(weight[other], kind="stable")]
        sizes = np.concatenate([[0], weight[other]])
        at = np.clip(np.searchsorted(sizes, weight[mine] - gap / 2), 0, len(sizes) - 1)
        at = np.stack([np.maximum(at - 1, 0), at])
        moved = weight[mine] - sizes[at]
        left = np.where((moved > 0) & (moved < gap), np.abs(gap - 2 * moved), gap)
        row, slot = np.unravel_index(left.argmin(), left.shape) if left.size else (0, 0)
        if not left.size or left[row, slot] >= gap:
            break
        shard_of[mine[slot]] = light
        if at[row, slot]:
            shard_of[other[at[row, slot] - 1]] = heavy
        load[heavy] -= moved[row, slot]
        load[light] += moved[row, slot]
    return shard_of


def _newest(earlier: DataFrame, shards: int) -> tuple[int, np.ndarray]:
    """The newest version of a stored map and its shards; slots of shards that are no more are dealt in turn."""
    version = earlier.agg(F.max("version")).first()[0]
    if version is None:
        raise ValueError("the earlier map is empty")
    shard_of = np.full(SLOTS, -1)
    for r in earlier.where(F.col("version") == version).select("virtual_slot", "shard").collect():  # SLOTS rows
        shard_of[r["virtual_slot"]] = r["shard"]
    gone = np.flatnonzero((shard_of < 0) | (shard_of >= shards))
    shard_of[gone] = gone % shards
    return version, shard_of


def shard(docs: DataFrame, shards: int = 16, earlier: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal ``docs`` (doc_id, text) to shards of nearly equal bytes.

    Returns the placed documents (doc_id, size, text_crc32, virtual_slot,
    shard, and slot: the gapless place in the shard) and the stored map
    (version, virtual_slot, shard, bytes).  Version 1 deals the slots in turn,
    version 2 is edited by their bytes.  With the map of an ``earlier`` run,
    its newest version is edited instead, so that few slots move; the result
    is added to that map as the next version.  size is the UTF-8 bytes of the text
    plus one, so null and empty texts count as one.  A record's virtual slot
    comes from its id and its text; repeated rows share it.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.length(data).cast("long") + 1).alias("size"), F.crc32(data).alias("text_crc32"))
    sized = stored(sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int")), "sizes")

    weight, rows = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():  # SLOTS rows at most
        weight[r["virtual_slot"]], rows[r["virtual_slot"]] = r["b"], r["n"]
    version, start = _newest(earlier, shards) if earlier is not None else (1, np.arange(SLOTS) % shards)
    edited = rebalance(start, weight, shards)
    before = np.zeros(SLOTS, np.int64)
    for s in range(shards):
        own = np.flatnonzero(edited == s)
        before[own] = np.cumsum(rows[own]) - rows[own]
    lines = [(v, i, int(m[i]), int(weight[i]), int(before[i])) for v, m in ((version, start), (version + 1, edited)) for i in range(SLOTS)]
    table = docs.sparkSession.createDataFrame(lines, "version int, virtual_slot int, shard int, bytes long, before long")
    if earlier is not None:
        table = earlier.select("version", "virtual_slot", "shard", "bytes", F.lit(None).cast("long").alias("before")).unionByName(table.where(F.col("version") > version))
    table = stored(table, "slot-map")

    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    current = F.broadcast(table.where(F.col("version") == version + 1).select("virtual_slot", "shard", "before"))
    placed = sized.withColumn("within", within).join(current, "virtual_slot").withColumn("slot", F.col("before") + F.col("within") - 1)
    return placed.drop("before", "within"), table.drop("before")
