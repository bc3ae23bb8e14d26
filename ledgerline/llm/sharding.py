"""Placing rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table;
shards take turns claiming their next free slot.  Each gets nearly the same
number of slots, and when a shard leaves, few rows of the others move.  The
table has a fixed size, so it is broadcast and a row is placed in constant time.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import read_corpus
from ledgerline.session import WorkTables

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot; ``slots`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots are not a prime number")
    place = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in shards]
    stride = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + stride[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(key, slot, shard) for every row; equal keys, null ones included, share a shard.

    The key keeps its name unless that is slot or shard; then it is called slot_key or shard_key.
    """
    name = f"{key}_key" if key in ("slot", "shard") else key
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_slots(shards, slots))], "slot int, shard string")
    placed = rows.select(rows[key].alias(name), F.pmod(F.xxhash64(rows[key]), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(name, "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 64 shards by its id: doc_id, slot, shard."""
    return assign_shards(read_corpus(spark, tables_dir), "doc_id", list(SHARDS))
