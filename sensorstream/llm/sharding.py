"""Placement of records on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own.
The shards take turns, each claiming its most preferred free slot, until the table
is full.  Shards so own equal parts of it up to one slot, and adding or removing a
shard moves few slots besides its own.  A record's hash picks a slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Prime, and over a hundred slots for each of up to 600 shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("name between one shard and one per slot, each once")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    preferences = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset, skip = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        preferences.append((slot % size for slot in range(offset, offset + size * skip, skip)))
    table: list[str | None] = [None] * size
    free = size
    while free:
        for name, slots in zip(shards, preferences):
            if free:
                table[next(slot for slot in slots if table[slot] is None)] = name
                free -= 1
    return table


def assign_shards(records: DataFrame, shards: list[str], key: Column, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard`` to every record, by ``key``.

    Equal keys get equal shards, so a key should tell records apart; null is a
    key like others.  A ``shard`` column that is already there is replaced.  The
    lookup table is broadcast: it has ``size`` rows whatever the records are, and
    no record is moved.
    """
    table = _slots(records.sparkSession, lookup_table(shards, size))
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    placed = records.drop("shard").withColumn("__slot", slot)
    return placed.join(F.broadcast(table), "__slot", "left").drop("__slot")


def write_shards(placed: DataFrame, path: str, tasks_per_shard: int = 8) -> None:
    """Write each shard to its own folder under ``path``, with up to ``tasks_per_shard`` tasks writing one shard."""
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(tasks_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)


def _slots(spark: SparkSession, table: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(table)), "__slot int, shard string")
