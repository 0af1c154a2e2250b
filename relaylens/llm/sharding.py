"""Place documents on shards by a lookup table that the shards fill in turns.

Each shard prefers the slots of a prime-sized table in an order of its own.  The shards
take turns claiming the next free slot they prefer until the table is full, so all get almost equally
many slots, and adding or removing a shard moves few others.  A document's key hashes to a
slot; the table is broadcast, so placing a row costs one lookup and no shuffle.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("needs between one and as many shards as slots, each named once")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    hashed = [blake2b(s.encode(), digest_size=16).digest() for s in shards]
    at = [int.from_bytes(h[:8], "little") % slots for h in hashed]
    skip = [int.from_bytes(h[8:], "little") % (slots - 1) + 1 for h in hashed]
    table, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + skip[i]) % slots
            table[at[i]] = i
            free -= 1
    return table


def place(documents: DataFrame, key: str = "doc_id", shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``documents`` with the ``slot`` and ``shard`` of each row (columns of these names are replaced).

    Equal keys share a shard.  A null key has a slot of its own like any other value.
    """
    spark = documents.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    rows = documents.drop("slot", "shard")
    rows = rows.withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*rows.columns, "shard")
