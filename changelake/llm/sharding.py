"""Placement of rows on shards by a lookup table that hardly changes when shards come or go.

Every shard has its own order of preference over the slots of a prime-sized table: a
permutation given by an offset and a step, both hashes of the shard's name. The shards
take turns, each claiming its most preferred free slot, until the table is full. So all
shards own nearly the same number of slots, and adding or removing one moves few others.
A row's slot is a hash of its key, and the table, whose size is fixed, is broadcast: each
row is placed by one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime well above one hundred times the usual number of shards keeps shares within 1%.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each of ``size`` slots, the index in ``shards`` of the shard that owns it.

    Raises ValueError for no shards, repeated names, a size that is not prime or
    fewer slots than shards.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and be distinct")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "little") % size)
        steps.append(int.from_bytes(digest[8:16], "little") % (size - 1) + 1 if size > 2 else 1)
    # The turn order must not depend on the order in which the caller lists the shards.
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    owner, free = [-1] * size, size
    while free:
        for i in turns:
            while owner[places[i]] >= 0:
                places[i] = (places[i] + steps[i]) % size
            owner[places[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place(df: DataFrame, key: Column | str, shards: Sequence[str], size: int = TABLE_SIZE,
          slot: str = "slot", shard: str = "shard") -> DataFrame:
    """``df`` with the ``slot`` of each row's key and the name of the ``shard`` that owns it.

    Equal keys always meet on one shard; rows with a null key share one slot. Columns of
    ``df`` that are named like the new ones are replaced. An empty table stays empty.
    """
    key = F.col(key) if isinstance(key, str) else key
    spark = df.sparkSession
    owned = spark.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))], "s int, name string")
    kept = [c for c in df.columns if c not in (slot, shard)]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                     F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("s"))
    return (rows.join(F.broadcast(owned), "s")
            .select("row.*", F.col("s").alias(slot), F.col("name").alias(shard)))
