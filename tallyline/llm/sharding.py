"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. In turn, the
shards claim the next free slot they like best until the table is full. Every shard then owns almost
the same number of slots, and adding or removing a shard moves little besides the slots that it gains
or gives up. A document is placed by a join with the table on the slot its key hashes to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.rows import read_documents

#: A prime. It bounds the broadcast table, and should be at least a hundred times the number of shards.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot.

    A shard's preferences are start, start + step, start + 2 * step, ... modulo the table's size. As
    that is a prime, each of these orders visits every slot.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be different names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be a prime, not {slots}")
    wish, step = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        wish.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for claim in range(slots):
        shard = claim % len(shards)
        while owner[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % slots
        owner[wish[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The shard of every document: doc_id, slot and shard.

    A document's key is its id together with its text, so repeated rows share a shard while rows
    without an id still spread.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, slots))],
                                  "slot long, shard string")
    placed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents spread over 64 shards."""
    return assign_shards(read_documents(spark, folder), [f"shard-{n:03d}" for n in range(64)])
