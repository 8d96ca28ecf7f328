"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming the first slot of its
order that is still free, until none is. A document belongs to the shard that
holds the slot of its hash. Shards hold equal numbers of slots, give or take
one, and when a shard comes or goes few documents move between the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import read
from venuegrid.session import fresh_work_dir

SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot."""
    if slots < 3 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above 2")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, and no more of them than slots")
    hashes = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    place = [int.from_bytes(h[:8], "big") % slots for h in hashes]
    step = [int.from_bytes(h[8:], "big") % (slots - 1) + 1 for h in hashes]
    owners, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), slots)):
            while owners[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owners[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def place_documents(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of each document.

    The lookup table has ``slots`` rows whatever the number of documents, so
    it is broadcast. Rows with one doc_id go to one shard; so do all rows
    without any. Columns ``slot`` and ``shard`` from an earlier placement are
    replaced.
    """
    docs = docs.drop("slot", "shard")
    owners = [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, slots))]
    table = docs.sparkSession.createDataFrame(owners, "slot int, shard string")
    placed = docs.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*docs.columns, "slot", "shard")


def write_shards(docs: DataFrame, folder: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Write whole documents to ``folder``, which must not exist yet, with a subfolder for each shard; returns them as stored.

    With adaptive execution, large shards are split over several tasks and
    files, and small ones share a task.
    """
    placed = place_documents(docs, shards, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, written by shard."""
    return write_shards(read(spark, root, "documents"), fresh_work_dir(spark, "shards"))
