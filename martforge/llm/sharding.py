"""Stable placement of documents on shards with a permutation-filled lookup table.

Each shard lists all slots of a prime-sized table in its own order. The shards take turns, each
claiming the first free slot of its list, so that every shard owns an equal part of the table. A
document's slot is a hash of its id. When a shard is added or removed, most slots keep their owner.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537  # prime, so that every step size visits every slot


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index into ``shards`` of every slot's owner. ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    start = [xxhash.xxh3_64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner, claimed = np.full(slots, -1), 0
    while True:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            owner[start[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def place_documents(docs: DataFrame, shards: list[str]) -> DataFrame:
    """One row per document: ``doc_id``, ``slot`` and ``shard``.

    The table has ``SLOTS`` rows whatever the number of documents, so it is broadcast. Rows that
    repeat an id share a shard; rows without an id are placed by their text, and so spread out.
    """
    owners = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards).tolist())], "slot long, shard string")
    key = F.coalesce(F.col("doc_id").cast("string"), "text", F.lit(""))
    placed = docs.select("doc_id", F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias("slot"))
    return placed.join(F.broadcast(owners), "slot").select("doc_id", "slot", "shard")
