"""Consistent document sharding using a Maglev hashing lookup table (Eisenbud et al., 2016)."""

import itertools
import math
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.operators.joins import broadcast_if_small

TABLE_SLOTS = 65_537


def build_lookup_table(shards: Iterable[int], n_slots: int = TABLE_SLOTS) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    Shards are visited round-robin, and each takes the next free slot in its own permutation of the slots.
    Slot counts therefore differ by at most one, and adding or removing a shard remaps few slots other
    than its own. ``n_slots`` must be prime so that every stride visits every slot.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    if n_slots < 2 or any(
        n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError("n_slots must be prime")

    def iter_preferred_slots(shard: int):
        start, stride = divmod(xxhash.xxh3_128_intdigest(str(shard)), n_slots - 1)
        return (
            position % n_slots
            for position in itertools.count(start % n_slots, stride + 1)
        )

    table: list = [None] * n_slots
    round_robin = itertools.cycle(
        [(shard, iter_preferred_slots(shard)) for shard in shards]
    )
    for shard, preferred_slots in itertools.islice(round_robin, n_slots):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: int | Iterable[int], n_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without shuffling the documents.

    ``shards`` is either a shard count or the shard ids. The slot is a hash of ``doc_id``, so rows with the
    same id go to the same shard regardless of source or text. Rows with a null id are hashed by text.
    Existing ``slot`` and ``shard`` columns are replaced; all other columns are preserved.
    """
    table = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, n_slots
    )
    slots = docs.sparkSession.createDataFrame(
        pa.table({"slot": range(n_slots), "shard": pa.array(table, pa.int32())})
    )
    doc_id = F.col("doc_id").cast("long")
    slot = F.pmod(
        F.when(doc_id.isNull(), F.xxhash64("text")).otherwise(F.xxhash64(doc_id)),
        F.lit(n_slots),
    )
    docs_with_slot = docs.drop("slot", "shard").select(
        F.struct("*").alias("row"), slot.alias("slot")
    )
    return docs_with_slot.join(broadcast_if_small(slots, n_slots), "slot").select(
        "row.*", "slot", "shard"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int | Iterable[int], n_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new path as Parquet partitioned by shard, and read it back.

    Large shards are written by multiple tasks. Empty shards have no partition directory.
    """
    sharded_docs = assign_shards(docs, shards, n_slots)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def build_shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return the document count, text size in bytes and an order-independent checksum for each shard."""
    return sharded_docs.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_bytes"),
        F.pmod(F.sum(F.xxhash64("doc_id", "text").cast("decimal(20)")), F.lit(2**62))
        .cast("long")
        .alias("checksum"),
    )
