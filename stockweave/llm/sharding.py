"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard's name determines a permutation of the slots in a prime-sized lookup table. Shards fill the
table in weighted round-robin order, each taking the next free slot in its permutation (Eisenbud et al.,
"Maglev", NSDI 2016). Slots are distributed as evenly as possible, and few rows are reassigned when a
shard is added or removed.
"""

import hashlib
import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Cap the lookup table size because it is broadcast. Allows 20,000 shards with 100 slots each.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard name."""

    owners: tuple[str, ...]


def build_table(
    shards: Sequence[str] | Mapping[str, float], slots: int = 65537
) -> ShardTable:
    """Build a lookup table from shard names or a name-to-weight mapping, independent of input order.

    ``slots`` must be prime, ideally over 100 times the number of shards. Keep it fixed when the shards
    change, because resizing the table reassigns nearly every row.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if (
        not weights
        or len(weights) < len(shards)
        or not all(weights)
        or min(weights.values()) <= 0
    ):
        raise ValueError(
            "give at least one shard, each with a name of its own and a positive weight"
        )
    if not max(len(weights), 2) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )

    permutations = {name: _iter_slot_permutation(name, slots) for name in weights}
    # The shard with the lowest ratio of assigned slots to weight gets the next slot.
    shard_heap = sorted((0.0, name, 0) for name in weights)
    owners: list[str | None] = [None] * slots
    for _ in range(slots):
        _, name, n_assigned = shard_heap[0]
        owners[next(slot for slot in permutations[name] if owners[slot] is None)] = name
        heapq.heapreplace(
            shard_heap, ((n_assigned + 1) / weights[name], name, n_assigned + 1)
        )
    return ShardTable(tuple(owners))


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns by hashing ``keys``, without a shuffle.

    Keys are cast to strings, so an id maps to the same shard whether it is an int, bigint or string.
    Rows with equal keys share a shard, including rows with null keys.
    """
    slots = pa.table({"slot": range(len(table.owners)), "shard": table.owners})
    slot = pmod(
        xxhash64(*(col(key).cast("string") for key in keys)), lit(len(table.owners))
    )
    lookup_table = broadcast(df.sparkSession.createDataFrame(slots))
    return df.withColumn("slot", slot).drop("shard").join(lookup_table, "slot")


def write_shards(
    df: DataFrame, table: ShardTable, path: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` as Parquet partitioned by shard, and read it back.

    Adaptive query execution splits skewed shards (e.g. from a hot key) across multiple tasks and files.
    """
    sharded = assign_shards(df, table, keys)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, isqrt(number) + 1))


def _iter_slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Iterate over a shard's slot permutation. The slot count is prime, so any stride visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    stride = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return (slot % slots for slot in count(offset, stride))
