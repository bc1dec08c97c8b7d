"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards take turns claiming the next
free slot in their permutation until the table is full, which gives each its share to within one slot. A row's key
hashes to a slot and the broadcast table maps it to a shard, so assignment takes constant time and needs no shuffle.
As long as the table size is unchanged, adding or removing a shard moves few rows other than that shard's own.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from tallylake.functions.sql import quoted
from tallylake.llm.frames import long_array, unique_column_name

MIN_SLOTS = 2**16
SLOTS_PER_SHARD = 100

# Caps the broadcast table size. This is enough to balance about 40,000 shards to within one percent.
MAX_SLOTS = 4_200_000


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def lookup_table_size(num_shards: int) -> int:
    """Return the table size: the first prime after a power of two, so it rarely changes with the shard count."""
    return next(
        filter(
            _is_prime,
            count(max(MIN_SLOTS, 1 << (num_shards * SLOTS_PER_SHARD).bit_length())),
        )
    )


def slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Return all slots in a shard's preference order. ``num_slots`` is prime, so any stride visits every slot."""
    digest = int.from_bytes(hashlib.sha256(f"shard {shard}".encode()).digest())
    quotient, offset = divmod(digest, num_slots)
    stride = 1 + quotient % (num_slots - 1)
    return ((offset + step * stride) % num_slots for step in range(num_slots))


def build_lookup_table(weights: Sequence[float], num_slots: int) -> list[int]:
    """Build the slot-to-shard table. Shards get slots in proportion to their weight; weight 0 disables a shard."""
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    if not (len(weights) <= num_slots <= MAX_SLOTS and _is_prime(num_slots)):
        raise ValueError(
            f"The table size must be a prime between the number of shards and {MAX_SLOTS}"
        )
    preferences = [slot_preferences(shard, num_slots) for shard in range(len(weights))]
    turn_heap = sorted(
        (1 / weight, shard, 1) for shard, weight in enumerate(weights) if weight
    )
    table = [-1] * num_slots
    for _ in range(num_slots):
        _, shard, turn = turn_heap[0]
        table[next(slot for slot in preferences[shard] if table[slot] < 0)] = shard
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    keys: Sequence[str] = ("doc_id",),
    num_slots: int | None = None,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. ``shards`` is a count of equally weighted shards, or one weight per shard.

    Only the key columns are read. Equal keys, including nulls, map to the same shard, so duplicate rows are
    co-located. Empty input produces empty output.
    """
    weights = [1.0] * shards if isinstance(shards, int) else shards
    num_slots = num_slots or lookup_table_size(len(weights))
    slot_col = unique_column_name(df, "slot")
    shard_col = unique_column_name(df, "shard")
    shard_by_slot = long_array(build_lookup_table(weights, num_slots)).cast(
        "array<int>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias(slot_col, shard_col)
    )
    key_slot = pmod(xxhash64(*map(quoted, keys)), lit(num_slots)).cast("int")
    sharded_df = df.join(broadcast(lookup_df), key_slot == col(slot_col))
    return sharded_df.withColumns(
        {"slot": col(slot_col), "shard": col(shard_col)}
    ).drop(slot_col, shard_col)


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition and sort rows by shard. Oversized shards are split across multiple tasks."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows to a new folder as Parquet, partitioned by ``shard``."""
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(folder)
