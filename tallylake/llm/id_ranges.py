"""Deterministic range partitioning of ids into shards of roughly equal byte size.

Spark's range partitioner samples randomly, so its output files would differ between runs. This module samples by a
hash of the id instead, so the range boundaries depend only on the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, ceil, col, floor, get, greatest, lit, when

from tallylake.llm.frames import long_array, uniform

MAX_SHARD_BYTES = 512 * 2**20
MAX_SHARDS = 200_000
SAMPLES_PER_SHARD = 64


def shard_count(total_bytes: float) -> int:
    """Return sqrt(size in MiB) shards until they reach ``MAX_SHARD_BYTES``, so small tables still use many cores."""
    target_shards = max(
        math.sqrt(total_bytes / 2**20), total_bytes / MAX_SHARD_BYTES, 1
    )
    return min(math.ceil(target_shards), MAX_SHARDS)


@dataclass(frozen=True)
class IdRanges:
    """Shard boundaries. ``cuts`` holds the inclusive lower bound of each shard after shard 0; null ids go to shard 0."""

    cuts: tuple[int, ...]

    def shard_of(self, key: Column) -> Column:
        """Return the shard index for ``key`` by binary search over the boundaries."""
        if not self.cuts:
            return lit(0)
        boundaries = long_array(self.cuts)
        steps = lit([1 << bit for bit in reversed(range(len(self.cuts).bit_length()))])

        def advance(shard: Column, step: Column) -> Column:
            return when(
                get(boundaries, shard + step - 1) <= key, shard + step
            ).otherwise(shard)

        return aggregate(steps, lit(0), advance)

    def deal(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``shard`` column and repartition to one partition per shard."""
        return df.withColumn("shard", self.shard_of(col(key_col))).repartitionById(
            len(self.cuts) + 1, "shard"
        )


def compute_id_ranges(
    row_sizes: DataFrame, key_col: str, num_shards: int | None = None
) -> IdRanges:
    """Compute at most ``num_shards`` ranges of ``key_col`` from a materialized DataFrame with per-row ``bytes``."""
    if num_shards is not None and not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")
    total_bytes = row_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_shards = num_shards or shard_count(total_bytes)
    if num_shards == 1 or not total_bytes:
        return IdRanges(())
    bytes_per_sample = total_bytes / (num_shards * SAMPLES_PER_SHARD)
    weight = ceil(greatest("bytes", lit(bytes_per_sample)))
    running_window = Window.orderBy(key_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_fraction = (F.sum("weight").over(running_window) - col("weight")) / F.sum(
        "weight"
    ).over(full_window)
    lower_bounds = (
        row_sizes.where(
            col(key_col).isNotNull()
            & (uniform(key_col) * bytes_per_sample < col("bytes"))
        )
        .groupBy(key_col)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("shard", floor(preceding_fraction * num_shards))
        .where("shard > 0")
        .groupBy("shard")
        .agg(F.min(key_col))
    )
    return IdRanges(tuple(sorted(bound for _, bound in lower_bounds.collect())))
