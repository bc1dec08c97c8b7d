"""Hot key detection, plus joins and ranking that tolerate data skew.

Sampling only affects partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallylake.functions.sql import quoted
from tallylake.storage import materialize

BLOCK_ROWS_SETTING = "spark.tallylake.blockRows"
MIN_BLOCK_ROWS = 20_000
MAX_BLOCK_ROWS = 2_000_000
MAX_BLOCKS = 200_000
BLOCKS_PER_CORE = 4
SAMPLES_PER_BLOCK = 100

# Minimum block size for operations that take seconds in one task but need many shuffles once a group is split.
LARGE_BLOCK_ROWS = 500_000

BROADCAST_ROWS_SETTING = "spark.tallylake.broadcastRows"
BROADCAST_ROWS = 500_000

# Up to this rank Spark applies a group limit on the map side (spark.sql.optimizer.windowGroupLimitThreshold).
MAP_SIDE_RANK_LIMIT = 1000

HOT_BLOCKS = "_hot_blocks"


def block_rows(
    spark: SparkSession, total_rows: int, min_block_rows: int = MIN_BLOCK_ROWS
) -> int:
    """Return the block size: the row limit for one key in one task. A table never exceeds ``MAX_BLOCKS`` blocks."""
    target_size = total_rows // (
        BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    default_size = min(max(target_size, min_block_rows), MAX_BLOCK_ROWS)
    return max(
        int(spark.conf.get(BLOCK_ROWS_SETTING, None) or default_size),
        math.ceil(total_rows / MAX_BLOCKS),
    )


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows across its keys.

    ``hot_keys`` lists the keys with more than one block of rows, with the number of blocks each needs; it is None
    when there are none. Each has over a block's worth of sampled rows, so there are at most about ``MAX_BLOCKS`` of
    them regardless of table size, which makes them safe to broadcast.
    """

    blocks: int
    hot_blocks: int = 0
    hot_keys: DataFrame | None = None


def measure_key_distribution(
    df: DataFrame, keys: Sequence[str], min_block_rows: int = MIN_BLOCK_ROWS
) -> KeyDistribution:
    """Count and sample rows to detect hot keys. ``df`` is scanned twice, so pass a materialized table or a cheap view."""
    spark = df.sparkSession
    total_rows = df.count()
    block_size = block_rows(spark, total_rows, min_block_rows)
    num_blocks = max(1, math.ceil(total_rows / block_size))
    if num_blocks == 1:
        return KeyDistribution(num_blocks)
    if not keys:
        return KeyDistribution(num_blocks, num_blocks)
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_size)
    hot_df = (
        df.select(*map(quoted, keys))
        .sample(fraction, seed=0)
        .groupBy(*map(quoted, keys))
        .agg(expr(f"INT(ceil(count(*) / {block_size * fraction}D)) AS {HOT_BLOCKS}"))
        .where(f"{HOT_BLOCKS} > 1")
    )
    hot_keys = hot_df.toArrow()
    if not hot_keys.num_rows:
        return KeyDistribution(num_blocks)
    return KeyDistribution(
        num_blocks,
        sum(hot_keys[HOT_BLOCKS].to_pylist()),
        broadcast(spark.createDataFrame(hot_keys, hot_df.schema)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how in ("right", "outer"):
        joined_df = joined_df.withColumns(
            {key: coalesce(quoted(key), alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, right or outer join, salting the hot keys of ``left`` across several tasks.

    Each hot key gets one salt value per block, and the matching rows of ``right`` are replicated for each salt. This
    also covers outer joins and joins that feed an aggregate, which adaptive query execution (AQE) cannot split.
    """
    if how not in ("inner", "left", "right", "outer"):
        raise ValueError(f"Unknown join type {how!r}")
    hot_keys = measure_key_distribution(left, keys).hot_keys
    if hot_keys is None:
        return join_null_safe(left, right, keys, how)
    # A content hash cannot separate duplicate rows of a hot key, so salt by row position. Materialize the salts,
    # because a task retried after executor loss must send every row to the same partition as before.
    salt = expr(f"INT(pmod(xxhash64(monotonically_increasing_id()), {HOT_BLOCKS}))")
    hot_rows = materialize(
        join_null_safe(left, hot_keys, keys).withColumn("_salt", salt).drop(HOT_BLOCKS)
    )
    salted_left = hot_rows.unionByName(
        join_null_safe(left, hot_keys, keys, "anti").withColumn("_salt", lit(0))
    )
    replicated_right = join_null_safe(right, hot_keys, keys, "left").withColumn(
        "_salt", expr(f"explode(sequence(0, coalesce({HOT_BLOCKS}, 1) - 1))")
    )
    joined_df = join_null_safe(
        salted_left.withColumn("_in_many", lit(True)),
        replicated_right,
        [*keys, "_salt"],
        how,
    )
    # A hot key always has rows in `left`, so an unmatched replica is an artifact of salting and must be dropped.
    return joined_df.where(f"_in_many OR {HOT_BLOCKS} IS NULL").drop(
        "_salt", "_in_many", HOT_BLOCKS
    )


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, None) or BROADCAST_ROWS)


def is_broadcastable(df: DataFrame) -> bool:
    """Count a narrow, materialized table and return whether it is within the broadcast row limit."""
    return df.count() <= get_broadcast_row_limit(df.sparkSession)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a narrow, materialized lookup table: broadcast it if small enough, otherwise use a salted join."""
    if is_broadcastable(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Each input partition is reduced to ``limit`` rows per group before the final shuffle by group.
    """

    def take_top_n(input_df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

    if limit > MAP_SIDE_RANK_LIMIT:
        df = take_top_n(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return take_top_n(df, *keys)


def apply_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a vectorised function to hash buckets of complete groups, avoiding the overhead of one call per group.

    Hot groups must already be split or filtered out. ``num_blocks`` is the block count from ``measure_key_distribution``.
    """
    num_buckets = max(
        num_blocks, BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    bucketed_df = df.withColumn(
        "_bin", pmod(xxhash64(*map(quoted, keys)), lit(num_buckets))
    )
    return bucketed_df.groupBy("_bin").applyInArrow(function, schema)
