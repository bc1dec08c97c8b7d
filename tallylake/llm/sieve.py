"""A Bloom filter built from SQL functions, so most texts skip the shuffle when joining with a large key table.

The filter is a table of bitmaps. A key's hash selects one bitmap and a few bits within it. It uses at most two bytes
per key, so a broadcast can cover hundreds of times more keys than broadcasting the keys themselves.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

# Spark's bitmap size, and the number of bitmaps that fit in the 64 MB broadcast limit.
BITMAP_BITS = 2**15
MAX_BITMAPS = 2**14

BITS_PER_KEY = 16
PROBES = 3

# With fewer bits per key, the false positive rate would exceed one third.
MIN_BITS_PER_KEY = 2.5


def _bloom_positions(
    key: Sequence[Column], num_bitmaps: int
) -> tuple[Column, list[Column]]:
    key_hash = xxhash64(*key)
    bits = [
        pmod(xxhash64(key_hash, lit(probe)), lit(BITMAP_BITS)).cast("int")
        for probe in range(PROBES)
    ]
    return pmod(key_hash, lit(num_bitmaps)), bits


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(F.hex(substring(bitmap, shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return getbit(byte, bit % 8).eqNullSafe(1)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], name: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in the materialized ``lookup_df`` and non-matches.

    ``keys`` maps columns of ``lookup_df`` to expressions over ``rows``; matching is null-safe. ``name`` is an unused
    name for a temporary column. If there are too many keys for the largest filter, every row is a possible match.
    """
    num_keys = lookup_df.count()
    num_bitmaps = min(
        math.ceil((num_keys + 1) * BITS_PER_KEY / BITMAP_BITS), MAX_BITMAPS
    )
    if num_keys * MIN_BITS_PER_KEY > num_bitmaps * BITMAP_BITS:
        return rows, rows.limit(0)
    bitmap_index, bits = _bloom_positions([col(key) for key in keys], num_bitmaps)
    # Deduplicate keys first, then repartition so each bitmap is built in one task instead of partially in every task.
    bloom_df = (
        lookup_df.select(bitmap_index.alias("number"), array(*bits).alias("bits"))
        .distinct()
        .repartition("number")
        .select("number", explode("bits").alias("bit"))
        .groupBy("number")
        .agg(bitmap_construct_agg(col("bit").cast("long")).alias("bitmap"))
        .select(struct("*").alias(name))
    )
    # Cast to the lookup table's types, because equal values of different types hash differently.
    bitmap_index, bits = _bloom_positions(
        [expr.cast(lookup_df.schema[key].dataType) for key, expr in keys.items()],
        num_bitmaps,
    )
    joined_df = rows.join(
        broadcast(bloom_df), bitmap_index == col(name)["number"], "left"
    )
    might_match = reduce(and_, (_is_bit_set(col(name)["bitmap"], bit) for bit in bits))
    return joined_df.where(might_match).drop(name), joined_df.where(~might_match).drop(
        name
    )
