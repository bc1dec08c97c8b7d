"""Exact trailing time-window statistics for every row.

Spark recomputes a sliding window frame from scratch for each row, which is quadratic for a dense series, and runs
the whole series in one task. This module splits dense series into tiles one window long, each including a copy of
the previous tile, and processes a tile of n rows in O(n log n). Tiles that are still too large for one task are
handled by ``dense_tiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns, quoted
from tallylake.functions.times import epoch_micros
from tallylake.operators.dense_tiles import compute_dense_tile_statistics
from tallylake.operators.skew import (
    HOT_BLOCKS,
    LARGE_BLOCK_ROWS,
    apply_in_buckets,
    join_null_safe,
    measure_key_distribution,
)

STATISTICS_SCHEMA = """
    window_count bigint, window_min double, window_max double, window_sum double, window_avg double,
    window_median double, window_std double"""


class _PrecomputedWindowIndexer(BaseIndexer):
    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.starts, self.ends


def _merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge (count, sum, squared deviations, min, max) summaries. Chan's formula avoids catastrophic cancellation."""
    count = left[0] + right[0]
    delta = right[1] / right[0] - left[1] / np.maximum(left[0], 1)
    m2 = left[2] + right[2] + delta * (left[0] * right[0] / count) * delta
    return np.stack(
        [
            count,
            left[1] + right[1],
            m2,
            np.minimum(left[3], right[3]),
            np.maximum(left[4], right[4]),
        ]
    )


def _compute_range_statistics(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute statistics for each ``values[start:end]`` by merging segments with power-of-two lengths."""
    window_sizes = ends - starts
    offsets = starts.copy()
    zeros = np.zeros(len(values))
    segments = np.stack([zeros + 1, values, zeros, values, values])
    summary = np.stack([zeros, zeros, zeros, zeros + np.inf, zeros - np.inf])
    for length in (1 << bit for bit in range(int(window_sizes.max()).bit_length())):
        indices = np.flatnonzero(window_sizes & length)
        summary[:, indices] = _merge_summaries(
            summary[:, indices], segments[:, offsets[indices]]
        )
        offsets[indices] += length
        segments = _merge_summaries(segments[:, :-length], segments[:, length:])
    count, total, m2, minimum, maximum = summary
    medians = (
        pd.Series(values)
        .rolling(_PrecomputedWindowIndexer(starts=starts, ends=ends), min_periods=1)
        .median()
    )
    return {
        "window_count": window_sizes,
        "window_min": minimum,
        "window_max": maximum,
        "window_sum": total,
        "window_avg": total / count,
        "window_median": medians.to_numpy(),
        "window_std": np.where(
            minimum == maximum, 0.0, np.sqrt(m2 / np.maximum(count - 1, 1))
        ),
    }


def with_trailing_statistics(
    df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str, window_seconds: int
) -> DataFrame:
    """Add per-group ``window_*`` statistics over the ``window_seconds`` up to each row's timestamp, inclusive.

    Values must be finite doubles and timestamps non-null. ``df`` is scanned several times, so materialize it first.
    """
    window_micros = window_seconds * 1_000_000
    input_cols = df.columns
    tile_keys = [*keys, "_tile"]

    def compute_bucket_statistics(table: pa.Table) -> pa.Table:
        group_ids = (
            table.select(tile_keys)
            .to_pandas(types_mapper=pd.ArrowDtype)
            .groupby(tile_keys, dropna=False)
            .ngroup()
        )
        sort_indices = np.lexsort((table["_micros"].to_numpy(), group_ids))
        table = table.take(sort_indices)
        # Put all groups on one monotonic timeline, more than a window apart so that no window spans two groups.
        gaps = np.where(
            np.diff(group_ids.to_numpy()[sort_indices]),
            window_micros + 1,
            np.diff(table["_micros"].to_numpy()),
        )
        timeline = np.concatenate([[0], np.minimum(gaps, window_micros + 1).cumsum()])
        starts = np.searchsorted(timeline, timeline - window_micros, "left")
        ends = np.searchsorted(timeline, timeline, "right")
        statistics = _compute_range_statistics(
            table[value_col].to_numpy(), starts, ends
        )
        return pa.table({name: table[name] for name in input_cols} | statistics).filter(
            table["_own"]
        )

    def compute_tile_statistics(tiles_df: DataFrame, num_blocks: int) -> DataFrame:
        return apply_in_buckets(
            tiles_df,
            tile_keys,
            num_blocks,
            compute_bucket_statistics,
            f"{df.schema.toNullable().toDDL()}, {STATISTICS_SCHEMA}",
        )

    key_distribution = measure_key_distribution(df, keys)
    timestamped_df = df.select(
        "*", *named_columns(_micros=epoch_micros(quoted(ts_col)))
    )
    if key_distribution.hot_keys is None:
        return compute_tile_statistics(
            timestamped_df.select("*", *named_columns(_own="true", _tile="0")),
            key_distribution.blocks,
        )
    tiled_df = _tile_hot_series(
        join_null_safe(timestamped_df, key_distribution.hot_keys, keys, "left"),
        window_micros,
    )
    tile_distribution = measure_key_distribution(tiled_df, tile_keys, LARGE_BLOCK_ROWS)
    if tile_distribution.hot_keys is None:
        return compute_tile_statistics(tiled_df, tile_distribution.blocks)
    sparse_df, dense_df = (
        join_null_safe(tiled_df, tile_distribution.hot_keys, tile_keys, how)
        for how in ("anti", "semi")
    )
    sparse_stats_df = compute_tile_statistics(sparse_df, tile_distribution.blocks)
    return sparse_stats_df.union(
        compute_dense_tile_statistics(
            dense_df, tile_keys, value_col, window_micros
        ).select(*map(quoted, sparse_stats_df.columns))
    )


def _tile_hot_series(df: DataFrame, window_micros: int) -> DataFrame:
    is_hot = f"{HOT_BLOCKS} IS NOT NULL"
    tile_expr = f"(_micros - pmod(_micros, {window_micros})) DIV {window_micros} + if(_own, 0, 1)"
    return (
        df.select(
            "*",
            *named_columns(
                _own=f"explode(if({is_hot}, array(true, false), array(true)))"
            ),
        )
        .select("*", *named_columns(_tile=f"if({is_hot}, {tile_expr}, 0)"))
        .drop(HOT_BLOCKS)
    )
