"""Running aggregates and lag/lead over groups of any size.

A window function sends a whole group to one task. This module range-partitions oversized groups into blocks of
consecutive rows, which, unlike fixed time buckets, adapts to bursts and tied timestamps. The window is evaluated
per block, then combined with carry values aggregated from the group's other blocks. Groups of ordinary size are
not split and need only a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from tallylake.functions.sql import named_columns, quoted
from tallylake.operators.skew import (
    KeyDistribution,
    join_null_safe,
    measure_key_distribution,
)
from tallylake.storage import materialize

BLOCK = "_block"
UNSPLIT_BLOCK = -1

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _RunningScan:
    function: str
    value: str

    def within_block(self, window: str) -> str:
        return f"{self.function}({self.value}) OVER ({window} {_RUNNING_FRAME})"

    def block_summary(self, order_by: str) -> str:
        return f"{self.function}({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"{self.function}({summary}) OVER ({window} {_PRECEDING_FRAME})"

    def combined(self, local: str, carry: str) -> str:
        if self.function == "max":
            return f"greatest({local}, {carry})"
        return f"coalesce({local} + {carry}, {local}, {carry})"


@dataclass(frozen=True)
class _TotalScan:
    value: str

    def within_block(self, window: str) -> str:
        return f"sum({self.value}) OVER ({window} {_UNBOUNDED_FRAME})"

    def block_summary(self, order_by: str) -> str:
        return f"sum({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_UNBOUNDED_FRAME})"

    def combined(self, local: str, carry: str) -> str:
        return f"coalesce({carry}, {local})"


@dataclass(frozen=True)
class _OffsetScan:
    function: str
    value: str

    # Wrap values in a struct to distinguish a null in the adjacent row from having no adjacent row.
    def within_block(self, window: str) -> str:
        return f"{self.function}(named_struct('value', {self.value})) OVER ({window})"

    def block_summary(self, order_by: str) -> str:
        boundary_agg = "max_by" if self.function == "lag" else "min_by"
        return (
            f"{boundary_agg}(named_struct('value', {self.value}), struct({order_by}))"
        )

    def carried(self, summary: str, window: str) -> str:
        return f"{self.function}({summary}) OVER ({window})"

    def combined(self, local: str, carry: str) -> str:
        return f"coalesce({local}, {carry}).value"


Scan = _RunningScan | _TotalScan | _OffsetScan


def running_sum(value: str) -> Scan:
    """Return a scan for the cumulative sum of a SQL expression, including the current row."""
    return _RunningScan("sum", value)


def running_max(value: str) -> Scan:
    """Return a scan for the maximum non-null value up to and including the current row."""
    return _RunningScan("max", value)


def group_sum(value: str) -> Scan:
    """Return a scan for the sum over the current row's entire group."""
    return _TotalScan(value)


def previous(value: str) -> Scan:
    """Return a ``lag`` scan: the previous row's value, or null for a group's first row."""
    return _OffsetScan("lag", value)


def following(value: str) -> Scan:
    """Return a ``lead`` scan: the next row's value, or null for a group's last row."""
    return _OffsetScan("lead", value)


ROW_NUMBER = running_sum("1")


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))} " if partition_by else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(map(quoted, order_by))}"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    ``split`` holds the rows of oversized groups, if any, with a block ID that increases with the sort order.
    ``whole`` holds the remaining rows, whose block ID is ``UNSPLIT_BLOCK``. Without keys, the table is one group.
    """

    whole: DataFrame
    split: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distribution: KeyDistribution | None = None,
        distinct: bool = False,
    ) -> OrderedGroups:
        """Group a DataFrame by ``keys``, range-partitioning oversized groups into blocks.

        ``df`` is scanned several times, so pass a materialized table or a cheap view of one. Its key ``distribution``
        is measured unless provided.

        With ``distinct``, duplicate rows are removed. Oversized groups use map-side aggregation; the others are
        deduplicated after the shuffle that the scans already require.
        """
        distribution = distribution or measure_key_distribution(df, keys)
        small_df, split_df = df, None
        if distribution.hot_blocks:
            large_df = (
                join_null_safe(df, distribution.hot_keys, keys, "semi") if keys else df
            )
            small_df = (
                join_null_safe(df, distribution.hot_keys, keys, "anti")
                if keys
                else df.where("false")
            )
            large_df = large_df.distinct() if distinct else large_df
            partitioned_df = large_df.repartitionByRange(
                distribution.hot_blocks, *map(quoted, (*keys, *order_by))
            )
            # Range bounds are sampled, so materialize the block IDs: every later pass must see the same blocks.
            split_df = materialize(
                partitioned_df.withColumn(BLOCK, spark_partition_id())
            )
        if distinct:
            small_df = (
                small_df.repartition(*map(quoted, keys)) if keys else small_df
            ).distinct()
        return cls(
            small_df.withColumn(BLOCK, lit(UNSPLIT_BLOCK)),
            split_df,
            tuple(keys),
            tuple(order_by),
        )

    @property
    def has_split_groups(self) -> bool:
        return self.split is not None

    @property
    def labelled(self) -> DataFrame:
        return (
            self.split.unionByName(self.whole) if self.has_split_groups else self.whole
        )

    @property
    def rows(self) -> DataFrame:
        return self.labelled.drop(BLOCK)

    def where(self, condition: str) -> OrderedGroups:
        return self._changed(lambda df: df.where(condition))

    def derive(self, **expressions: str) -> OrderedGroups:
        return self._changed(lambda df: df.select("*", *named_columns(**expressions)))

    def drop(self, *columns: str) -> OrderedGroups:
        return self._changed(lambda df: df.drop(*columns))

    def look_up(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> OrderedGroups:
        """Left join a lookup table, which must be unique on ``join_keys``."""
        lookup_df = materialize(lookup_df) if self.has_split_groups else lookup_df
        return self._changed(lambda df: df.join(lookup_df, list(join_keys), "left"))

    def stored(self) -> OrderedGroups:
        return self._changed(materialize)

    def whole_groups(self) -> OrderedGroups:
        return replace(self, split=None)

    def split_groups(self) -> OrderedGroups:
        return replace(self, whole=self.whole.where("false"))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a column per scan. Successive calls share one shuffle and one sort."""

        def apply_scans(
            df: DataFrame,
            partition_by: Sequence[str],
            carry_df: DataFrame | None = None,
        ) -> DataFrame:
            window = _window_spec(partition_by, self.order)
            local_df = df.select(
                "*",
                *named_columns(
                    **{
                        f"_local_{name}": scan.within_block(window)
                        for name, scan in scans.items()
                    }
                ),
            )
            if carry_df is not None:
                local_df = join_null_safe(
                    local_df, broadcast(carry_df), partition_by, "left"
                )
            result_exprs = {
                name: scan.combined(
                    f"_local_{name}", "NULL" if carry_df is None else f"_carried_{name}"
                )
                for name, scan in scans.items()
            }
            return local_df.select(
                *map(quoted, df.columns), *named_columns(**result_exprs)
            )

        split_df = (
            apply_scans(self.split, (*self.keys, BLOCK), self._carries(scans))
            if self.has_split_groups
            else None
        )
        return replace(self, whole=apply_scans(self.whole, self.keys), split=split_df)

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return replace(
            self,
            whole=transform(self.whole),
            split=transform(self.split) if self.has_split_groups else None,
        )

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each block's carry values from its group's other blocks. The result is bounded: one row per group block."""
        block_keys = [*map(quoted, self.keys), BLOCK]
        order_by = ", ".join(map(quoted, self.order))
        summaries = self.split.groupBy(*block_keys).agg(
            *named_columns(
                **{
                    f"_summary_{name}": scan.block_summary(order_by)
                    for name, scan in scans.items()
                }
            )
        )
        window = _window_spec(self.keys, [BLOCK])
        carry_exprs = {
            f"_carried_{name}": scan.carried(f"_summary_{name}", window)
            for name, scan in scans.items()
        }
        return materialize(summaries.select(*block_keys, *named_columns(**carry_exprs)))
