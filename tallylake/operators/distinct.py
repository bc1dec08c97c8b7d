"""Exact distinct counts, with at most about one block of distinct values per task.

Cardinality estimates only affect partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType

from tallylake.functions.sql import named_columns
from tallylake.operators.skew import (
    LARGE_BLOCK_ROWS,
    block_rows,
    join_null_safe,
    measure_key_distribution,
)
from tallylake.session import run_in_parallel

# Approximate size of a numeric entry in a hash aggregate. String and binary data count as an extra entry per this many bytes.
ENTRY_BYTES = 64


def count_distinct_values(df: DataFrame, expressions: Sequence[str]) -> dict[str, int]:
    """Count the distinct non-null values of each SQL expression.

    Several ``count(DISTINCT ...)`` in one aggregate make a task hold all values of its partition, each in an entry as wide
    as all the columns. Each expression is instead scanned and counted separately, so pass a materialized table or a cheap view.
    """
    if not expressions:
        return {}
    data_types = [field.dataType for field in df.selectExpr(*expressions).schema]
    total_rows, *entry_estimates = df.selectExpr(
        "count(*)", *map(_estimate_entries, expressions, data_types)
    ).first()
    block_size = block_rows(df.sparkSession, total_rows, LARGE_BLOCK_ROWS)
    block_counts = {
        expression: math.ceil(estimate / block_size)
        for expression, estimate in zip(expressions, entry_estimates)
    }

    def count_distinct(expression: str) -> int:
        values = df.select(*named_columns(value=expression)).where("value IS NOT NULL")
        if block_counts[expression] > 1:
            values = _repartition_by_value(values, block_counts[expression])
        return values.distinct().count()

    return dict(
        zip(
            block_counts, run_in_parallel(df.sparkSession, count_distinct, block_counts)
        )
    )


def _estimate_entries(expression: str, data_type: DataType) -> str:
    estimate = f"approx_count_distinct({expression})"
    if not isinstance(data_type, StringType | BinaryType):
        return estimate
    byte_length = f"DOUBLE(octet_length({expression}))"
    return f"{estimate} + coalesce(least(sum({byte_length}), {estimate} * max({byte_length})), 0) / {ENTRY_BYTES}"


def _repartition_by_value(values: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by value before aggregating. Only hot values, which are few, are deduplicated first."""
    distribution = measure_key_distribution(values, ["value"], LARGE_BLOCK_ROWS)
    if distribution.hot_keys is not None:
        hot_values, other_values = (
            join_null_safe(values, distribution.hot_keys, ["value"], how)
            for how in ("semi", "anti")
        )
        values = other_values.unionByName(hot_values.distinct())
    return values.repartition(max(num_blocks, distribution.blocks), "value")
