"""Common relational operations with pandas-style semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.sql import named_columns, quoted
from tallylake.operators.quantiles import exact_quantiles
from tallylake.operators.skew import join_null_safe, salted_join

AGGREGATES = {
    "count": "count({})",
    "sum": "coalesce(sum({}), 0)",
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "var": "var_samp({})",
    "nunique": "count(DISTINCT {})",
}
MEDIAN = "median"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def latest(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery. Reports use it as the current time so reruns are reproducible."""
    return df.agg(F.max(column)).scalar()


def merge(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, adding a ``side`` column that indicates each row's source.

    ``how`` is inner, left, right or outer. Overlapping non-key columns get the suffixes ``_x`` and ``_y``.
    Hot keys on the left side are salted, so pass the larger table as ``left``.
    """
    shared_cols = set(left.columns) & set(right.columns) - set(keys)
    left = left.withColumnsRenamed(
        {name: f"{name}_x" for name in shared_cols}
    ).withColumn("_left", lit(True))
    right = right.withColumnsRenamed(
        {name: f"{name}_y" for name in shared_cols}
    ).withColumn("_right", lit(True))
    side = expr(
        "CASE WHEN _left AND _right THEN 'both' WHEN _left THEN 'left_only' ELSE 'right_only' END"
    )
    return (
        salted_join(left, right, keys, how)
        .withColumn("side", side)
        .drop("_left", "_right")
    )


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Sequence[str]],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Group by ``keys`` and compute the requested aggregates for each column, named ``<column>_<aggregate>``.

    Supports the functions in ``AGGREGATES`` and an exact ``median``.
    """
    agg_specs = [
        (column, function)
        for column, functions in aggregates.items()
        for function in functions
    ]
    if unknown := {function for _, function in agg_specs} - {*AGGREGATES, MEDIAN}:
        raise ValueError(f"Unknown aggregates: {sorted(unknown)}")
    if not keys or not agg_specs:
        raise ValueError("Name at least one key and one aggregate")
    if drop_null_keys:
        df = df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    agg_exprs = {
        f"{column}_{function}": AGGREGATES[function].format(quoted(column))
        for column, function in agg_specs
        if function != MEDIAN
    }
    aggregated_df = df.groupBy(*map(quoted, keys)).agg(
        *named_columns(_rows="count(*)", **agg_exprs)
    )
    for column in (column for column, function in agg_specs if function == MEDIAN):
        medians = exact_quantiles(df, keys, column, {f"{column}_{MEDIAN}": 0.5})
        aggregated_df = join_null_safe(aggregated_df, medians, keys, "left")
    return aggregated_df.select(
        *map(
            quoted, [*keys, *(f"{column}_{function}" for column, function in agg_specs)]
        )
    )


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Duplicates are aggregated map-side, before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_col))


def uniform_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or return all rows if there are fewer.

    Rows are selected by a hash of their unique ``keys``, so the sample depends only on the seed and the data, not on
    partitioning or task retries. Each task emits only its ``sample_size`` rows with the lowest hashes.
    """
    key_cols = [quoted(key) for key in keys]
    return df.orderBy(xxhash64(lit(seed), *key_cols), *key_cols).limit(sample_size)


def map_chunks(
    df: DataFrame,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Apply ``function`` to pandas chunks of at most ``chunk_rows`` rows; its output must match ``schema``.

    Chunks have Arrow-backed columns, so nullable 64-bit integers do not lose precision.
    """
    if chunk_rows < 1:
        raise ValueError("A chunk needs at least one row")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_rows):
                result = function(
                    batch.slice(offset, chunk_rows).to_pandas(
                        types_mapper=pd.ArrowDtype
                    )
                )
                if len(result):
                    yield from pa.Table.from_pandas(
                        result, arrow_schema, preserve_index=False
                    ).to_batches()

    return df.mapInArrow(map_batches, schema)
