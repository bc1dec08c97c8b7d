"""Column expressions and join helpers shared by the corpus operators. Everything here runs in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tallylake.llm.sieve import split_by_bloom_filter
from tallylake.operators.skew import get_broadcast_row_limit
from tallylake.storage import new_folder_path, scratch_space

WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def valid_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` for pure ASCII strings."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single literal, whatever its length. ``values`` must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{stem}"
    while name in existing_names:
        name += "_"
    return name


def fits_broadcast(df: DataFrame, entry_count: Column | None = None) -> bool:
    """Check whether a materialized DataFrame is within the library's broadcast row limit.

    ``entry_count`` is the total size of a row's arrays and maps; each entry counts as an additional row.
    """
    row_weight = lit(1) if entry_count is None else 1 + greatest(entry_count, lit(0))
    return (df.agg(F.sum(row_weight)).first()[0] or 0) <= get_broadcast_row_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, entry_count: Column | None = None) -> DataFrame:
    return broadcast(df) if fits_broadcast(df, entry_count) else df


def left_join_as_struct(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    entry_count: Column | None = None,
) -> tuple[DataFrame, str]:
    """Left join the materialized ``lookup`` onto ``df`` as one struct column, which is null for unmatched rows.

    ``join_keys`` maps columns of ``lookup`` to expressions over ``df``, compared with null-safe equality. Returns the
    joined DataFrame and the struct column's name, which does not collide with the input columns. A lookup too large
    to broadcast uses a shuffle join: a Bloom filter lets unmatched rows skip the shuffle, and adaptive query
    execution splits skewed keys.
    """
    struct_col = unique_column_name(df, "note")
    structs = lookup.select(struct("*").alias(struct_col))
    condition = reduce(
        and_, (expr.eqNullSafe(col(struct_col)[key]) for key, expr in join_keys.items())
    )
    if fits_broadcast(lookup, entry_count):
        return df.join(broadcast(structs), condition, "left"), struct_col
    candidates, unmatched = split_by_bloom_filter(df, lookup, join_keys, struct_col)
    return (
        candidates.join(structs, condition, "left").union(
            unmatched.withColumn(struct_col, lit(None))
        ),
        struct_col,
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Write the result of a multi-step job to a new directory and clean up its intermediate data."""
    path = path or new_folder_path(spark, "result")
    with scratch_space(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
