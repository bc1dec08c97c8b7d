"""Recommend the narrowest data type for each column and downcast columns accordingly."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from tallylake.functions.sql import literal, quoted
from tallylake.operators.distinct import count_distinct_values
from tallylake.profiling.tables import aggregate_per_column

CATEGORY = "category"
CATEGORY_MAX_DISTINCT_SHARE = 0.5
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}

_FLOAT_MAX = float(np.finfo(np.float32).max)


def _get_candidate_types(
    column: str, data_type: DataType, distinct_counts: Mapping[str, int]
) -> dict[str, str]:
    """Map each narrower candidate type to an aggregate condition that checks whether the column fits it."""
    if isinstance(data_type, IntegralType):
        return {
            type_name: f"min({column}) > {-(2 ** (bits - 1))}L AND max({column}) < {2 ** (bits - 1) - 1}L"
            for type_name, bits in INTEGER_BITS.items()
            if bits < INTEGER_BITS.get(data_type.simpleString(), 64)
        }
    if isinstance(data_type, DoubleType):
        return {"float": f"max(abs(nanvl({column}, 0D))) <= {literal(_FLOAT_MAX)}"}
    if isinstance(data_type, StringType):
        is_low_cardinality = (
            f"{distinct_counts[column]}L < {CATEGORY_MAX_DISTINCT_SHARE} * count(*)"
        )
        return {CATEGORY: f"count({column}) > 0 AND {is_low_cardinality}"}
    return {}


def advise_types(rows: DataFrame) -> dict[str, str]:
    """Recommend a type for each column based on all rows. ``category`` marks strings suited to dictionary encoding."""
    distinct_counts = count_distinct_values(
        rows,
        [quoted(f.name) for f in rows.schema if isinstance(f.dataType, StringType)],
    )

    def build_agg_exprs(column: str, data_type: DataType) -> dict[str, str]:
        candidates = _get_candidate_types(column, data_type, distinct_counts)
        candidate_exprs = [
            f"if({condition}, {literal(type_name)}, NULL)"
            for type_name, condition in candidates.items()
        ]
        return {
            "advised_type": f"coalesce({', '.join([*candidate_exprs, literal(data_type.simpleString())])})"
        }

    return {
        row.column_name: row.advised_type
        for row in aggregate_per_column(rows, build_agg_exprs).collect()
    }


def suggestions(profile_df: DataFrame, row_count: int) -> DataFrame:
    """Suggest storage optimizations for the columns that ``profile_columns`` flagged as large."""
    is_low_cardinality = f"distinct_values < {CATEGORY_MAX_DISTINCT_SHARE * row_count}"
    rules = {
        "Store it as a category: few of its values differ": f"data_type = 'STRING' AND {is_low_cardinality}",
        "Decide on a default for its nulls": "data_type = 'STRING' AND null_count > 0",
        "Check whether a narrower integer type holds it": "data_type = 'INTEGER'",
        "Use single precision if that is exact enough": "data_type = 'FLOAT'",
    }
    suggestion_exprs = ", ".join(
        f"if({condition}, {literal(message)}, NULL)"
        for message, condition in rules.items()
    )
    large_columns_df = profile_df.where("is_large")
    return large_columns_df.selectExpr(
        "column_name",
        "size_pct",
        f"explode(array_compact(array({suggestion_exprs}))) AS suggestion",
    )


def downcast_columns(rows: DataFrame, advised_types: Mapping[str, str]) -> DataFrame:
    """Cast numeric columns to their advised types. Strings are unchanged: Parquet already dictionary-encodes them."""
    numeric_types = {
        column: dtype
        for column, dtype in advised_types.items()
        if dtype in (*INTEGER_BITS, "float")
    }
    return rows.withColumns(
        {
            column: col(quoted(column)).cast(dtype)
            for column, dtype in numeric_types.items()
        }
    )
