"""Table and column profiles. Each reads its table once, apart from the exact counts of distinct values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.numbers import percent
from tallylake.functions.sql import literal, named_columns, quoted, named_struct
from tallylake.operators.distinct import count_distinct_values
from tallylake.operators.quantiles import QUARTILES
from tallylake.operators.relational import deduplicate_with_counts

BYTES_PER_CELL = 8
ESTIMATED_SIZE_MB = f"DOUBLE(row_count) * column_count * {BYTES_PER_CELL} / 1048576"
LARGE_COLUMN_PCT = 10
EXAMPLE_ROWS = 5

# Type names that mean the same in every file format.
PORTABLE_TYPES = {
    "INTEGER": IntegralType,
    "FLOAT": FractionalType,
    "BOOLEAN": BooleanType,
    "TIMESTAMP": (TimestampType, TimestampNTZType, DateType),
    "OBJECT": (StructType, MapType),
    "ARRAY": ArrayType,
}

# With these sizes, distinct counts have a standard error of 0.8% and quartiles a rank error below 0.1%.
HLL_BITS = 14
KLL_SIZE = 4000


def to_portable_type(data_type: DataType) -> str:
    return next(
        (
            name
            for name, kinds in PORTABLE_TYPES.items()
            if isinstance(data_type, kinds)
        ),
        "STRING",
    )


def _to_comparable_expr(column: str, data_type: DataType) -> str:
    return (
        f"to_json({column})"
        if to_portable_type(data_type) in ("OBJECT", "ARRAY")
        else column
    )


def aggregate_per_column(
    rows: DataFrame, aggregates: Callable[[str, DataType], Mapping[str, str]]
) -> DataFrame:
    """A row per column with its name, ``ordinal``, the table's ``row_count`` and the named aggregates."""

    def entry(ordinal: int, field: StructField) -> str:
        values = aggregates(quoted(field.name), field.dataType)
        return named_struct(
            column_name=literal(field.name),
            ordinal=ordinal,
            row_count="count(*)",
            **values,
        )

    entries = ", ".join(
        entry(ordinal, field) for ordinal, field in enumerate(rows.schema, start=1)
    )
    return rows.agg(*named_columns(entries=f"array({entries})")).selectExpr(
        "inline(entries)"
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """One row: the table's size, its null cells and its exact number of duplicate rows."""
    comparable = rows.select(
        *named_columns(
            **{
                f.name: _to_comparable_expr(quoted(f.name), f.dataType)
                for f in rows.schema
            }
        )
    )
    nulls = " + ".join(f"INT({quoted(column)} IS NULL)" for column in rows.columns)
    counts = named_columns(
        rows="sum(_copies)", nulls=f"sum(_copies * ({nulls}))", different="count(*)"
    )
    totals = deduplicate_with_counts(comparable, "_copies").agg(*counts).fillna(0)
    return totals.select(
        *named_columns(
            row_count="rows",
            column_count=str(len(rows.columns)),
            missing_cells="nulls",
            missing_pct=percent("missing_cells", "row_count * column_count"),
            distinct_rows="different",
            duplicate_rows="row_count - distinct_rows",
            duplicate_pct=percent("duplicate_rows", "row_count"),
            estimated_size_mb=ESTIMATED_SIZE_MB,
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Each column's type, nulls, exact number of distinct values and share of the table's bytes.

    Every column is read several times, so pass a stored table or a cheap view of one.
    """
    distinct = count_distinct_values(
        rows, [_to_comparable_expr(quoted(f.name), f.dataType) for f in rows.schema]
    )

    def aggregates(column: str, data_type: DataType) -> dict[str, str]:
        value = _to_comparable_expr(column, data_type)
        is_text = value != column or isinstance(data_type, StringType | BinaryType)
        return {
            "data_type": literal(to_portable_type(data_type)),
            "null_count": f"count_if({column} IS NULL)",
            "distinct_values": f"{distinct[value]}L",
            "size_bytes": (
                f"coalesce(sum(octet_length({value})), 0)"
                if is_text
                else f"{BYTES_PER_CELL} * count(*)"
            ),
        }

    return aggregate_per_column(rows, aggregates).selectExpr(
        "column_name",
        "ordinal",
        "data_type",
        "null_count",
        f"{percent('null_count', 'row_count')} AS null_pct",
        "distinct_values",
        "size_bytes",
        f"{percent('size_bytes', 'sum(size_bytes) OVER ()')} AS size_pct",
        "row_number() OVER (ORDER BY size_bytes DESC, ordinal) AS size_rank",
        f"size_pct > {LARGE_COLUMN_PCT} AS is_large",
    )


def sketch_columns(rows: DataFrame) -> DataFrame:
    """Each column's estimated distinct values and, for integers, its range and approximate quartiles.

    Only sketches of fixed size are shuffled. The quartiles are values of the column, exact in all 64 bits.
    """

    def aggregates(column: str, data_type: DataType) -> dict[str, str]:
        hashed = f"if({column} IS NULL, NULL, xxhash64({_to_comparable_expr(column, data_type)}))"
        sketch = f"kll_sketch_agg_bigint({column}, {KLL_SIZE})"
        numbers = {
            "min_value": f"BIGINT(min({column}))",
            **{
                name: f"kll_sketch_get_quantile_bigint({sketch}, {rank}D)"
                for name, rank in QUARTILES.items()
            },
            "max_value": f"BIGINT(max({column}))",
        }
        is_integer = isinstance(data_type, IntegralType)
        return {
            "non_null": f"count({column})",
            "distinct_estimate": f"least(hll_sketch_estimate(hll_sketch_agg({hashed}, {HLL_BITS})), count({column}))",
            **{
                name: (
                    f"if(count({column}) > 0, {number}, NULL)"
                    if is_integer
                    else "BIGINT(NULL)"
                )
                for name, number in numbers.items()
            },
        }

    return aggregate_per_column(rows, aggregates).drop("ordinal", "row_count")
