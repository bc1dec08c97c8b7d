"""Declarative data quality checks.

A table's checks compile to a single aggregation, so it is scanned once, plus once per relationship check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tallylake.functions.numbers import percent
from tallylake.functions.sql import (
    explode_structs,
    literal,
    lookup,
    named_columns,
    quoted,
    named_struct,
)
from tallylake.functions.text import matches
from tallylake.operators.relational import union_with_table_name

# Check kind -> its settings. If any are listed, at least one must be set.
KINDS = {
    "row_count": ("minimum", "maximum"),
    "column_exists": (),
    "numeric_type": (),
    "of_type": ("data_type",),
    "not_null": (),
    "unique": (),
    "regex": ("pattern",),
    "between": ("minimum", "maximum"),
    "accepted_range": ("minimum", "maximum"),
    "in_set": ("values",),
    "accepted_values": ("values",),
    "positive_values": (),
    "expression_is_true": ("expression",),
    "relationships": ("parent",),
}

# Test kind -> reporting category. Test names are matched against the kinds in this order.
CATEGORIES = {
    "not_null": "Data Quality",
    "unique": "Data Integrity",
    "relationships": "Referential Integrity",
    "accepted_values": "Domain Validation",
    "expression_is_true": "Business Logic",
    "accepted_range": "Range Validation",
}
OTHER_CATEGORY = "Other Tests"


@dataclass(frozen=True)
class Check:
    """A data quality constraint on a table. Bounds are inclusive, and nulls violate only ``not_null``.

    ``relationships`` treats ``column`` as a foreign key to the column of the same name in the ``parent`` table. For
    ``expression_is_true``, ``column`` is only a label for the rule.
    """

    kind: str
    column: str = "*"
    minimum: Any = None
    maximum: Any = None
    values: Sequence | None = None
    pattern: str | None = None
    expression: str | None = None
    data_type: str | None = None
    parent: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"Unknown kind of check {self.kind!r}")
        settings = KINDS[self.kind]
        if settings and all(getattr(self, setting) is None for setting in settings):
            raise ValueError(f"A {self.kind} check needs {' or '.join(settings)}")


Suite = Mapping[str, Sequence[Check]]
OpenTable = Callable[[str], DataFrame]


def suite_from_config(config: Mapping[str, Sequence[Mapping[str, Any]]]) -> Suite:
    """Build a suite from a JSON config of the form ``{table: [{"kind": ..., "column": ...}]}``."""
    return {
        table: [Check(**settings) for settings in checks]
        for table, checks in config.items()
    }


def _range_condition(value_expr: str, check: Check) -> str:
    bounds = ((">=", check.minimum), ("<=", check.maximum))
    return " AND ".join(
        f"{value_expr} {operator} {literal(bound)}"
        for operator, bound in bounds
        if bound is not None
    )


def _pass_condition(check: Check, column_type: DataType) -> str:
    value_expr = quoted(check.column)
    if check.kind == "regex":
        return matches(f"STRING({value_expr})", check.pattern)
    # If a column's type has drifted to string, still compare it numerically; non-numeric values fail.
    operands = (
        [0]
        if check.kind == "positive_values"
        else [check.minimum, check.maximum, *(check.values or ())]
    )
    if isinstance(column_type, StringType) and any(
        isinstance(operand, int | float) for operand in operands
    ):
        value_expr = f"try_cast({value_expr} AS DOUBLE)"
    if check.kind in ("in_set", "accepted_values"):
        return f"{value_expr} IN ({', '.join(map(literal, check.values)) or 'NULL'})"
    return (
        f"{value_expr} > 0"
        if check.kind == "positive_values"
        else _range_condition(value_expr, check)
    )


def failure_count_expr(check: Check, schema: StructType) -> str:
    """Return the aggregate expression that counts a check's failures, or NULL if its column is missing."""
    column = quoted(check.column)
    match check.kind:
        case "row_count":
            return f"NOT ({_range_condition('count(*)', check)})"
        case "expression_is_true":
            return f"count_if(NOT ({check.expression}))"
        case "column_exists":
            return literal(check.column not in schema.names)
        case _ if check.column not in schema.names:
            return "NULL"
        case "numeric_type":
            return literal(not isinstance(schema[check.column].dataType, NumericType))
        case "of_type":
            return literal(
                schema[check.column].dataType != DataType.fromDDL(check.data_type)
            )
        case "not_null":
            return f"count_if({column} IS NULL)"
        case "unique":
            return f"count({column}) - count(DISTINCT {column})"
    return f"count({column}) - count_if({_pass_condition(check, schema[check.column].dataType)})"


def _count_orphan_rows(df: DataFrame, column: str, parent_df: DataFrame) -> Column:
    """Count rows with no matching parent key. Aggregates before the join so that a hot key joins as a single row."""
    key_counts_df = (
        df.groupBy(*named_columns(value=quoted(column)))
        .count()
        .where("value IS NOT NULL")
    )
    orphans_df = key_counts_df.join(
        parent_df.select(*named_columns(value=quoted(column))), "value", "anti"
    )
    return orphans_df.agg(expr("coalesce(sum(count), 0)")).scalar()


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], open_table: OpenTable | None = None
) -> DataFrame:
    """Return one row per check: ``kind``, ``category``, ``column_name``, ``failing``, ``success`` and ``row_count``.

    A check on a missing column fails with a null ``failing`` instead of raising. ``open_table`` loads the
    parent tables for relationship checks.
    """
    agg_exprs, orphan_counts = {}, {}
    for index, check in enumerate(checks):
        if check.kind == "relationships" and check.column in df.columns:
            orphan_counts[f"failing_{index}"] = _count_orphan_rows(
                df, check.column, open_table(check.parent)
            )
        else:
            agg_exprs[f"failing_{index}"] = (
                f"BIGINT({failure_count_expr(check, df.schema)})"
            )
    results_expr = explode_structs(
        named_struct(
            kind=literal(check.kind),
            column_name=literal(check.column),
            failing=f"failing_{index}",
        )
        for index, check in enumerate(checks)
    )
    return (
        df.agg(*named_columns(row_count="count(*)", **agg_exprs))
        .withColumns(orphan_counts)
        .selectExpr(results_expr, "row_count")
        .select(
            "*",
            *named_columns(
                success="failing <=> 0",
                category=lookup("kind", CATEGORIES, literal(OTHER_CATEGORY)),
            ),
        )
    )


def run_suite(open_table: OpenTable, suite: Suite) -> DataFrame:
    """Run ``evaluate_checks`` on every table in a suite and union the results with a ``table_name`` column."""
    return union_with_table_name(
        {
            name: evaluate_checks(open_table(name), suite[name], open_table)
            for name in suite
            if suite[name]
        }
    )


def summarize(results_df: DataFrame, by: str = "table_name") -> DataFrame:
    """Return passed and failed check counts and the success rate per table or per ``category``."""
    return results_df.groupBy(by).agg(
        *named_columns(
            checks="count(*)",
            passed="count_if(success)",
            failed="count_if(NOT success)",
            success_pct=percent("passed", "checks"),
            overall_status="if(failed = 0, 'PASSED', 'FAILED')",
        )
    )


def model_test_results(open_table: OpenTable, suite: Suite) -> DataFrame:
    """Run a suite and return its results as model tests, each with a name, category and PASS or FAIL status."""
    return run_suite(open_table, suite).select(
        *named_columns(
            model_name="table_name",
            test_name="kind || '_' || column_name",
            category="category",
            failures="failing",
            status="if(success, 'PASS', 'FAIL')",
        )
    )
