"""Exploratory data analysis report for a table, computed exactly over all rows.

The report is a long-format table with columns ``section``, ``column_name``, ``item`` and ``value``:

* ``overview``: counts of rows, columns, missing cells and duplicate rows
* ``statistics``: missing and distinct counts for every column; moments, zeros and quantiles for numeric columns and
  string lengths for the others
* ``histogram``: row counts per equal-width bin of each numeric column
* ``frequent_values``: the most frequent values of each column
* ``correlation``: Pearson correlation of each pair of numeric columns, with the second column in ``item``
* ``missing_patterns``: row counts per combination of null columns
* ``warning``: potential data quality issues, each with the value that triggered it

The per-column sections are all derived from a single value-count aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence, Set
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import NumericType

from tallylake.functions.numbers import is_finite, safe_divide, stable_dispersion
from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    quoted,
    named_struct,
)
from tallylake.operators.quantiles import quantiles_from_counts
from tallylake.operators.relational import union_all
from tallylake.operators.skew import top_n_per_group
from tallylake.profiling.tables import profile_table
from tallylake.session import run_in_parallel
from tallylake.storage import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Warning name -> (report item to check, condition on its value).
WARNINGS = {
    "duplicate_rows": ("duplicate_rows", "value > 0"),
    "constant": ("distinct", "value = 1"),
    "unique": ("distinct_share", "value = 1"),
    "imbalanced": ("commonest_share", "value > 0.9 AND value < 1"),
    "missing": ("missing_share", "value > 0.01"),
    "zeros": ("zero_share", "value > 0.1"),
    "not_finite": ("not_finite", "value > 0"),
    "skewed": ("skewness", "abs(value) > 20"),
}
HIGH_CORRELATION = 0.9


def explore(df: DataFrame, bins: int = 10, frequent: int = 10) -> DataFrame:
    """Build a materialized table's report, with ``bins`` histogram bins and the top ``frequent`` values per column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    value_counts_df = materialize(_count_values(df, numeric_cols))
    numeric_counts_df = value_counts_df.where(is_finite("number")).select(
        "column_name", "number", "copies"
    )
    column_stats_df = materialize(
        numeric_counts_df.groupBy("column_name").agg(
            *named_columns(
                low="min(number)",
                high="max(number)",
                size="sum(copies)",
                mean="sum(number * copies) / size",
            )
        )
    )
    # One row per column, so the size of this broadcast is bounded by the schema.
    counts_with_stats_df = numeric_counts_df.join(
        broadcast(column_stats_df), "column_name"
    )
    all_finite_cols = {
        row.column_name
        for row in column_stats_df.where(f"size = {df.count()}").collect()
    }
    section_builders = [
        lambda: _unpivot_to_section(
            "overview", profile_table(df).withColumn("column_name", lit("*"))
        ),
        lambda: _unpivot_to_section(
            "statistics", _compute_cardinality(value_counts_df)
        ),
        lambda: _unpivot_to_section(
            "statistics", _compute_moments(counts_with_stats_df)
        ),
        lambda: _unpivot_to_section(
            "statistics", _compute_quantiles(numeric_counts_df)
        ),
        lambda: _compute_histograms(counts_with_stats_df, bins),
        lambda: _find_frequent_values(value_counts_df, frequent),
        lambda: _count_missing_patterns(df),
        *(
            [lambda: _compute_correlations(df, numeric_cols, all_finite_cols)]
            if len(numeric_cols) > 1
            else []
        ),
    ]
    report_df = union_all(
        run_in_parallel(
            df.sparkSession, lambda builder: materialize(builder()), section_builders
        )
    )
    return report_df.unionByName(_build_warnings(report_df))


def _build_section(
    section: str,
    df: DataFrame,
    item_expr: str,
    value_expr: str,
    column_expr: str = "column_name",
) -> DataFrame:
    return df.select(
        *named_columns(
            section=literal(section),
            column_name=column_expr,
            item=item_expr,
            value=f"DOUBLE({value_expr})",
        )
    )


def _unpivot_to_section(section: str, wide_df: DataFrame) -> DataFrame:
    map_entries = ", ".join(
        f"{literal(name)}, DOUBLE({quoted(name)})"
        for name in wide_df.columns
        if name != "column_name"
    )
    long_df = wide_df.selectExpr("column_name", f"explode(map({map_entries}))").where(
        "value IS NOT NULL"
    )
    return _build_section(section, long_df, "key", "value")


def _count_values(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    def build_value_struct(name: str) -> str:
        number_expr = quoted(name) if name in numeric_cols else "NULL"
        return named_struct(
            column_name=literal(name),
            text=f"STRING({quoted(name)})",
            number=f"DOUBLE({number_expr})",
        )

    values_df = df.selectExpr(explode_structs(map(build_value_struct, df.columns)))
    return values_df.groupBy("column_name", "text", "number").agg(
        *named_columns(copies="count(*)")
    )


def _compute_cardinality(value_counts_df: DataFrame) -> DataFrame:
    return value_counts_df.groupBy("column_name").agg(
        *named_columns(
            missing="sum(if(text IS NULL, copies, 0))",
            missing_share="missing / sum(copies)",
            distinct="count(text)",
            distinct_share=safe_divide("count(text)", "sum(copies) - missing"),
            commonest_share=safe_divide(
                "max(if(text IS NULL, 0, copies))", "sum(copies) - missing"
            ),
            min_length="min(if(number IS NULL, length(text), NULL))",
            max_length="max(if(number IS NULL, length(text), NULL))",
            not_finite=f"sum(if(NOT {is_finite('number')}, copies, 0))",
        )
    )


def _compute_moments(counts_with_stats_df: DataFrame) -> DataFrame:
    def central_moment(order: int) -> str:
        return f"(sum(copies * pow(if(low = high, 0, number - mean), {order})) / sum(copies))"

    return counts_with_stats_df.groupBy("column_name").agg(
        *named_columns(
            min="min(number)",
            max="max(number)",
            mean="max(mean)",
            std=f"sqrt(try_divide({central_moment(2)} * sum(copies), sum(copies) - 1))",
            skewness=f"try_divide({central_moment(3)}, pow({central_moment(2)}, 1.5))",
            kurtosis=f"try_divide({central_moment(4)}, pow({central_moment(2)}, 2)) - 3",
            zero_share="sum(if(number = 0, copies, 0)) / sum(copies)",
            negative_share="sum(if(number < 0, copies, 0)) / sum(copies)",
        )
    )


def _compute_quantiles(numeric_counts_df: DataFrame) -> DataFrame:
    return quantiles_from_counts(
        numeric_counts_df, ["column_name"], "number", "copies", QUANTILES
    )


def _compute_histograms(counts_with_stats_df: DataFrame, bins: int) -> DataFrame:
    bin_index = f"least(floor({bins} * {safe_divide('number - low', 'high - low')}), {bins - 1})"
    binned_df = counts_with_stats_df.groupBy(
        "column_name", "low", "high", *named_columns(bin=bin_index)
    ).agg(*named_columns(copies="sum(copies)"))
    bin_edges = ", ".join(
        f"low + (high - low) * {edge} / {bins}" for edge in ("bin", "(bin + 1)")
    )
    return _build_section(
        "histogram",
        binned_df,
        f"format_string('%02d: %.6g to %.6g', bin + 1, {bin_edges})",
        "copies",
    )


def _find_frequent_values(value_counts_df: DataFrame, frequent: int) -> DataFrame:
    top_values_df = top_n_per_group(
        value_counts_df.where("text IS NOT NULL"),
        ["column_name"],
        [desc("copies"), "text"],
        frequent,
    )
    return _build_section("frequent_values", top_values_df, "text", "copies")


def _count_missing_patterns(df: DataFrame) -> DataFrame:
    null_name_exprs = ", ".join(
        f"if({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in df.columns
    )
    patterns_df = df.groupBy(
        *named_columns(pattern=f"concat_ws(', ', {null_name_exprs})")
    ).count()
    return _build_section(
        "missing_patterns",
        patterns_df,
        "if(pattern = '', '(complete)', pattern)",
        "count",
        "'*'",
    )


def _compute_correlations(
    df: DataFrame, numeric_cols: Sequence[str], all_finite_cols: Set[str]
) -> DataFrame:
    """Correlate each column pair over the rows where both are finite. ``all_finite_cols`` are finite in every row."""
    finite_df = df.selectExpr(
        *(
            f"if({is_finite(f'DOUBLE({c})')}, {c}, NULL) AS {c}"
            for c in map(quoted, numeric_cols)
        )
    )

    def pairwise_stddev(column: str, other_col: str) -> str:
        paired_expr = (
            quoted(column)
            if other_col in all_finite_cols
            else f"if({quoted(other_col)} IS NULL, NULL, {quoted(column)})"
        )
        return stable_dispersion("stddev_pop", paired_expr)

    def build_correlation_struct(left_col: str, right_col: str) -> str:
        # corr() raises an error for a constant column in ANSI mode.
        covariance = f"covar_pop({quoted(left_col)}, {quoted(right_col)})"
        coefficient = f"try_divide({covariance}, {pairwise_stddev(left_col, right_col)} * {pairwise_stddev(right_col, left_col)})"
        return named_struct(
            column_name=literal(left_col), other=literal(right_col), r=coefficient
        )

    correlations_df = finite_df.agg(
        *named_columns(
            entries=f"array({', '.join(build_correlation_struct(*pair) for pair in combinations(numeric_cols, 2))})"
        )
    )
    return _build_section(
        "correlation", correlations_df.selectExpr("inline(entries)"), "other", "r"
    )


def _build_warnings(report_df: DataFrame) -> DataFrame:
    threshold_clauses = " ".join(
        f"WHEN section IN ('overview', 'statistics') AND item = {literal(item)} AND {condition} THEN {literal(name)}"
        for name, (item, condition) in WARNINGS.items()
    )
    correlation_clause = f"WHEN section = 'correlation' AND abs(value) > {HIGH_CORRELATION} THEN 'correlated_with_' || item"
    flagged_df = report_df.select(
        "*",
        *named_columns(warning=f"CASE {threshold_clauses} {correlation_clause} END"),
    ).where("warning IS NOT NULL")
    return _build_section("warning", flagged_df, "warning", "value")
