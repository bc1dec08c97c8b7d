"""Exact quantiles that, unlike ``percentile`` and ``median``, do not need a group's values to fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns, quoted
from tallylake.operators.ordered import OrderedGroups, group_sum, running_sum
from tallylake.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has a non-null value, with a quantile column per entry in ``probabilities``.

    Quantile p is at position p * (n - 1) of the sorted values, with linear interpolation between adjacent values.
    """
    value_counts = (
        df.where(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*map(quoted, keys), *named_columns(_value=quoted(value_col)))
        .agg(*named_columns(_copies="count(*)"))
    )
    return quantiles_from_counts(
        materialize(value_counts), keys, "_value", "_copies", probabilities
    )


def quantiles_from_counts(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles from a materialized frequency table with one row per group and value."""
    ranked = OrderedGroups.of(value_counts, keys, [value_col]).scan(
        _through=running_sum(count_col), _total=group_sum(count_col)
    )

    def quantile_expr(probability: float) -> str:
        position = f"({literal(float(probability))} * (_total - 1))"
        lower, upper = (
            f"min(if(_through > {rounding}({position}), {value_col}, NULL))"
            for rounding in ("floor", "ceil")
        )
        interpolated = f"{lower} + (DOUBLE({upper}) - {lower}) * max({position} % 1)"
        return f"if({lower} = {upper}, DOUBLE({lower}), {interpolated})"

    columns = named_columns(
        **{
            name: quantile_expr(probability)
            for name, probability in probabilities.items()
        }
    )
    return ranked.rows.groupBy(*map(quoted, keys)).agg(*columns)
