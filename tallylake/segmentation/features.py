"""Customer purchase features, their summary statistics, and feature selection for clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallylake.functions.numbers import safe_divide, stable_dispersion
from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    named_struct,
)
from tallylake.operators.quantiles import QUARTILES, exact_quantiles
from tallylake.profiling.tables import aggregate_per_column
from tallylake.session import create_local_df
from tallylake.storage import materialize
from tallylake.warehouse.marts import TOP_MATERIALS

BUSINESS_FEATURES = ("total_sold_quantity", "foc_ratio", "total_sold_transactions")
STRATEGIES = ("business", "statistical", "hybrid")
MIN_VARIANCE = 0.01
MAX_HYBRID_FEATURES = 10

# Sum fractions as decimals so the result does not depend on row order. This gives identical features to customers
# with identical data and keeps reruns deterministic.
WEIGHTED_FOC_RATIO = safe_divide(
    "sum(CAST(quantity * share AS DECIMAL(38, 18)))", "sum(quantity)"
)

_AGGREGATES = {
    "total_sold_quantity": "sum(quantity)",
    "total_sold_transactions": "sum(transactions)",
    "active_materials_count": "count_if(quantity > 0)",
    "material_concentration": safe_divide(
        "sum(CAST(quantity AS DECIMAL(19)) * quantity)", "pow(sum(quantity), 2)"
    ),
    "foc_ratio": WEIGHTED_FOC_RATIO,
    "max_foc_ratio": "max(share)",
    "avg_transaction_size": safe_divide("sum(quantity)", "sum(transactions)"),
}
_TOP_MATERIAL_FEATURES = {
    f"top_{rank}_material_{measure}": (rank, measure)
    for rank in range(1, TOP_MATERIALS + 1)
    for measure in ("quantity", "transactions")
}
FEATURES = (*_AGGREGATES, *_TOP_MATERIAL_FEATURES)


def _aggregate_per_customer(
    metrics: DataFrame, customers: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    input_columns = named_columns(
        quantity="total_sold_quantity",
        transactions="total_sold_transactions",
        share="foc_ratio",
    )
    totals = (
        metrics.select("customer_id", "material_id", *input_columns)
        .groupBy("customer_id")
        .agg(*named_columns(**aggregates))
    )
    zero_fill_columns = [name for name in aggregates if name != "max_foc_ratio"]
    return (
        customers.select("customer_id")
        .join(totals, "customer_id", "left")
        .fillna(0, zero_fill_columns)
    )


def own_features(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate each customer's per-material metrics into features that do not depend on other customers."""
    return _aggregate_per_customer(metrics, customers, _AGGREGATES)


def all_features(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``own_features`` plus quantity and transactions for the three best-selling materials among ``customers``."""
    metrics = materialize(metrics.join(customers.select("customer_id"), "customer_id"))
    volumes = metrics.groupBy("material_id").agg(
        F.sum("total_sold_quantity").alias("volume")
    )
    top_materials = volumes.orderBy(desc("volume"), "material_id").take(TOP_MATERIALS)
    material_by_rank = {
        rank: row.material_id for rank, row in enumerate(top_materials, start=1)
    }
    top_material_aggregates = {
        name: f"sum(if(material_id = {literal(material_by_rank.get(rank))}, {measure}, 0))"
        for name, (rank, measure) in _TOP_MATERIAL_FEATURES.items()
    }
    return _aggregate_per_customer(
        metrics, customers, _AGGREGATES | top_material_aggregates
    )


def unpivot_features(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot feature columns into rows of ``feature`` and ``value``."""
    return features.selectExpr(
        explode_structs(
            named_struct(feature=literal(name), value=f"DOUBLE({name})")
            for name in feature_names
        )
    )


def describe(features: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, standard deviation, range and exact quartiles. Expects materialized input."""
    stats = aggregate_per_column(
        features.select(*FEATURES),
        lambda column, _: {
            "value_count": f"count({column})",
            "mean_value": f"avg({column})",
            "std_value": f"if(count({column}) > 1, {stable_dispersion('stddev_samp', column)}, NULL)",
            "min_value": f"DOUBLE(min({column}))",
            "max_value": f"DOUBLE(max({column}))",
        },
    ).withColumnRenamed("column_name", "feature")
    quartiles = exact_quantiles(
        unpivot_features(features), ["feature"], "value", QUARTILES
    )
    return stats.join(quartiles, "feature", "left").select(
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_variances(features: DataFrame) -> dict[str, float | None]:
    """Compute each feature's population variance, treating nulls as 0."""
    aggregates = {
        name: stable_dispersion("var_pop", f"coalesce({name}, 0)") for name in FEATURES
    }
    return features.agg(*named_columns(**aggregates)).first().asDict()


def _select_by_strategy(variances: Mapping[str, float | None]) -> dict[str, list[str]]:
    statistical = [name for name in FEATURES if (variances[name] or 0) > MIN_VARIANCE]
    hybrid = list(dict.fromkeys([*BUSINESS_FEATURES, *statistical]))[
        :MAX_HYBRID_FEATURES
    ]
    return {"statistical": statistical, "hybrid": hybrid}


def select_features(features: DataFrame, strategy: str) -> list[str]:
    """Select the business features, those above ``MIN_VARIANCE`` (statistical), or the first ten of their union (hybrid)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"Unknown feature strategy {strategy!r}")
    return (
        list(BUSINESS_FEATURES)
        if strategy == "business"
        else _select_by_strategy(compute_variances(features))[strategy]
    )


def build_selection_report(features: DataFrame) -> DataFrame:
    """Report each feature's variance, business and statistical selection flags, and position in the hybrid set."""
    variances = compute_variances(features)
    selected = _select_by_strategy(variances)
    hybrid_positions = {
        name: position for position, name in enumerate(selected["hybrid"], start=1)
    }
    rows = [
        (
            name,
            variances[name],
            name in BUSINESS_FEATURES,
            name in selected["statistical"],
            hybrid_positions.get(name),
        )
        for name in FEATURES
    ]
    schema = "feature string, variance double, business boolean, statistical boolean, hybrid_position int"
    return create_local_df(features.sparkSession, rows, schema)
