"""Cluster profiling and evaluation. *Members* are feature rows with a ``cluster_id``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.functions.numbers import percent, safe_divide, stable_dispersion
from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    named_struct,
)
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.segmentation.features import BUSINESS_FEATURES, WEIGHTED_FOC_RATIO
from tallylake.segmentation.model import SEED
from tallylake.segmentation.scaling import Scaler
from tallylake.segmentation.silhouette import (
    PROBES,
    PROBES_PER_CLUSTER,
    compute_probe_silhouettes,
    quality_label,
)
from tallylake.storage import materialize
from tallylake.warehouse import persona_history
from tallylake.warehouse.marts import FACT_GRAIN, FOC_RATIO, aggregate_measures

RANKED_FEATURES = (*BUSINESS_FEATURES, "active_materials_count", "avg_transaction_size")
LOWER_IS_BETTER = ("foc_ratio",)

# Thresholds on a cluster's mean for the High and Medium bands; anything else is Low.
BANDS = {
    "avg_transaction_size": ("> 100", "> 50"),
    "active_materials_count": ("> 5", "> 2"),
    "foc_ratio": (">= 0.3D", ">= 0.1D"),
}


def get_current_members(features: DataFrame, cluster_history: DataFrame) -> DataFrame:
    """Join features to each customer's latest assignment, excluding customers whose latest ``cluster_id`` is null."""
    latest_assignments = persona_history.get_latest_per_customer(
        cluster_history, "cluster_id"
    ).where("cluster_id IS NOT NULL")
    return features.join(latest_assignments, "customer_id")


def compute_centroids(
    members: DataFrame, features: Sequence[str] = BUSINESS_FEATURES
) -> DataFrame:
    """Return each cluster's size and feature means. Window functions over the result process only k rows."""
    return members.groupBy("cluster_id").agg(
        *named_columns(
            customer_count="count(*)", **{name: f"avg({name})" for name in features}
        )
    )


def rank_by(feature: str) -> str:
    """Return SQL that ranks ``compute_centroids`` rows by descending mean, breaking ties by lowest ``cluster_id``."""
    return f"row_number() OVER (ORDER BY {feature} DESC, cluster_id)"


def profile_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's size, unscaled centroid and mean standardised distance from members to the centroid."""
    members = materialize(members.select("cluster_id", *BUSINESS_FEATURES))
    scaler = Scaler.standard(members, BUSINESS_FEATURES)
    mean_columns = ("avg_quantity", "avg_foc_ratio", "avg_transactions")
    centroids = materialize(
        compute_centroids(members).withColumnsRenamed(
            dict(zip(BUSINESS_FEATURES, mean_columns))
        )
    )
    squared_distance = " + ".join(
        f"pow(({name} - {mean_column}) / {literal(divisor)}, 2)"
        for name, mean_column, divisor in zip(
            scaler.features, mean_columns, scaler.divisors
        )
    )
    return (
        broadcast_or_salted_join(members, centroids, ["cluster_id"])
        .groupBy(*centroids.columns)
        .agg(*named_columns(within_cluster_distance=f"avg(sqrt({squared_distance}))"))
        .select(
            "cluster_id",
            "customer_count",
            *named_columns(
                pct_customers=percent("customer_count", "sum(customer_count) OVER ()")
            ),
            *mean_columns,
            "within_cluster_distance",
        )
    )


def rank_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's mean, rank, performance label and band for every feature in ``RANKED_FEATURES``."""

    def build_feature_struct(name: str) -> str:
        band = "NULL"
        if name in BANDS:
            high, medium = BANDS[name]
            band = f"CASE WHEN {name} {high} THEN 'High' WHEN {name} {medium} THEN 'Medium' ELSE 'Low' END"
        return named_struct(
            feature=literal(name),
            mean_value=name,
            low_wins=literal(name in LOWER_IS_BETTER),
            band=band,
        )

    means = compute_centroids(members, RANKED_FEATURES).selectExpr(
        "cluster_id", explode_structs(map(build_feature_struct, RANKED_FEATURES))
    )
    rank_columns = named_columns(
        feature_rank="row_number() OVER (PARTITION BY feature ORDER BY mean_value DESC, cluster_id)",
        performance="""
            CASE
                WHEN feature_rank = 2 THEN 'Good'
                WHEN (feature_rank = 1) != low_wins THEN 'Excellent'
                ELSE 'Needs Improvement'
            END""",
    )
    return means.select("cluster_id", "feature", "mean_value", *rank_columns, "band")


def estimate_silhouettes(members: DataFrame, seed: int = SEED) -> DataFrame:
    """Estimate per-cluster and overall silhouette scores with a quality label; all are null for a single cluster.

    Small clusters are oversampled when selecting probes so that their estimates are also reliable.
    """

    def get_cluster_labels(batch: pa.RecordBatch) -> np.ndarray:
        return batch["cluster_id"].to_numpy()[:, None]

    members = materialize(
        members.select("customer_id", "cluster_id", *BUSINESS_FEATURES)
    )
    scaler = Scaler.standard(members, BUSINESS_FEATURES)
    points = members.select(
        "customer_id", "cluster_id", *named_columns(point=scaler.point(), weight="1D")
    )
    sample_fraction = (
        f"greatest({PROBES} / sum(count(*)) OVER (), {PROBES_PER_CLUSTER} / count(*))"
    )
    cluster_sizes = materialize(
        members.groupBy("cluster_id").agg(
            *named_columns(customer_count="count(*)", chance=sample_fraction)
        )
    )
    is_sampled = f"pmod(xxhash64({seed}, customer_id), {2**53}) / {2**53} < chance"
    probes = broadcast_or_salted_join(points, cluster_sizes, ["cluster_id"]).where(
        is_sampled
    )
    scores = (
        compute_probe_silhouettes(points, probes, get_cluster_labels)
        .groupBy("cluster_id")
        .agg(*named_columns(mean="avg(silhouette)"))
    )
    return (
        cluster_sizes.join(scores, "cluster_id")
        .select(
            "cluster_id",
            "customer_count",
            *named_columns(silhouette="if(count(*) OVER () > 1, mean, NULL)"),
        )
        .select(
            "*",
            *named_columns(
                overall_silhouette="sum(customer_count * silhouette) OVER () / sum(customer_count) OVER ()",
                quality=quality_label("overall_silhouette"),
            ),
        )
    )


def get_members_by_period(
    measures: DataFrame, customers: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the historical cluster assignments of known customers with point-in-time business features."""
    members = assignments.where("cluster_id IS NOT NULL").join(
        customers.select("customer_id"), "customer_id"
    )
    periods = members.groupBy("customer_id").agg(
        *named_columns(periods="collect_list(period_key)")
    )
    material_window = "OVER (PARTITION BY customer_id, material_id ORDER BY period_key)"
    running_totals = aggregate_measures(measures, *FACT_GRAIN).select(
        "customer_id",
        *named_columns(
            valid_from="period_key",
            valid_until=f"lead(period_key) {material_window}",
            **{
                name: f"sum({name}) {material_window}"
                for name in ("sold_quantity", "sold_transactions", "foc_quantity")
            },
        ),
    )
    # Match running totals to the periods in their validity interval, so each material appears only once per period.
    valid_periods = "filter(periods, period -> period >= valid_from AND coalesce(period < valid_until, true))"
    features = (
        running_totals.join(periods, "customer_id")
        .select(
            "*",
            *named_columns(
                period_key=f"explode({valid_periods})",
                quantity="sold_quantity",
                share=FOC_RATIO,
            ),
        )
        .groupBy("customer_id", "period_key")
        .agg(
            *named_columns(
                total_sold_quantity="sum(quantity)",
                foc_ratio=WEIGHTED_FOC_RATIO,
                total_sold_transactions="sum(sold_transactions)",
            )
        )
    )
    return members.join(features, ["customer_id", "period_key"], "left").fillna(
        0, list(BUSINESS_FEATURES)
    )


def compute_separation_by_period(members: DataFrame) -> DataFrame:
    """Compute standardised within- and between-cluster sums of squares and the Calinski-Harabasz score per period.

    Standardising a feature only divides its sums of squares by its variance, so one pass over the members is enough.
    """
    stats_structs = ", ".join(
        named_struct(
            feature=literal(name),
            mean=f"avg({name})",
            variance=stable_dispersion("var_pop", name),
            low=f"DOUBLE(min({name}))",
            high=f"DOUBLE(max({name}))",
        )
        for name in BUSINESS_FEATURES
    )
    feature_window = "OVER (PARTITION BY period_key, feature)"
    sums_of_squares = (
        members.groupBy("period_key", "cluster_id")
        .agg(*named_columns(size="count(*)", entries=f"array({stats_structs})"))
        .selectExpr("period_key", "size", "inline(entries)")
        .select(
            "*",
            *named_columns(
                overall=f"sum(size * mean) {feature_window} / sum(size) {feature_window}"
            ),
        )
        .groupBy("period_key", "feature")
        .agg(
            *named_columns(
                customers="sum(size)",
                clusters="INT(count(*))",
                within="sum(size * variance)",
                apart="if(min(low) = max(high) OR clusters = 1, 0, sum(size * pow(mean - overall, 2)))",
            )
        )
    )
    return sums_of_squares.groupBy("period_key", "customers", "clusters").agg(
        *named_columns(
            wcss=f"sum(customers * {safe_divide('within', 'within + apart')})",
            bcss=f"sum(customers * {safe_divide('apart', 'within + apart')})",
            calinski_harabasz="try_divide(bcss * (customers - clusters), wcss * (clusters - 1))",
        )
    )
