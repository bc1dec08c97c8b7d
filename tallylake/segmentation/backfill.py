"""Backfill persona history by scoring every past month with one model, so personas are comparable over time.

Features and personas are computed only for months in which a customer has a transaction. Inactive months are
forward-filled after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.numbers import safe_divide
from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import period_date
from tallylake.segmentation.features import BUSINESS_FEATURES
from tallylake.segmentation.model import SegmentationModel
from tallylake.warehouse.marts import FOC_RATIO
from tallylake.warehouse.persona_history import NOT_ACTIVE

_CUSTOMER_MONTH_WINDOW = "OVER (PARTITION BY customer_id ORDER BY period_key)"


def build_monthly_features(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute cumulative business features for each known customer, for every month in which they have fact rows."""
    material_window = "OVER (PARTITION BY customer_id, material_id ORDER BY period_key)"
    running_totals = facts.join(customers.select("customer_id"), "customer_id").select(
        "customer_id",
        "material_id",
        "period_key",
        "sold_transactions",
        *named_columns(
            added_quantity="sold_quantity",
            sold_quantity=f"sum(sold_quantity) {material_window}",
            foc_quantity=f"sum(foc_quantity) {material_window}",
        ),
    )
    # Use decimals so that the deltas of a material's weighted FOC ratio sum exactly to its latest value.
    weighted_foc = f"CAST(sold_quantity * {FOC_RATIO} AS DECIMAL(37, 18))"
    return (
        running_totals.select(
            "*",
            *named_columns(
                change=f"{weighted_foc} - lag({weighted_foc}, 1, 0) {material_window}"
            ),
        )
        .groupBy("customer_id", "period_key")
        .agg(
            *named_columns(
                quantity="sum(added_quantity)",
                transactions="sum(sold_transactions)",
                change="sum(change)",
            )
        )
        .select(
            "customer_id",
            "period_key",
            *named_columns(
                total_sold_quantity=f"sum(quantity) {_CUSTOMER_MONTH_WINDOW}",
                foc_ratio=safe_divide(
                    f"sum(change) {_CUSTOMER_MONTH_WINDOW}",
                    f"sum(quantity) {_CUSTOMER_MONTH_WINDOW}",
                ),
                total_sold_transactions=f"sum(transactions) {_CUSTOMER_MONTH_WINDOW}",
            ),
        )
    )


def score_history(
    features: DataFrame, model: SegmentationModel, last_period: int
) -> DataFrame:
    """Return each customer's persona and previous persona for every month from their first through ``last_period``."""
    has_purchases = "total_sold_transactions > 0"
    scored = model.score(features).select(
        "customer_id",
        "period_key",
        *BUSINESS_FEATURES,
        *named_columns(
            cluster_id=f"if({has_purchases}, cluster_id, NULL)",
            centre=f"if({has_purchases}, centre, NULL)",
            persona=f"if({has_purchases}, persona, {literal(NOT_ACTIVE)})",
            since=period_date("period_key"),
        ),
    )
    valid_through = f"coalesce(add_months(lead(since) {_CUSTOMER_MONTH_WINDOW}, -1), {period_date(str(last_period))})"
    return (
        scored.select(
            "*",
            *named_columns(
                earlier=f"lag(persona) {_CUSTOMER_MONTH_WINDOW}",
                holds_through=valid_through,
            ),
        )
        .select(
            "*",
            *named_columns(
                month="explode(sequence(since, holds_through, INTERVAL '1' MONTH))"
            ),
        )
        .selectExpr(
            "customer_id",
            "year(month) * 100 + month(month) AS period_key",
            *BUSINESS_FEATURES,
            "cluster_id",
            "centre",
            "persona",
            "if(month = since, earlier, persona) AS old_persona",
        )
    )


def find_persona_changes(history: DataFrame) -> DataFrame:
    """Return each customer's initial persona and every subsequent change."""
    changes = history.where("old_persona IS DISTINCT FROM persona")
    return changes.selectExpr(
        "customer_id", "period_key", "old_persona", "persona AS new_persona"
    )
