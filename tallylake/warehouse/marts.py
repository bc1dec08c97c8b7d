"""The fact table, its dimensions and the reports built on them.

Each is built from *measures*: rows with ``customer_id``, ``period_key``, ``material_id`` and the four additive
columns in ``MEASURES``. Both individual transactions and the stored fact table have these columns. Measures are
always pre-aggregated before a join or window, so an account with a third of all transactions causes no skew there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.numbers import percent, safe_divide
from tallylake.functions.sql import literal, named_columns
from tallylake.functions.text import surrogate_key
from tallylake.functions.times import period_date
from tallylake.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    group_sum,
    running_sum,
)
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.storage import materialize
from tallylake.warehouse import persona_history
from tallylake.warehouse.persona_history import CHAMPIONS, NOT_ACTIVE
from tallylake.warehouse.views import DEFAULT_RULES

FACT_GRAIN = ("customer_id", "period_key", "material_id")
MEASURES = {
    "sold_quantity": "if(transaction_type = 'sold', quantity, 0L)",
    "sold_transactions": "if(transaction_type = 'sold', 1L, 0L)",
    "foc_quantity": "if(transaction_type = 'foc', quantity, 0L)",
    "foc_transactions": "if(transaction_type = 'foc', 1L, 0L)",
}
FOC_RATIO = "try_divide(foc_quantity, DOUBLE(sold_quantity) + foc_quantity)"
CUSTOMER_KEY = surrogate_key("'C'", "customer_id")
TOP_MATERIALS = 3


def to_measures(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.select(*FACT_GRAIN, *named_columns(**MEASURES))


def aggregate_measures(measures_df: DataFrame, *keys: str) -> DataFrame:
    return measures_df.groupBy(*keys).agg(
        *named_columns(**{measure: f"sum({measure})" for measure in MEASURES})
    )


def build_fact_table(measures_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate measures by customer, month and material. Unknown customers are kept with a null customer key."""
    customer_keys_df = customers_df.select(
        "customer_id", *named_columns(customer_key=CUSTOMER_KEY)
    )
    return (
        aggregate_measures(measures_df, *FACT_GRAIN)
        .join(customer_keys_df, "customer_id", "left")
        .select(
            "customer_id",
            *named_columns(transaction_date=period_date("period_key")),
            "material_id",
            *named_columns(surrogate_id=surrogate_key(*FACT_GRAIN)),
            "customer_key",
            *named_columns(known_customer="customer_key IS NOT NULL"),
            "period_key",
            *MEASURES,
            *named_columns(foc_ratio=FOC_RATIO),
        )
    )


def build_customer_dimension(
    staged_customers_df: DataFrame, measures_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Build the customer dimension with surrogate key, current persona and score (percent rank by sold quantity)."""
    customers_df = materialize(
        staged_customers_df.join(
            aggregate_measures(measures_df, "customer_id"), "customer_id", "left"
        )
        .join(
            persona_history.get_latest_per_customer(assignments_df, "persona"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            *named_columns(customer_key=CUSTOMER_KEY),
            "full_name",
            "country_std",
            *named_columns(
                segment=f"coalesce(persona, {literal(NOT_ACTIVE)})",
                total_sold_quantity="coalesce(sold_quantity, 0)",
            ),
        )
    )
    quantity_counts_df = materialize(
        customers_df.groupBy("total_sold_quantity").count()
    )
    ordered_quantities = OrderedGroups.of(
        quantity_counts_df, [], ["total_sold_quantity"]
    )
    scores_df = ordered_quantities.scan(
        through=running_sum("count"), customers=group_sum("count")
    ).rows.select(
        "total_sold_quantity",
        *named_columns(score=safe_divide("through - count", "customers - 1")),
    )
    return broadcast_or_salted_join(customers_df, scores_df, ["total_sold_quantity"])


def material_dimension(measures_df: DataFrame) -> DataFrame:
    """Build the material dimension with volume, buyer count, share of sales and rank."""
    materials_df = measures_df.groupBy("material_id").agg(
        *named_columns(
            sold_quantity="sum(sold_quantity)",
            foc_quantity="sum(foc_quantity)",
            buyers="count(DISTINCT if(sold_transactions > 0, customer_id, NULL))",
            largest_first="-sum(sold_quantity)",
        )
    )
    ranked = OrderedGroups.of(
        materialize(materials_df), [], ["largest_first", "material_id"]
    ).scan(position=ROW_NUMBER, all_sold=group_sum("sold_quantity"))
    return ranked.rows.select(
        "material_id",
        "sold_quantity",
        "foc_quantity",
        "buyers",
        *named_columns(
            sold_pct=percent("sold_quantity", "all_sold"),
            volume_rank="INT(position)",
            is_top=f"position <= {TOP_MATERIALS}",
        ),
    )


def build_monthly_snapshots(
    measures_df: DataFrame, last_period: int = DEFAULT_RULES.last_period
) -> DataFrame:
    """Compute each customer's running totals for every month from their first transaction through ``last_period``.

    Totals are computed over active months only; inactive months are forward-filled after the last shuffle.
    """
    first_sale_period = "min(if(sold_transactions > 0, period_key, NULL)) OVER (PARTITION BY customer_id, material_id)"
    monthly_df = (
        aggregate_measures(
            measures_df.where(f"period_key <= {last_period}"), *FACT_GRAIN
        )
        .select("*", *named_columns(is_new=f"period_key = {first_sale_period}"))
        .groupBy("customer_id", *named_columns(month=period_date("period_key")))
        .agg(
            *named_columns(
                **{measure: f"sum({measure})" for measure in MEASURES},
                new_materials="count_if(is_new)",
            )
        )
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    total_exprs = {
        "total_sold_quantity": f"sum(sold_quantity) {customer_window}",
        "total_foc_quantity": f"sum(foc_quantity) {customer_window}",
        "total_sold_transactions": f"sum(sold_transactions) {customer_window}",
        "active_materials_count": f"sum(new_materials) {customer_window}",
    }
    running_totals_df = monthly_df.select(
        "customer_id",
        "month",
        *named_columns(
            **total_exprs,
            last_sale=f"max(if(sold_transactions > 0, month, NULL)) {customer_window}",
            holds_through=f"coalesce(add_months(lead(month) {customer_window}, -1), {period_date(str(last_period))})",
        ),
    )
    filled_df = running_totals_df.select(
        "*",
        *named_columns(
            snapshot_date="explode(sequence(month, holds_through, INTERVAL '1' MONTH))"
        ),
    )
    months_since_sale = "12 * (year(snapshot_date) - year(last_sale)) + month(snapshot_date) - month(last_sale)"
    return filled_df.select(
        "customer_id",
        "snapshot_date",
        *total_exprs,
        *named_columns(months_since_sale=months_since_sale),
    )


def compute_yearly_kpis(
    staged_customers_df: DataFrame, measures_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Compute retention, volume per customer and the share of Champions by country and year."""
    active_customers_df = (
        measures_df.where("sold_transactions > 0")
        .groupBy("customer_id", *named_columns(sales_year="INT(period_key DIV 100)"))
        .agg(*named_columns(sold_quantity="sum(sold_quantity)"))
        .select(
            "*",
            *named_columns(
                previous_year="lag(sales_year) OVER (PARTITION BY customer_id ORDER BY sales_year)"
            ),
        )
        .join(staged_customers_df.select("customer_id", "country_std"), "customer_id")
    )
    yearly_df = (
        persona_history.with_persona_as_of(
            active_customers_df, assignments_df, "sales_year * 100 + 12"
        )
        .groupBy(
            *named_columns(country_std="coalesce(country_std, 'UNKNOWN')"), "sales_year"
        )
        .agg(
            *named_columns(
                active_customers="count(*)",
                avg_sold_quantity="avg(sold_quantity)",
                retained_customers="count_if(previous_year = sales_year - 1)",
                champion_share=f"count_if(persona = {literal(CHAMPIONS)}) / count(*)",
            )
        )
    )
    prior_year_window = "OVER (PARTITION BY country_std ORDER BY sales_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return yearly_df.select(
        *yearly_df.columns[:-1],
        *named_columns(
            retention_rate=f"retained_customers / sum(active_customers) {prior_year_window}"
        ),
        "champion_share",
    )
