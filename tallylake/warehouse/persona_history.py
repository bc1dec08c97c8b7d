"""Persona assignment history.

After deduplication a customer has at most one assignment per calendar month, so the per-customer windows and
arrays stay small no matter how often an assignment was resent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, lookup, named_columns

CHAMPIONS = "Champions"
LOYALISTS = "Loyalists"
POTENTIALS = "Potentials"
NOT_ACTIVE = "Not Active"

# Maps each cluster ID to the persona name used in the warehouse.
PERSONA_BY_CLUSTER = {0: LOYALISTS, 1: POTENTIALS, 2: CHAMPIONS}


def persona_name(
    cluster_id: str = "cluster_id", names: Mapping[int, str] = PERSONA_BY_CLUSTER
) -> str:
    """Build a SQL expression mapping a cluster ID to its persona: ``Cluster n`` if unmapped, ``Not Active`` if null."""
    return lookup(
        cluster_id,
        dict(names),
        f"coalesce('Cluster ' || {cluster_id}, {literal(NOT_ACTIVE)})",
    )


def get_latest_assignments(cluster_history_df: DataFrame) -> DataFrame:
    """Return the latest assignment for each customer and period, with its persona."""
    return (
        cluster_history_df.groupBy("customer_id", "period_key")
        .agg(
            *named_columns(
                cluster_id="max_by(cluster_id, assigned_at)",
                assigned_at="max(assigned_at)",
            )
        )
        .select("*", *named_columns(persona=persona_name()))
    )


def get_latest_per_customer(history_df: DataFrame, column: str) -> DataFrame:
    """Return each customer's latest value of ``column``, by period and then by assignment time."""
    latest_expr = f"max_by({column}, struct(period_key, assigned_at))"
    return history_df.groupBy("customer_id").agg(
        *named_columns(**{column: latest_expr})
    )


def _compute_transitions(assignments_df: DataFrame) -> DataFrame:
    customer_window = "OVER (PARTITION BY customer_id ORDER BY period_key)"
    return assignments_df.select(
        "customer_id",
        "period_key",
        *named_columns(
            previous_period=f"lag(period_key) {customer_window}",
            old_persona=f"lag(persona) {customer_window}",
            new_persona="persona",
        ),
    )


def get_persona_changes(assignments_df: DataFrame) -> DataFrame:
    """Return each customer's initial persona and all subsequent changes."""
    return _compute_transitions(assignments_df).where(
        "old_persona IS DISTINCT FROM new_persona"
    )


def build_transition_matrix(assignments_df: DataFrame) -> DataFrame:
    """Count customers by period, old persona and new persona, including those whose persona is unchanged.

    ``share`` is the count as a fraction of all transitions from the same old persona in that period.
    """
    return (
        _compute_transitions(assignments_df)
        .where("previous_period IS NOT NULL")
        .groupBy("period_key", "old_persona", "new_persona")
        .agg(*named_columns(customers="count(*)"))
        .select(
            "*",
            *named_columns(
                share="customers / sum(customers) OVER (PARTITION BY period_key, old_persona)"
            ),
        )
    )


def with_persona_as_of(
    df: DataFrame, assignments_df: DataFrame, period_expr: str = "period_key"
) -> DataFrame:
    """Add ``persona_period`` and ``persona`` from the customer's latest assignment as of ``period_expr``, or nulls.

    The history is aggregated to one row per customer before the left join, so no rows are dropped or duplicated.
    """
    history_df = assignments_df.groupBy("customer_id").agg(
        *named_columns(_history="collect_list(struct(period_key, persona))")
    )
    return (
        df.join(history_df, "customer_id", "left")
        .select(
            "*",
            *named_columns(
                _in_force=f"array_max(filter(_history, entry -> entry.period_key <= {period_expr}))"
            ),
        )
        .select(
            *df.columns,
            *named_columns(
                persona_period="_in_force.period_key", persona="_in_force.persona"
            ),
        )
    )
