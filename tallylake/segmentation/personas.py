"""Map clusters to business personas and build persona reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallylake.functions.numbers import percent
from tallylake.functions.sql import literal, lookup, named_columns
from tallylake.segmentation.clusters import compute_centroids, rank_by
from tallylake.session import collect_at_most
from tallylake.warehouse.persona_history import (
    CHAMPIONS,
    LOYALISTS,
    NOT_ACTIVE,
    POTENTIALS,
)

MAX_PERSONAS = 100_000
SORT_ORDER = {CHAMPIONS: 1, LOYALISTS: 2, POTENTIALS: 3}


@dataclass(frozen=True)
class Playbook:
    description: str
    strategy: str
    recommendation: str


# Description, sales strategy and recommended action for each persona.
PLAYBOOKS = {
    CHAMPIONS: Playbook(
        "Buy the most and need the fewest free goods to do so.",
        "Retain & Learn",
        "Keep them satisfied, and carry what works with them over to the other segments.",
    ),
    LOYALISTS: Playbook(
        "The large, dependable core that buys regularly.",
        "Protect & Optimize",
        "Guard this base and offer it the materials it does not buy yet.",
    ),
    POTENTIALS: Playbook(
        "Have room to grow but lean heavily on free goods.",
        "Develop & Improve Efficiency",
        "Tie free goods to paid orders and work on the size of those orders.",
    ),
    NOT_ACTIVE: Playbook(
        "Show too little buying to be clustered.",
        "Win back",
        "Find out which accounts are still in business before spending on them.",
    ),
}
DEFAULT_PLAYBOOK = Playbook(
    "A segment that the clustering found and nobody has named.",
    "Investigate",
    "Compare its KPIs with those of the named personas and decide how to treat it.",
)


def name_clusters(members_df: DataFrame) -> DataFrame:
    """Assign each cluster a persona based on its ranks for sold quantity, free-goods ratio and purchase frequency.

    In cluster ID order, ``leads`` flags each cluster whose champion score sets a new running maximum. The last flagged
    cluster is labelled Champions. Loyalists is the unflagged cluster with the highest loyalist score, falling back to
    the first non-Champions cluster that does not rank first on free-goods ratio. All other clusters are Potentials.
    """
    base_score_sql = (
        f"8 - {rank_by('total_sold_quantity')} - {rank_by('total_sold_transactions')}"
    )
    scored_df = compute_centroids(members_df).select(
        "cluster_id",
        "customer_count",
        *named_columns(
            dependence_rank=rank_by("foc_ratio"),
            champion_score=f"{base_score_sql} + dependence_rank",
            loyalist_score=f"{base_score_sql} + customer_count",
        ),
    )
    preceding_window = (
        "OVER (ORDER BY cluster_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    candidate_sql = "if(NOT leads AND loyalist_score >= 0, struct(-loyalist_score, cluster_id), NULL)"
    fallback_sql = (
        "if(cluster_id <=> champion OR dependence_rank = 1, NULL, cluster_id)"
    )
    persona_sql = f"""
        CASE cluster_id WHEN champion THEN '{CHAMPIONS}' WHEN loyalist THEN '{LOYALISTS}' ELSE '{POTENTIALS}' END"""
    return (
        scored_df.select(
            "*",
            *named_columns(
                leads=f"champion_score > greatest(max(champion_score) {preceding_window}, -1)"
            ),
        )
        .select(
            "*", *named_columns(champion="max(if(leads, cluster_id, NULL)) OVER ()")
        )
        .select(
            "*",
            *named_columns(
                loyalist=f"coalesce((min({candidate_sql}) OVER ()).cluster_id, min({fallback_sql}) OVER ())"
            ),
        )
        .select(
            "cluster_id",
            "customer_count",
            "champion_score",
            "loyalist_score",
            *named_columns(persona=persona_sql),
        )
    )


def profile_personas(named_clusters_df: DataFrame) -> DataFrame:
    """Return each persona's description, strategy, cluster IDs, customer count and percentage of customers."""
    playbook_exprs = {
        field_name: lookup(
            "persona",
            {
                persona: getattr(playbook, field_name)
                for persona, playbook in PLAYBOOKS.items()
            },
            literal(getattr(DEFAULT_PLAYBOOK, field_name)),
        )
        for field_name in ("description", "strategy")
    }
    return (
        named_clusters_df.groupBy("persona")
        .agg(
            *named_columns(
                **playbook_exprs,
                cluster_ids="sort_array(collect_list(cluster_id))",
                customer_count="sum(customer_count)",
            )
        )
        .select(
            "*",
            *named_columns(
                pct_customers=percent("customer_count", "sum(customer_count) OVER ()")
            ),
        )
    )


def kpis(customers_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate customer count, sales volume and feature means per persona. The input needs a ``persona`` column."""
    totals_df = customers_df.groupBy("persona").agg(
        *named_columns(
            **extra_aggregates,
            sort_order=lookup("persona", SORT_ORDER),
            customer_count="count(*)",
            total_quantity="sum(total_sold_quantity)",
            avg_quantity="avg(total_sold_quantity)",
            avg_foc_ratio="avg(foc_ratio)",
            avg_transactions="avg(total_sold_transactions)",
            avg_active_materials="avg(active_materials_count)",
        )
    )
    return totals_df.select(
        "*",
        *named_columns(
            pct_customers=percent("customer_count", "sum(customer_count) OVER ()"),
            pct_sales=percent("total_quantity", "sum(total_quantity) OVER ()"),
        ),
    )


def build_scorecard(kpis_df: DataFrame) -> DataFrame:
    """Rank personas on each KPI and assign a tier: best, second or rest. A lower free-goods ratio ranks higher."""
    kpi_columns = (
        "customer_count",
        "total_quantity",
        "avg_quantity",
        "avg_foc_ratio",
        "avg_transactions",
    )
    unpivoted_df = kpis_df.unpivot("persona", list(kpi_columns), "kpi", "value")
    return unpivoted_df.select(
        "*",
        *named_columns(
            kpi_rank="row_number() OVER (PARTITION BY kpi ORDER BY if(kpi = 'avg_foc_ratio', value, -value), persona)",
            tier="CASE kpi_rank WHEN 1 THEN 'best' WHEN 2 THEN 'second' ELSE 'rest' END",
        ),
    )


def executive_summary(kpis_df: DataFrame) -> list[dict]:
    """Return a finding, a recommendation and the KPIs for each persona."""
    rows = collect_at_most(kpis_df, MAX_PERSONAS, "personas")
    return [
        {
            "persona": row.persona,
            "finding": (
                f"{row.customer_count:,} customers, {row.pct_customers:.1f}% of all, "
                f"account for {row.pct_sales:.1f}% of the quantity sold."
            ),
            "recommendation": PLAYBOOKS.get(
                row.persona, DEFAULT_PLAYBOOK
            ).recommendation,
            "kpis": row.asDict(),
        }
        for row in sorted(
            rows,
            key=lambda row: (row.sort_order is None, row.sort_order or 0, row.persona),
        )
    ]
