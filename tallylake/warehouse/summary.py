"""Wide customer summary: one row per customer, with ``mat_<id>_<metric>`` columns for every material."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    named_struct,
)
from tallylake.functions.text import surrogate_key
from tallylake.session import collect_at_most
from tallylake.storage import materialize
from tallylake.warehouse.marts import FOC_RATIO, aggregate_measures

logger = logging.getLogger(__name__)

KEY_COLUMNS = ("customer_id", "transaction_date", "surrogate_id")
# Per-material metrics and their defaults when a customer has no transactions for that material.
METRIC_DEFAULTS = {
    "total_sold_quantity": "0L",
    "total_sold_transactions": "0L",
    "foc_ratio": "DOUBLE(NULL)",
}

_MATERIAL_COLUMN_PATTERN = re.compile(
    rf"mat_(0|[1-9][0-9]*)_({'|'.join(METRIC_DEFAULTS)})"
)


def compute_material_metrics(
    measures: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Return long-format metrics per customer and material for transactions booked through the snapshot month."""
    if snapshot_date:
        measures = measures.where(
            f"period_key <= {snapshot_date.year * 100 + snapshot_date.month}"
        )
    return aggregate_measures(measures, "customer_id", "material_id").select(
        "customer_id",
        "material_id",
        *named_columns(
            total_sold_quantity="sold_quantity",
            total_sold_transactions="sold_transactions",
            foc_ratio=FOC_RATIO,
        ),
    )


def build_customer_summary(
    measures: DataFrame, customers: DataFrame, snapshot_date: date
) -> DataFrame:
    """Pivot the material metrics to one row per customer.

    Fails if the number of materials exceeds ``spark.sql.pivotMaxValues``. The long format returned by
    ``compute_material_metrics`` has no such limit.
    """
    metrics = materialize(
        compute_material_metrics(measures, snapshot_date).join(
            customers.select("customer_id"), "customer_id"
        )
    )
    limit = int(metrics.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    material_ids = sorted(
        row[0]
        for row in collect_at_most(
            metrics.select("material_id").distinct(), limit, "materials"
        )
    )
    # Pivot after the join so that only the materials each customer has transactions for are shuffled.
    metrics_by_customer = metrics.groupBy("customer_id").agg(
        *named_columns(
            bought=f"map_from_entries(collect_list(struct(material_id, struct({', '.join(METRIC_DEFAULTS)}))))"
        )
    )
    return customers.join(metrics_by_customer, "customer_id", "left").selectExpr(
        "customer_id",
        f"{literal(snapshot_date)} AS transaction_date",
        f"{surrogate_key('customer_id', literal(snapshot_date))} AS surrogate_id",
        *(
            f"coalesce(bought[{material_id}].{metric}, {default}) AS mat_{material_id}_{metric}"
            for material_id in material_ids
            for metric, default in METRIC_DEFAULTS.items()
        ),
    )


def _match_material_columns(summary: DataFrame) -> list[re.Match]:
    return [
        match
        for match in map(_MATERIAL_COLUMN_PATTERN.fullmatch, summary.columns)
        if match
    ]


def overview(summary: DataFrame) -> DataFrame:
    """Profile a wide summary in one row: record and customer counts, date range, material IDs and feature count."""
    column_matches = _match_material_columns(summary)
    material_ids = sorted({int(match[1]) for match in column_matches})
    return summary.agg(
        *named_columns(
            records="count(*)",
            customers="count(DISTINCT customer_id)",
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
            materials=f"CAST(array({', '.join(map(str, material_ids))}) AS array<int>)",
            feature_columns=str(len(column_matches)),
        )
    )


@dataclass(frozen=True)
class SummarySnapshot:
    """Validated rows of a wide summary for one date, with the material IDs parsed from its column names."""

    rows: DataFrame
    snapshot: date
    materials: tuple[int, ...]

    @classmethod
    def load(
        cls,
        summary: DataFrame,
        snapshot_date: date | None = None,
        min_transactions: int = 1,
    ) -> SummarySnapshot:
        """Load the rows for ``snapshot_date``, defaulting to the latest date.

        If ``min_transactions`` is greater than 1, customers with fewer sold transactions are dropped.
        """
        if missing_columns := [
            name for name in KEY_COLUMNS if name not in summary.columns
        ]:
            raise ValueError(
                f"The customer summary lacks the key columns {missing_columns}"
            )
        filtered_summary = (
            summary.where(f"transaction_date = {literal(snapshot_date)}")
            if snapshot_date
            else summary
        )
        stats = filtered_summary.agg(
            *named_columns(
                latest="max(transaction_date)",
                **{name: f"count_if({name} IS NULL)" for name in KEY_COLUMNS},
            )
        ).first()
        if stats.latest is None:
            raise ValueError(
                f"The customer summary has no rows for {snapshot_date or 'any date'}"
            )
        for name in KEY_COLUMNS:
            if stats[name]:
                logger.warning(
                    "The customer summary has %d rows without %s", stats[name], name
                )

        column_matches = _match_material_columns(summary)
        snapshot_df = summary.where(f"transaction_date = {literal(stats.latest)}")
        if min_transactions > 1:
            count_columns = ", ".join(
                match[0]
                for match in column_matches
                if match[2] == "total_sold_transactions"
            )
            total_transactions = f"aggregate(array({count_columns}), 0L, (total, sold) -> total + coalesce(sold, 0))"
            snapshot_df = snapshot_df.where(
                f"{total_transactions} >= {min_transactions}"
            )
        return cls(
            snapshot_df,
            stats.latest,
            tuple(sorted({int(match[1]) for match in column_matches})),
        )

    def by_material(self) -> DataFrame:
        """Unpivot to one row per customer and material, including materials the customer has not purchased."""
        existing_columns = set(self.rows.columns)

        def build_material_struct(material_id: int) -> str:
            metric_columns = {
                metric: f"mat_{material_id}_{metric}" for metric in METRIC_DEFAULTS
            }
            available_metrics = {
                metric: column
                for metric, column in metric_columns.items()
                if column in existing_columns
            }
            return named_struct(
                material_id=material_id, **(METRIC_DEFAULTS | available_metrics)
            )

        unpivoted_df = self.rows.selectExpr(
            "customer_id",
            explode_structs(map(build_material_struct, self.materials or [0])),
        )
        return unpivoted_df if self.materials else unpivoted_df.where("false")
