"""The end-to-end pipeline, from source ingestion to a fact table enriched with newly fitted personas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import utc_now
from tallylake.plans.daily import check_prerequisites, build_raw_layer_stages
from tallylake.plans.stages import RunSettings, run_stages
from tallylake.segmentation.model import fit_named_clusters
from tallylake.segmentation.run import get_snapshot_features
from tallylake.warehouse.build import (
    build_models,
    upsert_personas,
    refresh_persona_marts,
    run_model_tests,
)
from tallylake.warehouse.ingest import Source
from tallylake.warehouse.persona_history import persona_name
from tallylake.warehouse.store import Warehouse
from tallylake.warehouse.summary import SummarySnapshot

_MODEL_INPUTS = ("fct_transactions", "marts_customer_summary")


def learn_personas(warehouse: Warehouse, period_key: int) -> None:
    """Cluster the published customer summary, save the model and upsert personas effective from ``period_key``.

    Customers with no purchases are included in the fit but recorded as inactive.
    """
    features = get_snapshot_features(
        SummarySnapshot.load(warehouse.table("marts_customer_summary"))
    )
    model = fit_named_clusters(features)
    model.save(warehouse.spark, f"{warehouse.root}/model")
    assignments_df = model.score(features).select(
        "customer_id",
        *named_columns(
            period_key=str(period_key),
            cluster_id="if(total_sold_transactions > 0, cluster_id, NULL)",
            assigned_at=literal(utc_now()),
        ),
    )
    upsert_personas(
        warehouse,
        assignments_df.select(
            "*", *named_columns(persona=persona_name(names=model.personas))
        ),
    )


def run_end_to_end(
    warehouse: Warehouse,
    sources: Sequence[Source],
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run or resume the full pipeline and return each customer's totals and persona from the published fact table.

    Personas are recorded for the warehouse's last period and applied to all fact rows, regardless of earlier
    assignments.
    """
    check_prerequisites(warehouse, sources)
    stages = {
        **build_raw_layer_stages(warehouse, sources),
        "build": lambda log: build_models(warehouse, _MODEL_INPUTS, log=log),
        "test": lambda log: run_model_tests(warehouse, _MODEL_INPUTS, log),
        "learn_personas": lambda log: learn_personas(
            warehouse, warehouse.rules.last_period
        ),
        "publish_personas": lambda log: refresh_persona_marts(
            warehouse, log, warehouse.rules.last_period
        ),
    }
    run_stages(warehouse, "end_to_end", stages, settings)
    return (
        warehouse.table("fct_transactions")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                fact_rows="count(*)",
                sold_quantity="sum(sold_quantity)",
                foc_quantity="sum(foc_quantity)",
                segmented="bool_or(known_customer) AND sum(sold_transactions) > 0",
                persona="max(persona)",
            )
        )
    )
