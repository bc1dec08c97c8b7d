"""The daily pipeline, from source ingestion to published marts.

The run aborts if a source fails its quality gate or is not fully loaded. Other check and test failures are only
recorded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.observability.run_log import RunLog
from tallylake.plans.stages import RunSettings, Stages, run_stages
from tallylake.quality.raw_layer import validate_raw_tables
from tallylake.quality.suites import EXPECTED_ROWS
from tallylake.sources.tables import RAW_TABLES, SCHEMAS
from tallylake.sources.urls import read_source, source_exists
from tallylake.warehouse import persona_history
from tallylake.warehouse.build import (
    build_models,
    publish_catalog,
    upsert_personas,
    run_model_tests,
)
from tallylake.warehouse.catalog import INTERMEDIATE, MARTS, STAGING, TRANSACTIONS_VIEW
from tallylake.warehouse.ingest import Source, ingest, require_loaded
from tallylake.warehouse.store import Warehouse


def check_prerequisites(
    warehouse: Warehouse, sources: Sequence[Source], history_url: str | None = None
) -> None:
    """Fail before writing anything if a raw table has no configured source or a source does not exist."""
    if unmapped_tables := set(RAW_TABLES) - {source.target for source in sources}:
        raise ValueError(
            f"No source is configured for {', '.join(sorted(unmapped_tables))}"
        )
    urls = {source.name: source.url for source in sources} | {
        "cluster history": history_url
    }
    if missing_sources := [
        name
        for name, url in urls.items()
        if url and not source_exists(warehouse.spark, url)
    ]:
        raise FileNotFoundError(f"Sources not found: {', '.join(missing_sources)}")


def build_raw_layer_stages(
    warehouse: Warehouse,
    sources: Sequence[Source],
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
) -> Stages:
    def validate_raw(log: RunLog) -> None:
        results_df = validate_raw_tables(
            warehouse.spark,
            warehouse.table,
            warehouse.reports,
            expected_rows,
            warehouse.measures,
        )
        for result in results_df.collect():
            name = f"{result.table_name}_{result.check_name}"
            log.quality_check(
                name, result.passed, expected=result.expected, observed=result.observed
            )

    return {
        "ingest": lambda log: require_loaded(ingest(warehouse, sources, log)),
        "validate_raw": validate_raw,
    }


def build_daily_stages(
    warehouse: Warehouse, sources: Sequence[Source], history_url: str | None = None
) -> Stages:
    def load_personas(log: RunLog) -> None:
        if history_url:
            history_df = read_source(
                warehouse.spark, history_url, SCHEMAS["cluster_history"]
            )
            upsert_personas(
                warehouse, persona_history.get_latest_assignments(history_df)
            )

    return {
        **build_raw_layer_stages(warehouse, sources),
        "load_personas": load_personas,
        "build_staging": lambda log: build_models(warehouse, [STAGING], log=log),
        "test_staging": lambda log: run_model_tests(warehouse, [STAGING], log),
        "build_marts": lambda log: build_models(
            warehouse, [INTERMEDIATE, MARTS], with_upstream=False, log=log
        ),
        "test_marts": lambda log: run_model_tests(
            warehouse, [INTERMEDIATE, MARTS], log
        ),
        "publish_catalog": lambda log: publish_catalog(warehouse),
    }


def run_daily(
    warehouse: Warehouse,
    sources: Sequence[Source],
    history_url: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run or resume the daily job and return its control totals. ``history_url`` points to past cluster assignments."""
    check_prerequisites(warehouse, sources, history_url)
    with warehouse.caching(TRANSACTIONS_VIEW):
        run_stages(
            warehouse,
            "daily",
            build_daily_stages(warehouse, sources, history_url),
            settings,
        )
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute monthly totals of the published fact table for reconciliation with the source systems."""
    measures = (
        "sold_quantity",
        "foc_quantity",
        "sold_transactions",
        "foc_transactions",
    )
    sum_exprs = {measure: f"sum({measure})" for measure in measures}
    agg_exprs = named_columns(
        fact_rows="count(*)", customers="count(DISTINCT customer_id)", **sum_exprs
    )
    return warehouse.table("fct_transactions").groupBy("period_key").agg(*agg_exprs)
