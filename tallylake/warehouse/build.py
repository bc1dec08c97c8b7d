"""Build, test and catalog the derived warehouse layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.observability.run_log import RunLog
from tallylake.quality.checks import model_test_results
from tallylake.quality.suites import DIMENSION_TESTS, MODEL_TESTS
from tallylake.session import run_in_parallel
from tallylake.storage import write_json, write_table
from tallylake.warehouse import marts, persona_history, summary
from tallylake.warehouse.catalog import MODELS, select_models
from tallylake.warehouse.store import Warehouse


def _with_personas(
    warehouse: Warehouse, facts_df: DataFrame, fixed_period: int | None = None
) -> DataFrame:
    if fixed_period is None:
        return persona_history.with_persona_as_of(facts_df, warehouse.personas.read())
    assignments_df = warehouse.personas.read(where=f"period_key = {fixed_period}")
    matched_df = assignments_df.join(
        warehouse.table("stg_customers"), "customer_id", "semi"
    )
    return persona_history.with_persona_as_of(facts_df, matched_df, str(fixed_period))


def _build_fct_transactions(warehouse: Warehouse) -> DataFrame:
    measures_df = marts.to_measures(warehouse.table("int_transactions_unified"))
    return _with_personas(
        warehouse, marts.build_fact_table(measures_df, warehouse.table("stg_customers"))
    )


def _build_dim_customers(warehouse: Warehouse) -> DataFrame:
    facts_df = warehouse.table("fct_transactions")
    return marts.build_customer_dimension(
        warehouse.table("stg_customers"), facts_df, warehouse.personas.read()
    )


def summary_as_of(warehouse: Warehouse, snapshot_date: date) -> DataFrame:
    """Return a month's wide customer summary from the published facts, without rebuilding or publishing anything."""
    return summary.build_customer_summary(
        warehouse.table("fct_transactions"),
        warehouse.table("stg_customers"),
        snapshot_date,
    )


# Only the fact table reads the transactions view. Downstream marts read the facts, so raw rows are deduplicated once.
_MART_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "fct_transactions": _build_fct_transactions,
    "dim_customers": _build_dim_customers,
    "dim_material": lambda warehouse: marts.material_dimension(
        warehouse.table("fct_transactions")
    ),
    "marts_customer_summary": lambda warehouse: summary_as_of(
        warehouse, warehouse.rules.last_month
    ),
    "marts_persona_status_change": lambda warehouse: persona_history.get_persona_changes(
        warehouse.personas.read()
    ),
}


def build_models(
    warehouse: Warehouse,
    selectors: Iterable[str] = (),
    with_upstream: bool = True,
    log: RunLog | None = None,
) -> list[str]:
    """Publish the selected models or layers (all by default) in dependency order and return the model names."""

    def publish_model(model: str) -> None:
        if log:
            log.event("model_start", model_name=model, layer=MODELS[model].layer)
        if model in _MART_BUILDERS:
            warehouse.publish_table(model, _MART_BUILDERS[model](warehouse))
        else:
            warehouse.publish_view(model)
        if log:
            log.event("model_success", model_name=model, layer=MODELS[model].layer)

    models = select_models(selectors, with_upstream)
    sorter = TopologicalSorter(
        {model: set(MODELS[model].depends_on) & set(models) for model in models}
    )
    sorter.prepare()
    while ready_models := sorter.get_ready():
        run_in_parallel(warehouse.spark, publish_model, ready_models)
        sorter.done(*ready_models)
    return models


def run_model_tests(
    warehouse: Warehouse, selectors: Iterable[str] = (), log: RunLog | None = None
) -> None:
    """Test the selected models and write each model's results under ``reports/model_tests``."""
    tests_by_model = MODEL_TESTS | DIMENSION_TESTS

    def run_tests(model: str) -> None:
        results_df = model_test_results(warehouse.table, {model: tests_by_model[model]})
        results = [row.asDict() for row in results_df.collect()]
        write_json(
            warehouse.spark, f"{warehouse.reports}/model_tests/{model}.json", results
        )
        if log:
            for result in results:
                log.event("test_execution", **result)

    run_in_parallel(
        warehouse.spark,
        run_tests,
        (model for model in select_models(selectors, False) if model in tests_by_model),
    )


def publish_catalog(warehouse: Warehouse) -> DataFrame:
    """Write the description and size of every warehouse object to ``reports/catalog``."""
    return write_table(warehouse.structure(), warehouse.reports, "catalog")


def reset_and_rebuild(warehouse: Warehouse, selectors: Sequence[str] = ()) -> DataFrame:
    """Drop all derived objects, rebuild any selected models, and report which expected objects exist."""
    models_to_rebuild = select_models(selectors) if selectors else []
    drop_statuses = warehouse.drop_derived()
    write_json(warehouse.spark, f"{warehouse.reports}/reset.json", drop_statuses)
    if models_to_rebuild:
        build_models(warehouse, models_to_rebuild)
    was_dropped = col("table_name").isin(
        [name for name, status in drop_statuses.items() if status == "dropped"]
    )
    return publish_catalog(warehouse).select(
        "table_name", was_dropped.alias("dropped"), "found", "row_count"
    )


def upsert_personas(warehouse: Warehouse, assignments_df: DataFrame) -> None:
    """Upsert persona assignments, one per customer and period, skipping any not newer than the existing record."""
    table = warehouse.personas
    existing_df = table.read().selectExpr(*table.keys, "assigned_at AS stored_at")
    upserts_df = assignments_df.join(existing_df, table.keys, "left").where(
        "stored_at IS NULL OR assigned_at > stored_at"
    )
    table.write(max(table.changes.versions(), default=0) + 1, upserts_df)


def refresh_persona_marts(
    warehouse: Warehouse, log: RunLog | None = None, fixed_period: int | None = None
) -> None:
    """Refresh the marts that contain personas. The customer dimension is refreshed only if it already exists.

    A published fact table is rejoined to the personas without being reaggregated, so its totals cannot change. With
    ``fixed_period``, all rows of a known customer get that period's persona, and other rows get none.
    """
    if warehouse.has("fct_transactions"):
        facts_df = warehouse.table("fct_transactions").drop("persona_period", "persona")
        warehouse.publish_table(
            "fct_transactions", _with_personas(warehouse, facts_df, fixed_period)
        )
    else:
        build_models(warehouse, ["fct_transactions"], log=log)
    dimension_models = ["dim_customers"] if warehouse.has("dim_customers") else []
    build_models(
        warehouse,
        ["marts_persona_status_change", *dimension_models],
        with_upstream=False,
        log=log,
    )
