"""Warehouse jobs that read from a data directory. ``output`` defaults to a new directory under the shared one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.relational import uniform_sample, union_all
from tallylake.sources.tables import (
    CUSTOMERS,
    FOC,
    RAW_TABLES,
    SALES,
    read_table,
    table_path,
)
from tallylake.storage import materialize, new_folder_path, write_table
from tallylake.warehouse import marts, persona_history, summary, views
from tallylake.warehouse.build import (
    build_models,
    publish_catalog,
    upsert_personas,
    refresh_persona_marts,
    reset_and_rebuild,
    run_model_tests,
)
from tallylake.warehouse.catalog import TRANSACTIONS_VIEW
from tallylake.warehouse.describe import report_tables
from tallylake.warehouse.export import SAMPLE_ROWS, export_facts
from tallylake.warehouse.incremental import IncrementalFacts
from tallylake.warehouse.ingest import (
    Source,
    get_folder_sources,
    build_ingestion_report,
    run_ingestion,
)
from tallylake.warehouse.inputs import (
    get_or_build_warehouse,
    open_warehouse,
    read_assignments,
    read_measures,
    read_transactions,
)
from tallylake.warehouse.store import Warehouse

# Splits the loads into three increments: before, during and after the last booking month.
CLOSING_CUTOFFS = (datetime(2024, 12, 1), datetime(2025, 1, 1), None)

REPORTED_TABLES = (*RAW_TABLES, "stg_customers", "fct_transactions", "fct_returns")


def ingest_raw_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest customers, sales, free-of-charge goods and returns into the raw layer and report each load's status."""
    returns_source = Source(
        "returns_qty",
        table_path(data_dir, "raw_returns_quantity"),
        "raw_returns_quantity",
    )
    return build_ingestion_report(
        spark,
        run_ingestion(
            Warehouse(spark, output), [*get_folder_sources(data_dir), returns_source]
        ),
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with cleaned names, validated emails and standardised countries."""
    return views.stage_customers(read_table(spark, data_dir, CUSTOMERS))


def stg_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both transaction staging views and return their union: every record version, typed and flagged."""
    warehouse = open_warehouse(spark, data_dir, output)
    return union_all(
        map(warehouse.table, build_models(warehouse, views.RAW_TABLE_BY_STAGING_MODEL))
    )


def int_transactions_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, valid version of every sold and free-of-charge transaction."""
    return read_transactions(spark, data_dir)


def int_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's volume, frequency, median order sizes and reliance on free-of-charge goods."""
    return views.compute_customer_analytics(
        read_table(spark, data_dir, CUSTOMERS), read_transactions(spark, data_dir)
    )


def dim_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension: surrogate key, current persona and percent rank by sold quantity."""
    dimension_df = marts.build_customer_dimension(
        stg_customers(spark, data_dir),
        read_measures(spark, data_dir),
        read_assignments(spark, data_dir),
    )
    return write_table(dimension_df, output, "dim_customers")


def dim_material(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the material dimension: volume, buyer count, share of sales and a top-three flag."""
    return write_table(
        marts.material_dimension(read_measures(spark, data_dir)), output, "dim_material"
    )


def fct_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the fact table of sold and free-of-charge quantities by customer, month and material."""
    facts_df = marts.build_fact_table(
        read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS)
    )
    return write_table(
        facts_df, output, "fct_transactions", partition_by=["period_key"]
    )


def marts_customer_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = views.DEFAULT_RULES.last_month,
) -> DataFrame:
    """Overwrite the wide summary: one row per customer with quantity, transactions and FOC ratio per material."""
    summary_df = summary.build_customer_summary(
        read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS), snapshot
    )
    return write_table(summary_df, output, "marts_customer_summary")


def marts_persona_status_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of each customer's initial persona and subsequent changes."""
    changes_df = persona_history.get_persona_changes(read_assignments(spark, data_dir))
    return write_table(changes_df, output, "marts_persona_status_change")


def persona_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who stay in or move between personas in each period."""
    return persona_history.build_transition_matrix(read_assignments(spark, data_dir))


def customer_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly snapshots of each customer's running totals for point-in-time analysis."""
    return marts.build_monthly_snapshots(read_measures(spark, data_dir))


def yearly_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, volume per customer and the share of Champions by country and year."""
    return marts.compute_yearly_kpis(
        stg_customers(spark, data_dir),
        read_measures(spark, data_dir),
        read_assignments(spark, data_dir),
    )


def load_summary_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = date(2023, 12, 1),
    min_transactions: int = 3,
) -> DataFrame:
    """Return the wide summary as of ``snapshot``, filtered by ``min_transactions`` and unpivoted by material."""
    summary_df = summary.build_customer_summary(
        read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS), snapshot
    )
    return summary.SummarySnapshot.load(
        materialize(summary_df), snapshot, min_transactions
    ).by_material()


def customer_summary_overview(
    spark: SparkSession, data_dir: str, snapshot: date = views.DEFAULT_RULES.last_month
) -> DataFrame:
    """Profile the wide summary as model input: records, customers, dates, materials and feature columns."""
    summary_df = summary.build_customer_summary(
        read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS), snapshot
    )
    return summary.overview(summary_df)


def random_fact_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_ROWS, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of fact rows for ad hoc analysis."""
    facts_df = marts.aggregate_measures(
        read_measures(spark, data_dir), *marts.FACT_GRAIN
    )
    quantities_df = facts_df.select(*marts.FACT_GRAIN, "sold_quantity", "foc_quantity")
    return uniform_sample(quantities_df, marts.FACT_GRAIN, size, seed)


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and test all layers, publish the catalog and return the size of every table and view."""
    warehouse = open_warehouse(spark, data_dir, output)
    upsert_personas(warehouse, read_assignments(spark, data_dir))
    with warehouse.caching(TRANSACTIONS_VIEW):
        build_models(warehouse)
        run_model_tests(warehouse)
        catalog_df = publish_catalog(warehouse)
    return catalog_df.select(
        "table_name",
        "layer",
        "materialization",
        "row_count",
        "layer_rows",
        "column_count",
        "estimated_size_mb",
    )


def warehouse_table_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = REPORTED_TABLES,
) -> DataFrame:
    """Report the size, schema, business metadata, check results and sample rows of the given warehouse tables."""
    return report_tables(get_or_build_warehouse(spark, data_dir, output), tables)


def reset_and_rebuild_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "int_transactions_unified",
) -> DataFrame:
    """Build the warehouse, drop all derived objects, rebuild one model and its dependencies, and report the result."""
    warehouse = open_warehouse(spark, data_dir, output)
    upsert_personas(warehouse, read_assignments(spark, data_dir))
    build_models(warehouse)
    return reset_and_rebuild(warehouse, [model])


def persona_write_back(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert personas from the cluster history and rebuild the fact table with the persona effective in each month."""
    warehouse = open_warehouse(spark, data_dir, output)
    upsert_personas(warehouse, read_assignments(spark, data_dir))
    refresh_persona_marts(warehouse)
    facts_df = warehouse.table("fct_transactions")
    return facts_df.select(
        *marts.FACT_GRAIN, "sold_quantity", "foc_quantity", "persona_period", "persona"
    )


def export_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fact table, export it as CSV, Parquet and a sample, and return control totals for the files."""
    warehouse = open_warehouse(spark, data_dir)
    build_models(warehouse, ["fct_transactions"])
    return export_facts(warehouse, output or new_folder_path(spark, "export"))


def incremental_fact_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime | None] = CLOSING_CUTOFFS,
) -> DataFrame:
    """Merge the loads into a persisted fact table, one increment per cutoff, and return the table."""
    incremental_facts = IncrementalFacts(
        spark, output or new_folder_path(spark, "incremental")
    )
    sales_df = read_table(spark, data_dir, SALES)
    foc_df = read_table(spark, data_dir, FOC)
    for increment, cutoff in enumerate(cutoffs, start=1):
        incremental_facts.merge(sales_df, foc_df, increment, before=cutoff)
    return incremental_facts.facts.read()
