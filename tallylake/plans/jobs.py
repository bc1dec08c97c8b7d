"""Pipeline jobs for a data directory. ``output`` is the warehouse root and defaults to a new directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.daily import run_daily
from tallylake.plans.end_to_end import run_end_to_end
from tallylake.sources.tables import table_path
from tallylake.warehouse.ingest import get_folder_sources
from tallylake.warehouse.store import Warehouse


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest, validate, build and test the warehouse as one resumable job; return monthly control totals."""
    return run_daily(
        Warehouse(spark, output),
        get_folder_sources(data_dir),
        table_path(data_dir, "cluster_history"),
    )


def raw_to_persona_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest, validate, build, segment customers and publish the fact table with the new personas."""
    return run_end_to_end(Warehouse(spark, output), get_folder_sources(data_dir))
