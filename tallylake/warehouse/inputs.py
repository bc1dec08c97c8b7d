"""Helpers for reading common job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.tables import FOC, SALES, read_table
from tallylake.warehouse import marts, persona_history, views
from tallylake.warehouse.build import build_models, upsert_personas
from tallylake.warehouse.catalog import DERIVED_MODELS
from tallylake.warehouse.store import Warehouse


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.get_current_transactions(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, FOC)
    )


def read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.to_measures(read_transactions(spark, data_dir))


def read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return persona_history.get_latest_assignments(
        read_table(spark, data_dir, "cluster_history")
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Open a warehouse and register the tables in ``data_dir`` as its raw layer."""
    warehouse = Warehouse(spark, root)
    warehouse.link_raw_tables(data_dir)
    return warehouse


def get_or_build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Return the warehouse at ``root``, building it from ``data_dir`` only if it has no derived models."""
    warehouse = Warehouse(spark, root)
    if not any(map(warehouse.has, DERIVED_MODELS)):
        warehouse.link_raw_tables(data_dir)
        upsert_personas(warehouse, read_assignments(spark, data_dir))
        build_models(warehouse)
    return warehouse
