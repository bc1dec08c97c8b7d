"""Jobs that process the build artifacts in the ``stored_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.builds.artifacts import (
    catalog_models,
    models_by_layer,
    summarize_test_results,
)
from tallylake.builds.lineage import trace_lineage
from tallylake.sources.tables import read_table
from tallylake.storage import new_folder_path, write_table


def model_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each build's model catalog and per-layer summary, and return the catalog."""
    output = output or new_folder_path(spark, "model-catalog")
    models_df = write_table(
        catalog_models(read_table(spark, data_dir, "stored_files")),
        output,
        "model_catalog",
    )
    write_table(models_by_layer(models_df), output, "models_by_layer")
    return models_df


def model_layer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each build's models by layer, with row counts, test coverage and naming violations."""
    return models_by_layer(catalog_models(read_table(spark, data_dir, "stored_files")))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the build order and each model's transitive upstream and downstream counts."""
    return trace_lineage(read_table(spark, data_dir, "stored_files"))


def model_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each build's test results by model and test category."""
    return summarize_test_results(read_table(spark, data_dir, "stored_files"))
