"""Data quality jobs for a data folder. If ``output`` is omitted, jobs write to a new folder under the shared folder."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.relational import union_with_table_name
from tallylake.quality import checks, raw_layer
from tallylake.quality.secrets import scan_files
from tallylake.quality.suites import EXPECTED_ROWS, MODEL_TESTS, RAW_EXPECTATIONS
from tallylake.sources.tables import (
    CUSTOMERS,
    DECLARED_GRAIN,
    FOC,
    RAW_TABLES,
    SALES,
    read_as_stored,
    read_table,
)
from tallylake.storage import materialize, new_folder_path, write_table
from tallylake.warehouse import marts, views


def validate_raw_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Validate the raw tables' row counts, required columns and value ranges, and write the quality report."""
    output = output or new_folder_path(spark, "validation")
    return raw_layer.validate_raw_tables(
        spark, partial(read_as_stored, spark, data_dir), output, expected_rows
    )


def expectation_suite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suite: checks.Suite = RAW_EXPECTATIONS,
) -> DataFrame:
    """Run an expectation suite, write the results and a per-table summary, and return the results."""
    output = output or new_folder_path(spark, "expectations")
    results = checks.run_suite(
        partial(read_as_stored, spark, data_dir), suite
    ).selectExpr(
        "table_name", "kind AS expectation", "column_name", "failing", "success"
    )
    saved_results = write_table(results, output, "expectation_results")
    write_table(checks.summarize(saved_results), output, "expectation_summary")
    return saved_results


def model_test_suite(
    spark: SparkSession, data_dir: str, suite: checks.Suite = MODEL_TESTS
) -> DataFrame:
    """Run key, relationship, domain, range and business-rule tests on the staging, intermediate and fact models."""
    sales = read_table(spark, data_dir, SALES)
    foc = read_table(spark, data_dir, FOC)
    customers = views.stage_customers(read_table(spark, data_dir, CUSTOMERS))
    transactions = materialize(views.get_current_transactions(sales, foc))
    models = {
        "stg_customers": customers,
        **views.stage_deliveries(sales, foc),
        "int_transactions_unified": transactions,
        "int_customer_analytics": views.compute_customer_analytics(
            customers, transactions
        ),
        "fct_transactions": marts.build_fact_table(
            marts.to_measures(transactions), customers
        ),
    }
    return checks.model_test_results(lambda name: models[name], suite)


def model_test_categories(
    spark: SparkSession, data_dir: str, suite: checks.Suite = MODEL_TESTS
) -> DataFrame:
    """Return model test pass/fail counts and success rate by category, to show which failure types are most common."""
    results = model_test_suite(spark, data_dir, suite)
    return checks.summarize(
        results.selectExpr("category", "status = 'PASS' AS success"), by="category"
    )


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs referenced by transactions or cluster assignments but missing from the customer table."""
    references = {
        "sales_rows": read_table(spark, data_dir, SALES).withColumnRenamed(
            "loaded_at", "seen_at"
        ),
        "foc_rows": read_table(spark, data_dir, FOC).withColumnRenamed(
            "loaded_at", "seen_at"
        ),
        "history_rows": read_table(
            spark, data_dir, "cluster_history"
        ).withColumnRenamed("assigned_at", "seen_at"),
    }
    return raw_layer.find_unknown_customers(
        read_table(spark, data_dir, CUSTOMERS), references
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined raw deliveries separately; return the quarantined rows with rejection reasons."""
    output = output or new_folder_path(spark, "quarantine")
    accepted, rejected = raw_layer.split_deliveries(
        {name: read_table(spark, data_dir, name) for name in views.TRANSACTION_SOURCES}
    )
    write_table(accepted, output, "accepted_deliveries")
    return write_table(rejected, output, "quarantined_deliveries")


def quality_thresholds(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 9)
) -> DataFrame:
    """Check each raw table's completeness and temporal consistency against thresholds, and report its freshness."""
    return union_with_table_name(
        {
            name: raw_layer.evaluate_acceptance_thresholds(
                read_as_stored(spark, data_dir, name), as_of
            )
            for name in RAW_TABLES
        }
    )


def declared_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the transaction tables' declared grain of one row per customer, month and material."""
    violations = {
        name: raw_layer.find_key_violations(
            read_table(spark, data_dir, name), DECLARED_GRAIN, source.id_column
        )
        for name, source in views.TRANSACTION_SOURCES.items()
    }
    return union_with_table_name(violations)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored files for hard-coded secrets and risky calls."""
    return scan_files(read_table(spark, data_dir, "stored_files"))
