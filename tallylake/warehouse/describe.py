"""Catalog discovery and per-table metadata, profiling and data quality reports for warehouse users."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table

from tallylake.functions.sql import literal, lookup, named_columns, quoted
from tallylake.profiling.storage_advice import suggestions
from tallylake.profiling.tables import (
    ESTIMATED_SIZE_MB,
    EXAMPLE_ROWS,
    profile_columns,
    profile_table,
)
from tallylake.quality.checks import evaluate_checks, summarize
from tallylake.quality.suites import DIMENSION_TESTS, MODEL_TESTS, RAW_EXPECTATIONS
from tallylake.session import run_in_parallel, create_local_df
from tallylake.storage import materialize
from tallylake.warehouse.catalog import (
    BUSINESS_METADATA,
    INTERMEDIATE,
    MARTS,
    RAW,
    STAGING,
    catalog_entry,
)
from tallylake.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# Maps a table name prefix to its warehouse layer.
LAYER_BY_PREFIX = {
    "raw": RAW,
    "stg": STAGING,
    "staging": STAGING,
    "int": INTERMEDIATE,
    "intermediate": INTERMEDIATE,
    "dim": MARTS,
    "fct": MARTS,
    "mart": MARTS,
    "marts": MARTS,
}
UNKNOWN_LAYER = "Unknown"

_CHECKS_BY_TABLE = RAW_EXPECTATIONS | MODEL_TESTS | DIMENSION_TESTS


def discover_tables(spark: SparkSession, schema_pattern: str = "*") -> DataFrame:
    """List all tables and views in the matching schemas with their sizes, including externally created ones.

    Layer and title are inferred from the table name. Unreadable tables are listed with a null size.
    """

    def get_table_stats(table: Table) -> tuple:
        entry = (
            table.name,
            table.database,
            "view" if table.tableType == "VIEW" else "table",
        )
        try:
            df = spark.table(f"{quoted(table.database)}.{quoted(table.name)}")
            return (*entry, df.count(), df.columns)
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "Could not read %s.%s: %s", table.database, table.name, error
            )
            return (*entry, None, None)

    catalog = spark.catalog
    tables = (
        table
        for database in catalog.listDatabases(schema_pattern)
        for table in catalog.listTables(database.name)
    )
    table_stats = run_in_parallel(
        spark, get_table_stats, [table for table in tables if not table.isTemporary]
    )
    schema = "table_name string, schema_name string, table_type string, row_count bigint, column_names array<string>"
    base_name_expr = f"if(layer = {literal(UNKNOWN_LAYER)}, table_name, substr(table_name, instr(table_name, '_') + 1))"
    tables_df = create_local_df(spark, table_stats, schema).select(
        "*", *named_columns(column_count="array_size(column_names)")
    )
    return tables_df.select(
        *("table_name", "schema_name", "table_type"),
        *named_columns(
            layer=lookup(
                "regexp_extract(table_name, '^([a-z]+)_')",
                LAYER_BY_PREFIX,
                literal(UNKNOWN_LAYER),
            ),
            title=f"initcap(replace({base_name_expr}, '_', ' '))",
        ),
        *("row_count", "column_names"),
        *named_columns(estimated_size_mb=ESTIMATED_SIZE_MB),
    )


def report_tables(
    warehouse: Warehouse,
    tables: Sequence[str],
    sample_size: int = EXAMPLE_ROWS,
    metadata: Mapping[str, Mapping[str, str]] = BUSINESS_METADATA,
) -> DataFrame:
    """Return one row per table with its size, schema, business metadata, check results and sample rows as JSON.

    Checks run on the full published table. For a missing table, ``found`` is false and all details are null.
    """

    def build_report_row(table: str) -> tuple:
        if not warehouse.has(table):
            return (table, False, *[None] * 9)
        df = warehouse.table(table)
        checks = _CHECKS_BY_TABLE.get(table, ())
        table_metadata = metadata.get(table, {})
        results = (
            evaluate_checks(df, checks, warehouse.table).collect() if checks else []
        )
        failed_checks = sorted(
            f"{result.kind}_{result.column_name}"
            for result in results
            if not result.success
        )
        sample_rows = df.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).take(sample_size)
        return (
            table,
            True,
            results[0].row_count if results else df.count(),
            [f"{name} {data_type}" for name, data_type in df.dtypes],
            len(df.columns),
            table_metadata.get("data_owner"),
            table_metadata.get("load_type"),
            len(checks),
            failed_checks,
            len(checks) - len(failed_checks),
            [row_json for (row_json,) in sample_rows],
        )

    schema = """
        table_name string, found boolean, row_count bigint, column_types array<string>, column_count int,
        data_owner string, load_type string, checks bigint, failed_checks array<string>, passed bigint,
        sample_rows array<string>"""
    report_rows = run_in_parallel(
        warehouse.spark, build_report_row, dict.fromkeys(tables)
    )
    return create_local_df(warehouse.spark, report_rows, schema).select(
        *("table_name", "found", "row_count", "column_types"),
        *named_columns(estimated_size_mb=ESTIMATED_SIZE_MB),
        *("data_owner", "load_type", "checks", "failed_checks"),
        *named_columns(success_pct="try_divide(100D * passed, checks)"),
        "sample_rows",
    )


def describe_table(
    warehouse: Warehouse, table: str, sample_size: int = EXAMPLE_ROWS
) -> dict:
    """Return a table's catalog entry, size, column profile, storage suggestions, check results and sample rows."""

    def collect_as_dicts(df: DataFrame) -> list[dict]:
        return [row.asDict(recursive=True) for row in df.collect()]

    table_df = warehouse.table(table)
    if warehouse.spark.catalog.getTable(warehouse.qualified(table)).tableType == "VIEW":
        # Profiling scans one column at a time, so materialize the view to avoid recomputing it for each.
        table_df = materialize(table_df)
    table_stats = profile_table(table_df).first()
    column_stats_df = materialize(profile_columns(table_df))
    report = {
        "catalog": asdict(catalog_entry(table)),
        "size": table_stats.asDict(),
        "columns": collect_as_dicts(column_stats_df.orderBy("ordinal")),
        "suggestions": collect_as_dicts(
            suggestions(column_stats_df, table_stats.row_count)
        ),
        "examples": collect_as_dicts(table_df.limit(sample_size)),
    }
    if checks := _CHECKS_BY_TABLE.get(table):
        results_df = materialize(
            evaluate_checks(table_df, checks, warehouse.table).drop("row_count")
        )
        report |= {
            "checks": collect_as_dicts(results_df),
            "checks_by_category": collect_as_dicts(summarize(results_df, "category")),
        }
    return report
