"""Profiling jobs for a data directory. ``output`` defaults to a new directory under the shared directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.relational import union_with_table_name
from tallylake.profiling.exploration import explore
from tallylake.profiling.storage_advice import (
    advise_types,
    downcast_columns,
    suggestions,
)
from tallylake.profiling.tables import (
    EXAMPLE_ROWS,
    profile_columns,
    profile_table,
    sketch_columns,
)
from tallylake.session import run_in_parallel, create_local_df
from tallylake.sources.tables import (
    CUSTOMERS,
    FOC,
    RAW_TABLES,
    SALES,
    read_as_stored,
    read_table,
)
from tallylake.storage import materialize, new_folder_path, write_json, write_table
from tallylake.warehouse.inputs import read_measures
from tallylake.warehouse.marts import build_fact_table


def _profile_each_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    profiles = run_in_parallel(
        spark,
        lambda table: profile_fn(table, read_as_stored(spark, data_dir, table)),
        tables,
    )
    return union_with_table_name(dict(zip(tables, profiles)))


def table_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = (
        *RAW_TABLES,
        "cluster_history",
        "queue_events",
        "request_log",
    ),
) -> DataFrame:
    """Profile each table's size, missing cells and duplicates; write a JSON report with its schema and sample rows."""
    output = output or new_folder_path(spark, "profiles")

    def profile_and_write_report(table: str, df: DataFrame) -> DataFrame:
        profile_df = profile_table(df)
        counts = profile_df.first()
        examples = [row.asDict(recursive=True) for row in df.take(EXAMPLE_ROWS)]
        report = {
            "table": table,
            "schema": dict(df.dtypes),
            "counts": counts.asDict(),
            "examples": examples,
        }
        write_json(spark, f"{output}/{table}_profile.json", report)
        return create_local_df(spark, [counts], profile_df.schema)

    return _profile_each_table(spark, data_dir, tables, profile_and_write_report)


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return each column's type, null count, exact distinct count and share of its table's size in bytes."""
    return _profile_each_table(
        spark, data_dir, tables, lambda _, df: profile_columns(df)
    )


def column_profile_approx(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (SALES, FOC, "request_log"),
) -> DataFrame:
    """Profile very large tables cheaply, using approximate distinct counts and quartiles per column."""
    return _profile_each_table(
        spark, data_dir, tables, lambda _, df: sketch_columns(df)
    )


def storage_type_advice(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = (CUSTOMERS, SALES, "worker_checks"),
) -> DataFrame:
    """Find the narrowest type for each column and write downcast copies of the tables."""
    output = output or new_folder_path(spark, "compact")

    def downcast_and_write(table: str, df: DataFrame) -> DataFrame:
        advised_types = advise_types(df)
        write_table(downcast_columns(df, advised_types), output, f"{table}_compact")
        type_changes = [
            (column, dtype, advised_types[column], advised_types[column] != dtype)
            for column, dtype in df.dtypes
        ]
        schema = "column_name string, current_type string, advised_type string, changed boolean"
        return create_local_df(spark, type_changes, schema)

    return _profile_each_table(spark, data_dir, tables, downcast_and_write)


def storage_suggestions(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Suggest storage optimizations for columns that account for more than 10% of their table's bytes."""
    return _profile_each_table(
        spark,
        data_dir,
        tables,
        lambda _, df: suggestions(profile_columns(df), df.count()),
    )


def exploratory_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distributions, frequent values, correlations, missing-data patterns and warnings for the fact table."""
    return explore(
        materialize(
            build_fact_table(
                read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS)
            )
        )
    )
