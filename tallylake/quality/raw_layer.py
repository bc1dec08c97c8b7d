"""Raw layer validation: data contracts, acceptance thresholds, invalid rows, key violations and orphan customer IDs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.functions.sql import literal, named_columns, quoted
from tallylake.functions.text import MATERIAL_PATTERN, matches
from tallylake.functions.times import seconds_between
from tallylake.operators.relational import union_all
from tallylake.quality.checks import Check, failure_count_expr
from tallylake.quality.suites import EXPECTED_ROWS, REQUIRED_COLUMNS
from tallylake.session import run_in_parallel, create_local_df
from tallylake.sources.tables import CUSTOMERS, DECLARED_GRAIN, RAW_TABLES
from tallylake.storage import write_json
from tallylake.warehouse.views import (
    DEFAULT_RULES,
    TRANSACTION_SOURCES,
    MONTH_IS_VALID,
    BusinessRules,
)

logger = logging.getLogger(__name__)

MIN_COMPLETENESS = 0.95


def _get_row_check(table: str) -> tuple[str, Check]:
    if table == CUSTOMERS:
        return "id_not_null", Check("not_null", "customer_id")
    return "month_range", Check("between", "month", minimum=1, maximum=12)


def get_validation_aggregates(table: str, df: DataFrame) -> dict[str, str]:
    """Return a raw table's validation aggregates, excluding the row count, or an empty dict for any other table."""
    if table not in RAW_TABLES:
        return {}
    name, check = _get_row_check(table)
    missing_columns = set(REQUIRED_COLUMNS[table]) - set(df.columns)
    return {
        "required_columns": str(len(missing_columns)),
        name: f"BIGINT({failure_count_expr(check, df.schema)})",
    }


def validate_raw_tables(
    spark: SparkSession,
    load_table: Callable[[str], DataFrame],
    report_dir: str,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
    get_ingestion_metrics: Callable[[str], Mapping[str, int | None]] = lambda table: {},
) -> DataFrame:
    """Validate each raw table against its data contract and write ``raw_quality.json``.

    Failed checks are reported without raising. Unreadable tables are reported as ERROR. A table is not rescanned if
    ``get_ingestion_metrics`` provides its row count and the values of ``get_validation_aggregates``.
    """

    def validate_table(table: str) -> dict:
        check_names = ("row_count", "required_columns", _get_row_check(table)[0])
        try:
            df, metrics = load_table(table), get_ingestion_metrics(table)
            if not metrics.keys() >= set(check_names):
                metrics = df.agg(
                    *named_columns(
                        row_count="count(*)", **get_validation_aggregates(table, df)
                    )
                ).first()
            observed = {name: metrics[name] for name in check_names}
        except Exception as error:
            logger.warning("Could not read %s: %s", table, error)
            return {
                "status": "ERROR",
                "row_count": None,
                "error": str(error),
                "observed": dict.fromkeys(check_names),
            }
        status = "OK" if observed["row_count"] else "EMPTY"
        return {
            "status": status,
            "row_count": observed["row_count"],
            "observed": observed,
        }

    report = dict(zip(RAW_TABLES, run_in_parallel(spark, validate_table, RAW_TABLES)))
    check_results = [
        (
            table,
            name,
            expected_rows[table] if name == "row_count" else 0,
            observed,
            table_report["status"],
        )
        for table, table_report in report.items()
        for name, observed in table_report["observed"].items()
    ]
    all_passed = all(
        expected == observed for _, _, expected, observed, _ in check_results
    )
    write_json(
        spark,
        f"{report_dir}/raw_quality.json",
        {"all_passed": all_passed, "tables": report},
    )
    schema = "table_name string, check_name string, expected bigint, observed bigint, table_status string"
    return create_local_df(spark, check_results, schema).select(
        "table_name",
        "check_name",
        "expected",
        "observed",
        *named_columns(variance="observed - expected", passed="observed <=> expected"),
        "table_status",
        *named_columns(all_passed=literal(all_passed)),
    )


def evaluate_acceptance_thresholds(
    df: DataFrame,
    as_of: datetime,
    rules: BusinessRules = DEFAULT_RULES,
    min_completeness: float = MIN_COMPLETENESS,
) -> DataFrame:
    """Return one row with a table's completeness, plus temporal consistency and freshness if it has date columns."""
    non_null_count = " + ".join(f"count({quoted(column)})" for column in df.columns)
    has_date_columns = {"year", "month", "loaded_at"} <= set(df.columns)
    out_of_range_count = (
        f"count(*) - count_if({rules.year_is_valid} AND {MONTH_IS_VALID})"
    )
    return df.agg(
        *named_columns(
            completeness=f"try_divide({non_null_count}, count(*) * {len(df.columns)})",
            complete_ok=f"coalesce(completeness >= {literal(min_completeness)}, false)",
            outside_window=out_of_range_count if has_date_columns else "BIGINT(NULL)",
            window_ok="outside_window = 0",
            last_loaded_at=(
                "max(loaded_at)" if has_date_columns else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
            hours_since_load=f"{seconds_between('last_loaded_at', literal(as_of))} / 3600",
        )
    )


def split_deliveries(
    tables: Mapping[str, DataFrame], rules: BusinessRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split the transaction tables into accepted rows and rejected rows, listing every failed rule in ``reasons``."""
    deliveries = union_all(
        df.select(
            *named_columns(
                transaction_type=literal(TRANSACTION_SOURCES[table].transaction_type),
                transaction_id=TRANSACTION_SOURCES[table].id_column,
            ),
            *DECLARED_GRAIN,
            *named_columns(quantity=TRANSACTION_SOURCES[table].quantity_column),
            "loaded_at",
        )
        for table, df in tables.items()
    )
    constraints = {
        "missing_customer": "customer_id IS NOT NULL",
        "bad_year": rules.year_is_valid,
        "bad_month": MONTH_IS_VALID,
        "bad_material": matches("trim(material_code)", MATERIAL_PATTERN),
        "bad_quantity": "quantity > 0",
    }
    is_valid = " AND ".join(constraints.values())
    reasons = ", ".join(
        f"if({constraint}, NULL, {literal(reason)})"
        for reason, constraint in constraints.items()
    )
    rejected = deliveries.where(f"({is_valid}) IS NOT TRUE")
    return deliveries.where(is_valid), rejected.select(
        "*", *named_columns(reasons=f"array_compact(array({reasons}))")
    )


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return key values that contain a null or appear in more than one row."""
    has_null = " OR ".join(f"{quoted(column)} IS NULL" for column in key_columns)
    return (
        df.groupBy(*map(quoted, key_columns))
        .agg(
            *named_columns(
                violation=f"if({has_null}, 'null_key', 'duplicate_key')",
                row_count="count(*)",
                distinct_ids=f"count(DISTINCT {quoted(id_column)})",
            )
        )
        .where(f"row_count > 1 OR {has_null}")
    )


def find_unknown_customers(
    customers: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Return IDs missing from ``customers``, with a row count for each DataFrame in ``references``.

    Each referencing DataFrame must have ``customer_id`` and ``seen_at`` columns.
    """
    referenced_ids = (
        union_all(
            df.select("customer_id", "seen_at", lit(name).alias("use"))
            for name, df in references.items()
        )
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                **{name: f"count_if(use = {literal(name)})" for name in references},
                first_seen="min(seen_at)",
                last_seen="max(seen_at)",
            )
        )
    )
    return referenced_ids.join(customers, "customer_id", "anti")
