"""Ingestion of source tables into the raw layer, with a data quality gate for each source."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.observability.run_log import RunContext, RunLog
from tallylake.quality.checks import Check, failure_count_expr
from tallylake.quality.raw_layer import get_validation_aggregates
from tallylake.session import run_in_parallel, create_local_df
from tallylake.sources.formats import FormatOptions
from tallylake.sources.tables import CUSTOMERS, FOC, SALES, SCHEMAS, table_path
from tallylake.sources.urls import read_source
from tallylake.storage import read_json
from tallylake.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """A named source and its target table in the raw layer.

    The quality gate requires at least ``min_rows`` rows, exactly ``expected_rows`` if set, and no nulls in the
    ``not_null`` columns.
    """

    name: str
    url: str
    target: str
    expected_rows: int | None = None
    not_null: Sequence[str] = ()
    min_rows: int = 1
    options: FormatOptions = FormatOptions()

    def gate(self) -> list[Check]:
        row_count_check = Check(
            "row_count",
            minimum=max(self.expected_rows or 0, self.min_rows),
            maximum=self.expected_rows,
        )
        return [
            row_count_check,
            *(Check("not_null", column) for column in self.not_null),
        ]


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one source.

    ``status`` is ``loaded``, ``missing``, ``rejected`` (failed the quality gate) or ``failed`` (read or write error).
    """

    source_name: str
    target_name: str
    status: str
    source_rows: int | None = None
    loaded_rows: int = 0

    @property
    def ok(self) -> bool:
        return self.status == "loaded" and self.loaded_rows == self.source_rows


class IngestionError(RuntimeError):
    """Raised when a source is not fully loaded into the raw layer."""


def get_folder_sources(data_dir: str) -> list[Source]:
    """Return the three warehouse sources, stored as Parquet in ``data_dir``."""
    return [
        Source(
            "customers",
            table_path(data_dir, CUSTOMERS),
            CUSTOMERS,
            not_null=("customer_id",),
        ),
        Source("sales_qty", table_path(data_dir, SALES), SALES),
        Source("foc_qty", table_path(data_dir, FOC), FOC),
    ]


def load_source_config(
    spark: SparkSession, path: str, environment: str
) -> list[Source]:
    """Load source definitions from a JSON file of the form ``{environment: {name: {"url": ..., "target": ...}}}``."""
    environments = read_json(spark, path)
    if environment not in environments:
        raise ValueError(f"{path} has no sources for the environment {environment!r}")
    return [
        Source(
            name,
            **{**settings, "options": FormatOptions(**settings.get("options", {}))},
        )
        for name, settings in environments[environment].items()
    ]


def ingest(
    warehouse: Warehouse, sources: Sequence[Source], run_log: RunLog
) -> list[LoadResult]:
    """Fully reload the target of each source that passes its quality gate. A failed source does not stop the others."""
    if len({source.target for source in sources}) < len(sources):
        raise ValueError("Two sources have the same target")

    def try_load_source(source: Source) -> LoadResult:
        try:
            return _load_source(warehouse, source, run_log)
        except Exception as error:
            logger.warning("Source %s was not loaded: %s", source.name, error)
            run_log.error(f"ingest_{source.name}", error)
            status = "missing" if isinstance(error, FileNotFoundError) else "failed"
            return LoadResult(source.name, source.target, status)

    return run_in_parallel(warehouse.spark, try_load_source, sources)


def _load_source(warehouse: Warehouse, source: Source, run_log: RunLog) -> LoadResult:
    """Load one source using write-audit-publish.

    The source is read once and metrics are collected during staging, so the published rows are the validated ones.
    """
    with run_log.data_operation("extract", source.target) as extract_event:
        source_df = read_source(
            warehouse.spark, source.url, SCHEMAS.get(source.target), source.options
        )
        check_exprs = {
            f"{check.kind}({check.column})": f"BIGINT({failure_count_expr(check, source_df.schema)})"
            for check in source.gate()
        }
        staged = warehouse.stage(
            source.target,
            source_df,
            check_exprs | get_validation_aggregates(source.target, source_df),
        )
        extract_event["record_count"] = source_count = staged.measures["row_count"]
    with run_log.data_operation("check", source.target) as check_event:
        failed_checks = [name for name in check_exprs if staged.measures[name] != 0]
        check_event.update(record_count=source_count, success=not failed_checks)
    run_log.quality_check(
        f"{source.target}_gate", passed=not failed_checks, failed_checks=failed_checks
    )
    if failed_checks:
        return LoadResult(source.name, source.target, "rejected", source_count)
    with run_log.data_operation("load", source.target) as load_event:
        load_event["record_count"] = loaded_count = warehouse.read_layout(
            staged.layout
        ).count()
        if loaded_count != source_count:
            raise IngestionError(f"{loaded_count} of {source_count} rows have landed")
        warehouse.publish(staged)
    return LoadResult(source.name, source.target, "loaded", source_count, loaded_count)


def require_loaded(results: Sequence[LoadResult]) -> None:
    """Raise ``IngestionError`` unless every source was fully loaded."""
    errors = [
        f"{result.source_name} {result.status} with {result.loaded_rows} of {result.source_rows or 0} rows"
        for result in results
        if not result.ok
    ]
    if errors:
        raise IngestionError("; ".join(errors))


def build_ingestion_report(
    spark: SparkSession, results: Sequence[LoadResult]
) -> DataFrame:
    run_ok = all(result.ok for result in results)
    schema = """
        source_name string, target_name string, status string, source_rows bigint, loaded_rows bigint,
        run_ok boolean"""
    return create_local_df(
        spark, [(*astuple(result), run_ok) for result in results], schema
    )


def run_ingestion(
    warehouse: Warehouse, sources: Sequence[Source], context: RunContext = RunContext()
) -> list[LoadResult]:
    """Ingest the sources as a separate run in the warehouse's event log."""
    with RunLog(
        warehouse.spark, warehouse.logs, "ingestion", context=context
    ) as run_log:
        results = ingest(warehouse, sources, run_log)
        run_log.success = all(result.ok for result in results)
    return results
