"""The command line: ``python -m tallylake <command>``, or ``spark-submit tallylake/__main__.py <command>``.

The exit status is 0 on success, 1 if the work failed or an input was refused, and 2 for wrong usage.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallylake.feeds import schemas
from tallylake.feeds.records import summarize_records_by_file, read_folder_records
from tallylake.functions.times import utc_now
from tallylake.observability.logs import audit_trail
from tallylake.observability.retention import RetentionPolicy, TelemetryStore
from tallylake.observability.run_log import RunContext, read_run_logs
from tallylake.plans.daily import run_daily
from tallylake.plans.end_to_end import run_end_to_end
from tallylake.plans.stages import RunSettings
from tallylake.profiling.exploration import explore
from tallylake.profiling.tables import EXAMPLE_ROWS
from tallylake.quality.checks import run_suite, suite_from_config
from tallylake.quality.raw_layer import validate_raw_tables
from tallylake.quality.suites import EXPECTED_ROWS
from tallylake.segmentation import personas
from tallylake.segmentation.features import STRATEGIES
from tallylake.segmentation.run import SegmentationSettings, score_snapshot, segment
from tallylake.session import build_session
from tallylake.sources.folders import inventory
from tallylake.sources.footers import summarize_column_layout, summarize_file_layout
from tallylake.sources.formats import FormatOptions
from tallylake.sources.listing import list_files
from tallylake.sources.tables import FOC, SALES, SCHEMAS
from tallylake.sources.urls import read_source
from tallylake.storage import materialize, read_json, scratch_space, write_table
from tallylake.warehouse import build, persona_history
from tallylake.warehouse.catalog import BUSINESS_METADATA, TRANSACTIONS_VIEW
from tallylake.warehouse.describe import describe_table, discover_tables, report_tables
from tallylake.warehouse.export import export_facts
from tallylake.warehouse.incremental import IncrementalFacts
from tallylake.warehouse.ingest import (
    IngestionError,
    Source,
    load_source_config,
    get_folder_sources,
    build_ingestion_report,
    require_loaded,
    run_ingestion,
)
from tallylake.warehouse.store import MissingTableError, Warehouse

MAX_DISPLAY_ROWS = 40

Arguments = argparse.Namespace


class ChecksFailed(RuntimeError):
    """A command that was asked to be strict found failed checks."""


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``jobs`` module; each takes a session and a data folder."""
    packages = sorted(
        path.parent.name for path in Path(__file__).parent.glob("*/jobs.py")
    )
    modules = (
        importlib.import_module(f"tallylake.{package}.jobs") for package in packages
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show(rows: DataFrame, *order: str) -> None:
    (rows.orderBy(*order) if order else rows).show(MAX_DISPLAY_ROWS, truncate=60)


def _settings_from_args(kind: type, args: Arguments):
    given = {field.name: getattr(args, field.name, None) for field in fields(kind)}
    return kind(**{name: value for name, value in given.items() if value is not None})


def _run_settings_from_args(args: Arguments) -> RunSettings:
    return replace(
        _settings_from_args(RunSettings, args),
        context=_settings_from_args(RunContext, args),
    )


def _warehouse_from_args(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _sources_from_args(spark: SparkSession, args: Arguments) -> list[Source]:
    return (
        load_source_config(spark, args.sources, args.environment)
        if args.sources
        else get_folder_sources(args.data_dir)
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one job on a data folder and show its result."""
    job = available_jobs()[args.job]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.data_dir, **options)
    _show(
        write_table(result, f"{args.output}/results", args.job)
        if args.output
        else result
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the sources into the raw layer; fail if any is not loaded."""
    results = run_ingestion(
        _warehouse_from_args(spark, args),
        _sources_from_args(spark, args),
        _settings_from_args(RunContext, args),
    )
    _show(build_ingestion_report(spark, results))
    require_loaded(results)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Check the raw layer against its agreed counts, columns and ranges."""
    warehouse = _warehouse_from_args(spark, args)
    checks = validate_raw_tables(
        spark, warehouse.table, warehouse.reports, EXPECTED_ROWS | dict(args.expect)
    )
    _report_checks(checks, "passed", args.strict)


def _check(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a suite of checks from a JSON file on warehouse tables."""
    suite = suite_from_config(read_json(spark, args.suite))
    _report_checks(
        materialize(run_suite(_warehouse_from_args(spark, args).table, suite)),
        "success",
        args.strict,
    )


def _report_checks(checks: DataFrame, passed: str, strict: bool) -> None:
    _show(checks, passed, "table_name")
    if strict and (failed := checks.where(f"NOT {passed}").count()):
        raise ChecksFailed(f"{failed} checks failed")


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build and test all models, or the named layers and models with what they need."""
    warehouse = _warehouse_from_args(spark, args)
    with warehouse.caching(TRANSACTIONS_VIEW):
        build.run_model_tests(warehouse, build.build_models(warehouse, args.select))
        catalog = build.publish_catalog(warehouse)
    _show(
        catalog.select("layer", "table_name", "materialization", "row_count"), "layer"
    )


def _reset(spark: SparkSession, args: Arguments) -> None:
    """Drop all derived tables and views, then rebuild the named ones."""
    _show(
        build.reset_and_rebuild(_warehouse_from_args(spark, args), args.select),
        "table_name",
    )


def _tables(spark: SparkSession, args: Arguments) -> None:
    """List every table and view found in the warehouse's schemas, also those that it did not make."""
    _show(
        discover_tables(spark, "|".join(_warehouse_from_args(spark, args).schemas)),
        "schema_name",
        "table_name",
    )


def _files(spark: SparkSession, args: Arguments) -> None:
    """Show how a table is laid out in Parquet files and row groups."""
    _show(
        summarize_file_layout(
            spark, _warehouse_from_args(spark, args).location(args.table)
        )
    )


def _layout(spark: SparkSession, args: Arguments) -> None:
    """Show the column types, rows, files and row groups of a Parquet file or folder."""
    _show(summarize_column_layout(spark, args.location), "ordinal")


def _inventory(spark: SparkSession, args: Arguments) -> None:
    """List the visible files of a folder with their size, time and type."""
    _show(inventory(list_files(spark, args.folder)), "path")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Print the size, schema, business metadata, check results and example rows of the named tables."""
    metadata = read_json(spark, args.metadata) if args.metadata else BUSINESS_METADATA
    reports = report_tables(
        _warehouse_from_args(spark, args), args.tables, args.examples, metadata
    )
    print(json.dumps([report.asDict() for report in reports.collect()], indent=2))


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Store and show who loaded what, from the warehouse's own log."""
    warehouse = _warehouse_from_args(spark, args)
    trail = write_table(
        audit_trail(read_run_logs(spark, warehouse.logs)),
        warehouse.reports,
        "audit_trail",
    )
    _show(trail, "run_number", "table_name")


def _describe(spark: SparkSession, args: Arguments) -> None:
    """Print a table's catalogue entry, profile, check results and example rows."""
    print(
        json.dumps(
            describe_table(_warehouse_from_args(spark, args), args.table),
            indent=2,
            default=str,
        )
    )


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Store a table's exploratory report and show its warnings."""
    warehouse = _warehouse_from_args(spark, args)
    report = write_table(
        explore(warehouse.table(args.table)),
        warehouse.reports,
        f"{args.table}_exploration",
    )
    _show(report.where("section IN ('overview', 'warning')"), "section", "column_name")


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job from sources to marts, or resume it by its run id."""
    totals = run_daily(
        _warehouse_from_args(spark, args),
        _sources_from_args(spark, args),
        args.history,
        _run_settings_from_args(args),
    )
    _show(totals, "period_key")


def _end_to_end(spark: SparkSession, args: Arguments) -> None:
    """Ingest, build, segment and publish facts with the new personas."""
    _show(
        run_end_to_end(
            _warehouse_from_args(spark, args),
            _sources_from_args(spark, args),
            _run_settings_from_args(args),
        )
    )


def _merge_facts(spark: SparkSession, args: Arguments) -> None:
    """Merge the raw loads not yet applied into the incremental fact table."""
    warehouse = _warehouse_from_args(spark, args)
    incremental = IncrementalFacts(
        spark, f"{warehouse.root}/incremental", warehouse.rules
    )
    incremental.merge(warehouse.table(SALES), warehouse.table(FOC), before=args.before)
    _show(incremental.facts.read().groupBy("last_increment").count(), "last_increment")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the fact table as CSV, Parquet and a random sample."""
    _show(export_facts(_warehouse_from_args(spark, args), args.output))


def _segment(spark: SparkSession, args: Arguments) -> None:
    """Segment the customers, as they are or as they stood at a date; save the model, the segments and the reports."""
    settings = _settings_from_args(SegmentationSettings, args)
    warehouse = _warehouse_from_args(spark, args)
    if settings.snapshot:
        summary = materialize(build.summary_as_of(warehouse, settings.snapshot))
    else:
        summary = warehouse.table("marts_customer_summary")
    _show(personas.kpis(segment(summary, args.output, settings)), "sort_order")


def _score(spark: SparkSession, args: Arguments) -> None:
    """Give the customers of the summary their personas under a saved model."""
    scored = score_snapshot(
        _warehouse_from_args(spark, args).table("marts_customer_summary"), args.model
    )
    _show(
        personas.kpis(write_table(scored, args.output, "customer_personas")),
        "sort_order",
    )


def _write_back(spark: SparkSession, args: Arguments) -> None:
    """Store cluster assignments as personas and rebuild the marts that show them."""
    warehouse = _warehouse_from_args(spark, args)
    history = read_source(spark, args.history, SCHEMAS["cluster_history"])
    build.upsert_personas(warehouse, persona_history.get_latest_assignments(history))
    build.refresh_persona_marts(warehouse)
    _show(warehouse.table("fct_transactions").groupBy("persona").count(), "persona")


def _feeds(spark: SparkSession, args: Arguments) -> None:
    """Validate a folder of account feeds and convert it to one clean data set."""
    records = materialize(
        read_folder_records(
            spark, args.folder, _settings_from_args(FormatOptions, args)
        )
    )
    schemas.convert_records(records, args.output, args.environment, utc_now())
    report = (
        summarize_records_by_file(records)
        .drop("field_names")
        .join(schemas.validate(records), "path")
    )
    _show(write_table(report, args.output, "feed_report"), "is_valid", "path")


def _retention(spark: SparkSession, args: Arguments) -> None:
    """Take expired and surplus rows out of the stored telemetry, and name the folders that are no longer needed."""
    store = TelemetryStore(spark, args.root)
    _show(
        store.apply_retention(_settings_from_args(RetentionPolicy, args)),
        "table_name",
        "event_date",
    )
    for folder in (*store.retired("metric_points"), *store.retired("trace_spans")):
        print(f"Retired: {folder}")


def _expected_count(text: str) -> tuple[str, int]:
    table, _, rows = text.partition("=")
    if table not in EXPECTED_ROWS or not rows.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected TABLE=ROWS with one of {', '.join(EXPECTED_ROWS)}"
        )
    return table, int(rows)


def _job_name(text: str) -> str:
    if text not in available_jobs():
        raise argparse.ArgumentTypeError(
            f"no job is named {text!r}; the command 'jobs' lists them"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallylake", description="A customer-analytics warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that 'run' offers.")

    warehouse, sources, staged, output, strict = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument("--name", help="the prefix of its schemas in the catalog")
    origin = sources.add_mutually_exclusive_group(required=True)
    origin.add_argument("--data-dir", help="a folder with the raw tables as Parquet")
    origin.add_argument(
        "--sources", help="a JSON file that names the sources of each environment"
    )
    sources.add_argument("--environment", default="production")
    for stamp in ("user", "application", "version"):
        sources.add_argument(
            f"--{stamp}", help=f"the {stamp} that the logged events name"
        )
    staged.add_argument(
        "--run-id", help="resume this run, skipping its finished stages"
    )
    staged.add_argument("--retry-delay-seconds", type=float)
    output.add_argument("--output", required=True, help="the folder to write to")
    strict.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a check fails"
    )

    def command(action: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = action.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=shared
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    option = command(_run)
    option("job", type=_job_name)
    option("--data-dir", required=True)
    option(
        "--output",
        help="keep the result and whatever else the job writes in this folder",
    )
    command(_ingest, warehouse, sources)
    option = command(_validate, warehouse, strict)
    option(
        "--expect", nargs="+", default=[], type=_expected_count, metavar="TABLE=ROWS"
    )
    command(_check, warehouse, strict)("--suite", required=True)
    command(_build, warehouse)("select", nargs="*", metavar="LAYER_OR_MODEL")
    command(_reset, warehouse)("select", nargs="*", metavar="LAYER_OR_MODEL")
    command(_tables, warehouse)
    command(_files, warehouse)("table")
    command(_layout)("location")
    command(_inventory)("folder")
    option = command(_report, warehouse)
    option("tables", nargs="+")
    option(
        "--examples", type=int, default=EXAMPLE_ROWS, help="the number of example rows"
    )
    option("--metadata", help="a JSON file with each table's data_owner and load_type")
    command(_audit, warehouse)
    command(_describe, warehouse)("table")
    command(_explore, warehouse)("table")
    command(_daily, warehouse, sources, staged)(
        "--history", help="the URL of past cluster assignments"
    )
    command(_end_to_end, warehouse, sources, staged)
    command(_merge_facts, warehouse)(
        "--before", type=datetime.fromisoformat, help="leave out loads from then on"
    )
    command(_export, warehouse, output)
    option = command(_segment, warehouse, output)
    option("--snapshot", type=date.fromisoformat, metavar="YYYY-MM-DD")
    option("--strategy", choices=STRATEGIES)
    for number in ("--min-transactions", "--k-min", "--k-max", "--seed"):
        option(number, type=int)
    command(_score, warehouse, output)(
        "--model", required=True, help="the folder of a saved model"
    )
    command(_write_back, warehouse)(
        "--history", required=True, help="the URL of the cluster assignments"
    )
    option = command(_feeds, output)
    option("folder")
    option("--environment", default="production")
    option("--header", action=argparse.BooleanOptionalAction)
    for text in ("--encoding", "--separator", "--quote", "--compression"):
        option(text)
    option = command(_retention)
    option("root", help="the folder that holds the folder 'telemetry'")
    option("--days", type=int)
    option("--points-per-series", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallylake {args.command}", {"spark.log.level": "ERROR"}
    )
    try:
        with scratch_space(spark):
            args.action(spark, args)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        MissingTableError,
        IngestionError,
        ChecksFailed,
    ) as error:
        print(f"tallylake {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
