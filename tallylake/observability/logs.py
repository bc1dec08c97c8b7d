"""Parse raw log lines into typed events and report on runs, operations, model builds, quality checks and caches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.functions.json_values import (
    boolean_at,
    integer_at,
    number_at,
    parse_json_strict,
    string_at,
)
from tallylake.functions.numbers import percent
from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    evaluate_once,
    named_struct,
)
from tallylake.functions.text import as_timestamp, matches
from tallylake.functions.times import TIME_PATTERN, DATE_PATTERN, seconds_between
from tallylake.operators.ordered import ROW_NUMBER, OrderedGroups, following
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.session import repartition_to_cores
from tallylake.storage import materialize, write_table

TIMESTAMP_PATTERN = rf"{DATE_PATTERN}[T ]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?Z?"

# Log line fields and their typed extractors. A field that is missing or has the wrong JSON type is read as null.
LINE_SCHEMA = {
    "timestamp": string_at,
    "event_type": string_at,
    "level": string_at,
    "component": string_at,
    "run_id": string_at,
    "correlation_id": string_at,
    "application": string_at,
    "version": string_at,
    "environment": string_at,
    "user": string_at,
    "operation": string_at,
    "table_name": string_at,
    "record_count": integer_at,
    "duration_ms": integer_at,
    "success": boolean_at,
    "status": string_at,
    "model_name": string_at,
    "rows_affected": integer_at,
    "metric_value": number_at,
    "error_type": string_at,
    "error_message": string_at,
    "stack_trace": string_at,
}

# Fields written to the event table. The error log also includes ERROR_FIELDS.
EVENT_FIELDS = (
    "level",
    "component",
    "run_id",
    "correlation_id",
    "operation",
    "table_name",
    "record_count",
    "duration_ms",
    "success",
)
ERROR_FIELDS = ("error_type", "error_message", "stack_trace")

PERFORMANCE_TIER = """
    CASE WHEN duration_ms < 1000 THEN 'fast' WHEN duration_ms < 5000 THEN 'normal' WHEN duration_ms >= 5000 THEN 'slow'
    END"""

_IS_EVENT = "ts IS NOT NULL AND event_type IS NOT NULL"


def _parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_exprs = {
        field: LINE_SCHEMA[field]("document", f".{field}")
        for field in ("timestamp", "event_type", *fields)
    }
    return (
        repartition_to_cores(lines)
        .select(
            "line_id",
            "line",
            *named_columns(document=evaluate_once(parse_json_strict("line"))),
        )
        .selectExpr("line_id", "line", explode_structs([named_struct(**field_exprs)]))
        .select(
            "line_id",
            *named_columns(
                ts=evaluate_once(as_timestamp("timestamp", TIMESTAMP_PATTERN))
            ),
            "event_type",
            *fields,
            "line",
        )
    )


def parse_events(
    lines: DataFrame, fields: Sequence[str], event_types: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated events with ``line_id``, ``ts``, ``event_type`` and ``fields`` (null if missing or mistyped).

    An event is a line holding a single JSON object with an event type and a valid timestamp. ``event_types`` filters
    by type; a trailing ``*`` matches by prefix. Deduplication runs after parsing to avoid shuffling the raw lines.
    """
    type_filter = "true"
    if event_types:
        # Prefilter before parsing: a line can only match if it contains the type literally or uses Unicode escapes.
        substrings = [*(name.rstrip("*") for name in event_types), "\\u00"]
        lines = lines.where(
            " OR ".join(
                f"contains(line, {literal(substring)})" for substring in substrings
            )
        )
        type_filter = " OR ".join(
            (
                f"startswith(event_type, {literal(name[:-1])})"
                if name.endswith("*")
                else f"event_type = {literal(name)}"
            )
            for name in event_types
        )
    return (
        _parse_lines(lines, fields)
        .where(f"{_IS_EVENT} AND ({type_filter})")
        .drop("line")
        .distinct()
    )


def publish_events(lines: DataFrame, folder: str) -> DataFrame:
    """Parse every line once and write ``log_events``, ``error_log`` and ``quarantined_lines``; return the events."""
    parsed = _parse_lines(lines, (*EVENT_FIELDS, *ERROR_FIELDS))
    deduped = materialize(
        parsed.select(
            *parsed.columns[:-1], *named_columns(line=f"if({_IS_EVENT}, NULL, line)")
        ).distinct()
    )
    events = (
        deduped.where("line IS NULL")
        .drop("line")
        .select("*", *named_columns(performance_tier=PERFORMANCE_TIER))
    )
    write_table(
        deduped.where("line IS NOT NULL").select("line_id", "line"),
        folder,
        "quarantined_lines",
    )
    write_table(
        events.where(matches("level", "(?i)error|critical")), folder, "error_log"
    )
    return write_table(events.drop(*ERROR_FIELDS), folder, "log_events")


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Summarize each run's timing, status, and number of tables and records loaded."""
    is_load = "event_type = 'data_operation' AND operation = 'load' AND success"
    last_end = "max(struct(ts, line_id, success)) FILTER (WHERE event_type = 'run_end')"
    runs = (
        parse_events(
            lines, ["run_id", "operation", "table_name", "record_count", "success"]
        )
        .where("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            *named_columns(
                event_count="count(*)",
                error_count="count_if(event_type = 'error')",
                started_at="min(if(event_type = 'run_start', ts, NULL))",
                last_end=last_end,
                tables_loaded=f"count(DISTINCT if({is_load}, table_name, NULL))",
                records_loaded=f"coalesce(sum(if({is_load}, record_count, NULL)), 0)",
            )
        )
    )
    return runs.select(
        "run_id",
        "event_count",
        "error_count",
        "started_at",
        *named_columns(
            ended_at="last_end.ts",
            duration_seconds=seconds_between("started_at", "last_end.ts"),
            status="if(last_end IS NULL, 'unfinished', if(last_end.success, 'succeeded', 'failed'))",
        ),
        "tables_loaded",
        "records_loaded",
    )


def audit_trail(lines: DataFrame) -> DataFrame:
    """Build an audit trail of extract, check and load steps, with table, user, application, version and environment.

    Runs are numbered in order of their first audited event. Each run's ``run_end`` step totals the records it loaded.
    """
    app_fields = ["application", "version", "environment"]
    fields = [
        "correlation_id",
        "operation",
        "table_name",
        "record_count",
        "success",
        *app_fields,
        "user",
    ]
    steps = materialize(
        parse_events(lines, fields, ["data_operation", "run_end"])
        .select(
            "*",
            *named_columns(step="if(event_type = 'run_end', event_type, operation)"),
        )
        .where("step IN ('extract', 'check', 'load', 'run_end')")
    )
    records_loaded = "sum(if(step = 'load' AND success, record_count, 0))"
    runs = steps.groupBy("correlation_id").agg(
        *named_columns(began="min(ts)", loaded=records_loaded)
    )
    numbered_runs = OrderedGroups.of(
        materialize(runs), [], ["began", "correlation_id"]
    ).scan(run_number=ROW_NUMBER)
    return broadcast_or_salted_join(
        steps, materialize(numbered_runs.rows), ["correlation_id"]
    ).selectExpr(
        "INT(run_number) AS run_number",
        "step",
        "if(step = 'run_end', '*', table_name) AS table_name",
        "if(step = 'run_end', loaded, record_count) AS record_count",
        "success",
        *app_fields,
        "`user` AS user_name",
    )


def summarize_throughput(lines: DataFrame) -> DataFrame:
    """Summarize volume, duration, peak throughput and performance tiers per operation and table."""
    rate = "if(record_count > 0 AND duration_ms > 0, CAST(record_count AS DECIMAL(22)) * 1000 DIV duration_ms, 0)"
    return (
        parse_events(
            lines,
            ["operation", "table_name", "record_count", "duration_ms", "success"],
            ["data_operation"],
        )
        .fillna("unknown", ["operation", "table_name"])
        .groupBy("operation", "table_name")
        .agg(
            *named_columns(
                operations="count(*)",
                failed="count_if(NOT success)",
                total_records="coalesce(sum(record_count), 0)",
                total_duration_ms="coalesce(sum(duration_ms), 0)",
                avg_duration_ms="avg(duration_ms)",
                max_records_per_second=f"max({rate})",
                **{
                    tier: f"count_if({PERFORMANCE_TIER} = '{tier}')"
                    for tier in ("fast", "normal", "slow")
                },
            )
        )
    )


def match_function_calls(lines: DataFrame) -> DataFrame:
    """Match each function start to the end or error event that directly follows it in the same run and operation."""
    events = parse_events(
        lines, ["run_id", "operation"], ["function_start", "function_end", "error"]
    )
    calls = OrderedGroups.of(
        materialize(events.dropna()), ["run_id", "operation"], ["ts", "line_id"]
    )
    paired = calls.scan(
        next_type=following("event_type"),
        ended_at=following("if(event_type = 'function_start', NULL, ts)"),
    )
    return paired.rows.where("event_type = 'function_start'").selectExpr(
        "line_id",
        "run_id",
        "operation",
        "ts AS started_at",
        "ended_at",
        f"{seconds_between('ts', 'ended_at')} AS duration_seconds",
        "if(ended_at IS NULL, 'unfinished', if(next_type = 'error', 'failed', 'completed')) AS outcome",
    )


def error_digest(lines: DataFrame) -> DataFrame:
    """Summarize errors by component, operation and type: count, affected runs, first/last seen and latest message."""
    group_cols = ["component", "operation", "error_type"]
    return (
        parse_events(lines, [*group_cols, "run_id", "error_message"], ["error"])
        .fillna("unknown", group_cols)
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                errors="count(*)",
                runs="count(DISTINCT run_id)",
                first_seen="min(ts)",
                last_seen="max(ts)",
                latest_message="max_by(error_message, struct(ts, line_id))",
            )
        )
    )


def summarize_model_builds(lines: DataFrame) -> DataFrame:
    """Aggregate start, success and quality events into one row per model build."""
    fields = ["correlation_id", "model_name", "rows_affected", "metric_value"]
    last_success = "max(if(event_type = 'model_success', struct(ts, line_id, rows_affected), NULL))"
    return (
        parse_events(lines, fields, ["model_start", "model_success", "quality_metric"])
        .dropna(subset=["correlation_id", "model_name"])
        .groupBy("correlation_id", "model_name")
        .agg(
            *named_columns(
                attempts="count_if(event_type = 'model_start')",
                started_at="min(if(event_type = 'model_start', ts, NULL))",
                finished_at=f"{last_success}.ts",
                succeeded="finished_at IS NOT NULL",
                rows_affected=f"{last_success}.rows_affected",
                duration_seconds=seconds_between("started_at", "finished_at"),
                min_quality="min(if(event_type = 'quality_metric', metric_value, NULL))",
            )
        )
    )


def summarize_quality_checks(lines: DataFrame) -> DataFrame:
    """Summarize logged quality checks and tests per day and component, with pass rate and overall status."""
    return (
        parse_events(
            lines, ["component", "status"], ["quality_check", "test_execution"]
        )
        .fillna("unknown", ["component"])
        .groupBy(*named_columns(check_date="DATE(ts)"), "component", "event_type")
        .agg(
            *named_columns(
                total="count(*)",
                passed=f"count_if({matches('status', '(?i)PASS|PASSED')})",
                failed=f"count_if({matches('status', '(?i)FAIL|FAILED')})",
                warnings=f"count_if({matches('status', '(?i)WARN|WARNING')})",
                success_pct=percent("passed", "total"),
                overall_status="if(failed > 0, 'FAILED', 'PASSED')",
            )
        )
    )


def summarize_cache_activity(lines: DataFrame) -> DataFrame:
    """Summarize cache hits, misses and evictions per component and day."""
    return (
        parse_events(lines, ["component"], ["cache_*"])
        .fillna("unknown", ["component"])
        .groupBy("component", *named_columns(event_date="DATE(ts)"))
        .agg(
            *named_columns(
                hits="count_if(event_type IN ('cache_hit', 'cache_hit_disk'))",
                disk_hits="count_if(event_type = 'cache_hit_disk')",
                misses="count_if(event_type = 'cache_miss')",
                evictions="count_if(event_type = 'cache_eviction')",
                hit_pct=percent("hits", "hits + misses"),
            )
        )
    )
