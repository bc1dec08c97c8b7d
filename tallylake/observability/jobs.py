"""Job entry points for the log, metric and trace tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.observability import alerts, logs, metrics, traces
from tallylake.sources.tables import read_table
from tallylake.storage import new_folder_path


def parse_run_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw log lines into a typed event table and an error log, quarantining malformed lines."""
    return logs.publish_events(
        read_table(spark, data_dir, "run_logs"),
        output or new_folder_path(spark, "logs"),
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job run's timing, status, and number of tables and records loaded."""
    return logs.summarize_runs(read_table(spark, data_dir, "run_logs"))


def operation_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, duration, peak throughput and performance tiers of logged data operations."""
    return logs.summarize_throughput(read_table(spark, data_dir, "run_logs"))


def function_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and outcome of every logged function call, including unfinished calls."""
    return logs.match_function_calls(read_table(spark, data_dir, "run_logs"))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by component, operation and type, with the affected run count and latest message."""
    return logs.error_digest(read_table(spark, data_dir, "run_logs"))


def model_build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model build's attempts, duration, affected rows and lowest quality metric."""
    return logs.summarize_model_builds(read_table(spark, data_dir, "run_logs"))


def quality_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged quality checks and tests per day and component, with pass rate and overall status."""
    return logs.summarize_quality_checks(read_table(spark, data_dir, "run_logs"))


def cache_hit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cache hits, misses and evictions per component and day."""
    return logs.summarize_cache_activity(read_table(spark, data_dir, "run_logs"))


def trace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace's duration, spans, services, errors and age."""
    return traces.summarize_traces(read_table(spark, data_dir, "trace_spans"))


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trace's call tree to any depth, identifying spans that are unreachable from their root."""
    return traces.build_call_trees(read_table(spark, data_dir, "trace_spans"))


def metric_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric series and its statistics over the last five minutes."""
    return metrics.build_dashboard(read_table(spark, data_dir, "metric_points"))


def metric_history(spark: SparkSession, data_dir: str, hours: float = 1) -> DataFrame:
    """Return the metric points from the last ``hours`` for the dashboard charts."""
    history = metrics.get_recent_history(
        read_table(spark, data_dir, "metric_points"), hours
    )
    return history.select("point_id", "worker_id", "metric_name", "unit", "ts", "value")


def metric_trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series statistics over a trailing five-minute window at each metric point."""
    return metrics.compute_trailing_stats(read_table(spark, data_dir, "metric_points"))


def counter_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's running total after every increment."""
    return metrics.compute_counter_values(read_table(spark, data_dir, "metric_points"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert in the metric history, from trigger to resolution."""
    return alerts.build_alert_episodes(
        read_table(spark, data_dir, "metric_points"),
        read_table(spark, data_dir, "alert_rules"),
    )


def alert_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active and resolved alerts by severity, with the latest resolution times."""
    return alerts.summarize_by_severity(
        alert_episodes(spark, data_dir), read_table(spark, data_dir, "alert_rules")
    )


def alert_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert with the user who acknowledged it while it was open and the time to acknowledge."""
    return alerts.with_acknowledgements(
        alert_episodes(spark, data_dir), read_table(spark, data_dir, "alert_acks")
    )
