"""Streaming jobs over the source tables in a data directory.

Each job processes all available files, stops and returns its persisted result. Rerunning it with the same ``output``
resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.relational import union_all
from tallylake.sources.tables import FOC, SALES, read_table, stream_table
from tallylake.storage import new_folder_path
from tallylake.streaming.alerts import AlertCallback, AlertNotifications
from tallylake.streaming.customers import CustomerTotals
from tallylake.streaming.messages import MessageOutcomes
from tallylake.streaming.sessions import ClientSessions
from tallylake.streaming.windows import MetricWindows, QueueThroughput, RequestMetrics
from tallylake.streaming.workers import HeartbeatTimeouts, WorkerHealth
from tallylake.warehouse.views import stage_deliveries


def _folder(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or new_folder_path(spark, 'stream')}/{name}"


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain sales and free-of-charge totals per customer, applying new records, corrections and cancellations."""
    staged_streams = stage_deliveries(
        stream_table(spark, data_dir, SALES), stream_table(spark, data_dir, FOC)
    )
    return CustomerTotals(spark, _folder(spark, output, "customer_totals")).catch_up(
        union_all(staged_streams.values())
    )


def stream_metric_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute five-minute sliding window statistics per metric across all workers."""
    job = MetricWindows(spark, _folder(spark, output, "metric_windows"))
    return job.catch_up(stream_table(spark, data_dir, "metric_points"))


def stream_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    callbacks: Sequence[AlertCallback] = (),
) -> DataFrame:
    """Emit one notification when an alert triggers and one when it resolves; pass triggered alerts to the callbacks."""
    rules_df = read_table(spark, data_dir, "alert_rules")
    job = AlertNotifications(
        spark, _folder(spark, output, "alert_notifications"), rules_df, callbacks
    )
    return job.catch_up(stream_table(spark, data_dir, "metric_points"))


def stream_message_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the outcome of each message: completed, dead-lettered or expired."""
    job = MessageOutcomes(spark, _folder(spark, output, "message_outcomes"))
    return job.catch_up(stream_table(spark, data_dir, "queue_events"))


def stream_queue_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the messages sent, received, failed and completed per queue and minute."""
    job = QueueThroughput(spark, _folder(spark, output, "queue_throughput"))
    return job.catch_up(stream_table(spark, data_dir, "queue_events"))


def stream_request_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute request rate, failures and response time per worker and minute."""
    job = RequestMetrics(spark, _folder(spark, output, "request_metrics"))
    return job.catch_up(stream_table(spark, data_dir, "request_log"))


def stream_heartbeat_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect every heartbeat timeout, including those of workers that never resumed."""
    job = HeartbeatTimeouts(spark, _folder(spark, output, "heartbeat_timeouts"))
    return job.catch_up(stream_table(spark, data_dir, "worker_checks"))


def stream_worker_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each worker's current health state."""
    job = WorkerHealth(spark, _folder(spark, output, "worker_health"))
    return job.catch_up(stream_table(spark, data_dir, "worker_checks"))


def stream_client_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each fixed-length client session."""
    job = ClientSessions(spark, _folder(spark, output, "client_sessions"))
    return job.catch_up(stream_table(spark, data_dir, "request_log"))
