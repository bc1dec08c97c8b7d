"""Jobs that process the worker, request and queue tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.services import fleet, health, queues, requests, sessions
from tallylake.sources.tables import read_table
from tallylake.storage import materialize


def health_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks at which a worker became unhealthy or recovered."""
    return health.find_health_transitions(read_table(spark, data_dir, "worker_checks"))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's worker states, load, resource usage and utilisation by minute."""
    return fleet.summarize_by_minute(read_table(spark, data_dir, "worker_checks"))


def weighted_request_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign requests to available workers using weighted round-robin and sticky routing by client."""
    checks = read_table(spark, data_dir, "worker_checks")
    return fleet.assign_requests(read_table(spark, data_dir, "request_log"), checks)


def target_request_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and response times per worker, and rank healthy workers as routing targets."""
    checks = read_table(spark, data_dir, "worker_checks")
    return requests.rank_targets(read_table(spark, data_dir, "request_log"), checks)


def least_connection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank healthy workers by current load for least-connections load balancing."""
    checks = read_table(spark, data_dir, "worker_checks")
    return requests.rank_by_connections(
        read_table(spark, data_dir, "request_log"), checks
    )


def service_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize service-wide requests, failures, response time, current request rate and worker health."""
    checks = read_table(spark, data_dir, "worker_checks")
    return requests.overview(read_table(spark, data_dir, "request_log"), checks)


def request_running_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worker's in-flight count, running peak, last-minute rate and mean response time at each request."""
    return requests.compute_running_load(read_table(spark, data_dir, "request_log"))


def sticky_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each routed request to a fixed-duration client session."""
    request_log = read_table(spark, data_dir, "request_log").select(
        "request_id", "client_id", "worker_id", "ts"
    )
    return sessions.label_sessions(request_log).drop("ts")


def health_aware_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign requests to client sessions, also starting a new session when a request's worker is unhealthy."""
    request_log = read_table(spark, data_dir, "request_log").select(
        "request_id", "client_id", "worker_id", "ts"
    )
    routed = health.with_health_at_request(
        request_log.where(sessions.IS_ROUTED),
        read_table(spark, data_dir, "worker_checks"),
    )
    return sessions.label_sessions(materialize(routed), may_join="worker_healthy").drop(
        "ts"
    )


def message_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's current state, including retries, expiry, dead-letter status and processing time."""
    return queues.get_message_states(read_table(spark, data_dir, "queue_events"))


def queue_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each queue's message counts by status, retries, mean processing time and whether all work is done."""
    return queues.statistics(message_states(spark, data_dir))


def queue_processing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's running mean processing time after every completed message."""
    return queues.compute_processing_trend(message_states(spark, data_dir))


def queue_work_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each queue's next batch by priority, retained dead letters and recent history."""
    return queues.build_work_lists(message_states(spark, data_dir))


def queue_depth_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's hourly depth and count the messages sent while it exceeded its size limit."""
    return queues.compute_hourly_depth(read_table(spark, data_dir, "queue_events"))
