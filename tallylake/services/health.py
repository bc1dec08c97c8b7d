"""Derive worker health from health check results.

A failed check increments the worker's failure count, and the worker becomes unhealthy at the threshold. A passed check
resets the count only if the worker is unhealthy, so failures need not be consecutive.

Window functions cannot express this conditional reset, so each worker's results are encoded as a string of F (failed)
and P (passed), and a regex matches each segment up to a recovery. Workers with too many checks for one task are split
into blocks. Each block is evaluated for every possible initial count, and the results are chained to get the actual one.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from tallylake.functions.sql import named_columns
from tallylake.functions.times import hour_start, seconds_interval
from tallylake.operators.ordered import BLOCK, OrderedGroups, running_sum
from tallylake.operators.relational import latest
from tallylake.session import create_local_df
from tallylake.storage import materialize

FAILURE_THRESHOLD = 3
TIMEOUT_SECONDS = 15
CHECK_ORDER = ("ts", "check_id")


def _collect_block_results(checks: DataFrame) -> DataFrame:
    """Collect each block's sorted ``checks`` and encoded ``results``, dropping repeated passes unless last in their hour."""
    block_window = f"OVER (PARTITION BY worker_id, {BLOCK} ORDER BY ts, check_id)"
    hour = hour_start("ts")
    is_redundant = f"passed AND lag(passed) {block_window} AND lead({hour}) {block_window} = {hour}"
    return (
        checks.select("*", *named_columns(is_idle=is_redundant))
        .where("is_idle IS NOT TRUE")
        .groupBy("worker_id", BLOCK, "start")
        .agg(
            *named_columns(
                checks="sort_array(collect_list(struct(ts, check_id, passed)))"
            )
        )
        .select(
            "*",
            *named_columns(
                results="array_join(transform(checks.passed, passed -> if(passed, 'P', 'F')), '')"
            ),
        )
    )


def _failure_counts_expr(start: str, threshold: int) -> str:
    """Build a SQL expression for the failure count at each check in ``results``, before any reset."""
    capped_start = f"INT(least({start}, {threshold}))"
    segments = f"regexp_extract_all(repeat('F', {capped_start}) || results, '(?:P*+F){{{threshold}}}F*+P|.+', 0)"
    count = f"failed + if(number = 0, {start} - {capped_start}, 0L)"
    repeated = f"array_repeat({count}, length(passes) + least(failed, 1))"
    counts = f"flatten(transform(split(stretch, 'F'), (passes, failed) -> {repeated}))"
    return f"slice(flatten(transform({segments}, (stretch, number) -> {counts})), {capped_start} + 1, size(checks))"


def _count_after_reset_expr(count: str, passed: str, threshold: int) -> str:
    return f"if({passed} AND {count} >= {threshold}, 0L, {count})"


def _compute_block_start_counts(split_checks: DataFrame, threshold: int) -> DataFrame:
    """Compute each block's initial failure count for split workers. Collects only one row per block to the driver."""
    last_counts = f"transform(sequence(0L, {threshold}), trial -> element_at({_failure_counts_expr('trial', threshold)}, -1))"
    end_counts = f"transform({last_counts}, count -> {_count_after_reset_expr('count', 'element_at(checks, -1).passed', threshold)})"
    blocks = _collect_block_results(split_checks).select(
        "worker_id",
        BLOCK,
        *named_columns(
            initial="start", ends=end_counts, any_passed="contains(results, 'P')"
        ),
    )
    start_counts = []
    for worker_id, rows in groupby(
        sorted(blocks.collect()), key=lambda row: row.worker_id
    ):
        failures = None
        for block in rows:
            failures = block.initial if failures is None else failures
            start_counts.append((worker_id, block[BLOCK], failures))
            # Counts at or above the threshold are equivalent, except that the excess carries over until a check passes.
            excess = 0 if block.any_passed else max(failures - threshold, 0)
            failures = block.ends[min(failures, threshold)] + excess
    return create_local_df(
        split_checks.sparkSession,
        start_counts,
        f"worker_id bigint, {BLOCK} int, block_start bigint",
    )


def count_failures(
    checks: DataFrame, threshold: int = FAILURE_THRESHOLD, start: str = "0L"
) -> DataFrame:
    """Return the failure count ``before`` and ``after`` each check that can change it or is a worker's last in an hour.

    ``start`` is a SQL expression for the count before the worker's first check.
    """
    valid_checks = checks.where("passed IS NOT NULL").select(
        "worker_id", *CHECK_ORDER, "passed", *named_columns(start=start)
    )
    worker_groups = OrderedGroups.of(valid_checks, ["worker_id"], CHECK_ORDER)
    blocks = _collect_block_results(worker_groups.labelled)
    join_keys = ["worker_id", BLOCK]
    if worker_groups.has_split_groups:
        start_counts = broadcast(
            _compute_block_start_counts(worker_groups.split, threshold)
        )
        blocks = blocks.join(start_counts, join_keys, "left").withColumn(
            "start", coalesce("block_start", "start")
        )
    counts_expr = f"zip_with(checks, {_failure_counts_expr('start', threshold)}, (probe, count) -> struct(probe, count))"
    return (
        blocks.selectExpr("worker_id", f"inline({counts_expr}) AS (probe, count)")
        .select("worker_id", "probe.*", "count")
        .select(
            "*",
            *named_columns(
                before="count - INT(NOT passed)",
                after=_count_after_reset_expr("count", "passed", threshold),
            ),
        )
    )


def find_health_transitions(
    checks: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the checks at which a worker became unhealthy or recovered, with the failure count before any reset."""
    return (
        count_failures(checks, threshold)
        .where(f"(before >= {threshold}) != (after >= {threshold})")
        .select(
            "check_id",
            "worker_id",
            "ts",
            *named_columns(
                new_state=f"if(after >= {threshold}, 'unhealthy', 'healthy')",
                failures="greatest(before, after)",
            ),
        )
    )


def get_current_health(
    checks: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    start: str = "0L",
    hourly: bool = False,
) -> DataFrame:
    """Return each worker's health as of its latest non-null check result, and how often it became unhealthy.

    With ``hourly``, return one row per worker for each ``hour`` in which it was checked.
    """
    latest_failure_count = "max_by(after, struct(ts, check_id))"
    return (
        count_failures(checks, threshold, start)
        .groupBy("worker_id", *(named_columns(hour=hour_start("ts")) if hourly else ()))
        .agg(
            *named_columns(
                is_healthy=f"{latest_failure_count} < {threshold}",
                failures=latest_failure_count,
                last_check="max(ts)",
                times_unhealthy=f"count_if(before < {threshold} AND after >= {threshold})",
            )
        )
    )


def get_current_states(
    checks: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Return each worker's ``state`` as of the latest heartbeat across all workers.

    A worker is ``offline`` if it has stopped, failed or timed out, and ``unhealthy`` if its health checks or reported
    status indicate it. Otherwise it is ``healthy`` if it accepts work and ``changing`` while starting or stopping.
    """
    state_expr = f"""
        CASE
            WHEN last.status IN ('stopped', 'failed') OR last.ts < now - {seconds_interval(timeout_seconds)} THEN 'offline'
            WHEN last.status = 'unhealthy' OR NOT is_healthy THEN 'unhealthy'
            WHEN last.status IN ('healthy', 'busy') THEN 'healthy'
            ELSE 'changing'
        END"""
    latest_checks = checks.groupBy("worker_id").agg(
        *named_columns(last="max(struct(ts, check_id, status))")
    )
    return (
        latest_checks.withColumn("now", latest(checks, "ts"))
        .join(get_current_health(checks), "worker_id", "left")
        .select("worker_id", *named_columns(state=state_expr))
    )


def with_health_at_request(
    requests: DataFrame, checks: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the routed requests with ``worker_healthy``, the worker's health as of the request time.

    Health transitions and requests are unioned into one timeline per worker to avoid a range join.
    """
    transitions = find_health_transitions(checks, threshold).select(
        "worker_id",
        "ts",
        *named_columns(
            _is_request="false",
            _id="check_id",
            _outages="if(new_state = 'healthy', -1, 1)",
        ),
    )
    routed = requests.where("worker_id IS NOT NULL").select(
        "*", *named_columns(_is_request="true", _id="request_id")
    )
    timeline = routed.unionByName(materialize(transitions), allowMissingColumns=True)
    running_outages = OrderedGroups.of(
        timeline, ["worker_id"], ["ts", "_is_request", "_id"]
    ).scan(_down=running_sum("_outages"))
    return running_outages.rows.where("_is_request").select(
        *requests.columns, *named_columns(worker_healthy="coalesce(_down, 0) = 0")
    )
