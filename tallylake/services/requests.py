"""Per-worker request load metrics and routing target rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.numbers import safe_divide
from tallylake.functions.sql import named_columns, named_struct
from tallylake.functions.times import MICROSECOND, seconds_interval
from tallylake.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    running_max,
    running_sum,
)
from tallylake.operators.relational import latest
from tallylake.services.health import get_current_health, get_current_states
from tallylake.storage import materialize

SUCCEEDED = "status_code <=> 200"
RATE_WINDOW_SECONDS = 60

# A request is in flight until its worker responds. The end time is null on timestamp overflow.
_HAS_DURATION = "coalesce(response_ms > 0, false)"
_ENDS_AT = "try_add(ts, try_multiply(INTERVAL '0.001' SECOND, response_ms))"

REQUEST_TOTALS = {
    "requests": "count(*)",
    "successes": f"count_if({SUCCEEDED})",
    "failures": f"count_if(NOT {SUCCEEDED})",
    "avg_response_ms": f"coalesce(avg(if({SUCCEEDED}, response_ms, NULL)), 0)",
}


def rank_targets(requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Return request totals and health per serving worker, ranking healthy ones by failed checks, then response time."""
    request_totals = (
        requests.where("worker_id IS NOT NULL")
        .groupBy("worker_id")
        .agg(*named_columns(**REQUEST_TOTALS))
    )
    health = get_current_health(checks).selectExpr(
        "worker_id", "is_healthy", "failures AS check_failures"
    )
    workers = materialize(
        request_totals.join(health, "worker_id", "left").fillna(
            {"is_healthy": True, "check_failures": 0}
        )
    )
    ranked = OrderedGroups.of(
        workers, [], ["check_failures", "avg_response_ms", "worker_id"]
    )
    return ranked.scan(position=running_sum("INT(is_healthy)")).rows.select(
        *workers.columns, *named_columns(target_rank="if(is_healthy, position, NULL)")
    )


def rank_by_connections(requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Rank online, healthy workers by in-flight count as of the latest request, then by total requests."""
    in_flight_expr = f"count_if({_HAS_DURATION} AND coalesce({_ENDS_AT} > now, true))"
    worker_load = (
        requests.withColumn("now", latest(requests, "ts"))
        .where("worker_id IS NOT NULL")
        .groupBy("worker_id")
        .agg(
            *named_columns(
                in_flight=in_flight_expr, requests="count(*)", last_request_at="max(ts)"
            )
        )
    )
    healthy_workers = (
        get_current_states(checks).where("state = 'healthy'").select("worker_id")
    )
    targets = materialize(
        healthy_workers.join(worker_load, "worker_id", "left").fillna(
            0, ["in_flight", "requests"]
        )
    )
    return (
        OrderedGroups.of(targets, [], ["in_flight", "requests", "worker_id"])
        .scan(target_rank=ROW_NUMBER)
        .rows
    )


def overview(requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Return a one-row summary of request totals, last-minute requests and worker counts by current state."""
    recent_count_expr = f"count_if(ts >= now - {seconds_interval(RATE_WINDOW_SECONDS)})"
    totals = requests.withColumn("now", latest(requests, "ts")).agg(
        *named_columns(
            **REQUEST_TOTALS,
            unrouted="count_if(worker_id IS NULL)",
            requests_last_minute=recent_count_expr,
        )
    )
    state_count_exprs = {
        f"{state}_workers": f"count_if(state = '{state}')"
        for state in ("healthy", "unhealthy", "offline")
    }
    worker_counts = (
        get_current_states(checks)
        .agg(*named_columns(workers=named_struct(**state_count_exprs)))
        .scalar()
    )
    return totals.withColumn("workers", worker_counts).select(
        *totals.columns, "workers.*"
    )


def compute_running_load(requests: DataFrame) -> DataFrame:
    """Compute the worker's in-flight count, running peak, last-minute rate and mean response time at each request.

    Each request is exploded into up to three events: start, end and expiry from the one-minute sliding window. Running
    sums over these events give all metrics without a self-join. On timestamp ties, ends sort before starts.
    """
    events_expr = f"""
        array(
            struct(ts AS at, true AS starts, INT(occupies) AS busy, 1 AS recent, timed AS timed_ms),
            struct(ends_at AS at, false AS starts, -INT(occupies) AS busy, 0 AS recent, NULL AS timed_ms),
            struct(ages_at AS at, false AS starts, 0 AS busy, -1 AS recent, NULL AS timed_ms))"""
    timeline = (
        requests.where("worker_id IS NOT NULL")
        .select(
            "*",
            *named_columns(
                occupies=_HAS_DURATION,
                ends_at=f"if(occupies, {_ENDS_AT}, NULL)",
                ages_at=f"ts + {seconds_interval(RATE_WINDOW_SECONDS)} + {MICROSECOND}",
                timed=f"if({SUCCEEDED}, DOUBLE(response_ms), NULL)",
            ),
        )
        .selectExpr("request_id", "worker_id", f"inline({events_expr})")
        .where("at IS NOT NULL")
    )
    running_load = (
        OrderedGroups.of(timeline, ["worker_id"], ["at", "starts", "request_id"])
        .scan(
            in_flight=running_sum("busy"),
            requests_last_minute=running_sum("recent"),
            total_ms=running_sum("timed_ms"),
            timed=running_sum("INT(timed_ms IS NOT NULL)"),
        )
        .where("starts")
        .scan(peak_in_flight=running_max("in_flight"))
    )
    return running_load.rows.selectExpr(
        "request_id",
        "worker_id",
        "at AS ts",
        "in_flight",
        "peak_in_flight",
        "requests_last_minute",
        f"{safe_divide('total_ms', 'timed')} AS running_avg_ms",
    )
