"""Sessionize client requests. A session is bound to one worker and lasts a fixed time, regardless of activity.

A worker change or a gap longer than the session duration always starts a new session, splitting a client's requests
into segments (the ``stay`` column). Within a segment, each session's start depends on the previous one. Segments that
fit in one task are scanned sequentially. In larger ones, each request is linked to the request that would start the
next session, and the resulting graph is traversed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.functions.times import EPOCH, seconds_interval
from tallylake.operators.chains import find_reachable_nodes
from tallylake.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    previous,
    running_max,
    running_sum,
)
from tallylake.operators.skew import LARGE_BLOCK_ROWS, measure_key_distribution
from tallylake.services.requests import SUCCEEDED

SESSION_SECONDS = 3600
IS_ROUTED = "client_id IS NOT NULL AND worker_id IS NOT NULL"

_ORDER = ("ts", "request_id")


def label_sessions(
    requests: DataFrame, session_seconds: int = SESSION_SECONDS, may_join: str = "true"
) -> DataFrame:
    """Add ``session_id``, ``session_start``, ``session_number`` and ``request_number`` to the routed requests.

    A request that does not satisfy the SQL predicate ``may_join`` always starts a new session.
    """
    session_interval = seconds_interval(session_seconds)
    continues_segment = f"before.worker_id = worker_id AND ts <= before.ts + {session_interval} AND ({may_join})"
    client_groups = (
        OrderedGroups.of(requests.where(IS_ROUTED), ["client_id"], _ORDER)
        .scan(position=ROW_NUMBER, before=previous("struct(worker_id, ts)"))
        .scan(
            stay=running_max(f"if({continues_segment}, NULL, struct(ts, request_id))")
        )
        .drop("before")
        .stored()
    )
    remaining_requests = client_groups.rows.where(
        f"ts > stay.ts + {session_interval}"
    ).selectExpr("stay.request_id AS stay_id", *_ORDER)
    segments = OrderedGroups.of(
        remaining_requests,
        ["stay_id"],
        _ORDER,
        measure_key_distribution(remaining_requests, ["stay_id"], LARGE_BLOCK_ROWS),
    )
    session_starts = _find_session_starts_in_task(
        segments.whole_groups().rows, session_interval
    )
    if segments.has_split_groups:
        session_starts = session_starts.unionByName(
            _find_session_starts_distributed(
                segments.split_groups().rows, session_interval
            )
        )

    sessions = (
        client_groups.look_up(
            session_starts.select("request_id", *named_columns(renews="true")),
            ["request_id"],
        )
        .derive(opens="request_id = stay.request_id OR renews IS NOT NULL")
        .scan(
            first=running_max("if(opens, struct(position, request_id, ts), NULL)"),
            session_number=running_sum("INT(opens)"),
        )
    )
    return sessions.rows.selectExpr(
        *requests.columns,
        "first.request_id AS session_id",
        "first.ts AS session_start",
        "session_number",
        "position - first.position + 1 AS request_number",
    )


def _find_session_starts_in_task(
    remaining_requests: DataFrame, session_interval: str
) -> DataFrame:
    """Find the requests that start a session after each segment's first session. Each segment must fit in one task."""
    merge_expr = f"if(request.ts > element_at(opened, -1).ts + {session_interval}, opened || array(request), opened)"
    session_starts_expr = (
        f"aggregate(requests, slice(requests, 1, 1), (opened, request) -> {merge_expr})"
    )
    return (
        remaining_requests.groupBy("stay_id")
        .agg(
            *named_columns(requests="sort_array(collect_list(struct(ts, request_id)))")
        )
        .selectExpr(f"inline({session_starts_expr})")
        .select("request_id")
    )


def _find_session_starts_distributed(
    remaining_requests: DataFrame, session_interval: str
) -> DataFrame:
    """Find the requests that start a session after each segment's first session, for segments of any size."""
    # In reverse time order, the last request before an expiry marker is the earliest request after that expiry.
    timeline = remaining_requests.selectExpr(
        "stay_id",
        "request_id",
        f"inline(array(struct(ts AS at, true AS is_request), struct(ts + {session_interval} AS at, false AS is_request)))",
    ).select("*", *named_columns(back=f"{EPOCH} - at", id_back="~request_id"))
    edges = (
        OrderedGroups.of(timeline, ["stay_id"], ["back", "is_request", "id_back"])
        .scan(
            opener=running_max(
                "if(is_request, struct(back, id_back, request_id), NULL)"
            )
        )
        .rows.where("NOT is_request AND opener IS NOT NULL")
        .selectExpr("request_id AS node", "opener.request_id AS successor")
    )
    start_nodes = remaining_requests.groupBy("stay_id").agg(
        *named_columns(node="min(struct(ts, request_id)).request_id")
    )
    return find_reachable_nodes(start_nodes, edges).selectExpr("node AS request_id")


def summarize_sessions(
    requests: DataFrame, session_seconds: int = SESSION_SECONDS
) -> DataFrame:
    """Return one row per session with its request and failure counts."""
    sessionized = label_sessions(
        requests.select("client_id", "worker_id", *_ORDER, "status_code"),
        session_seconds,
    )
    return sessionized.groupBy(
        "session_id", "client_id", "worker_id", "session_start"
    ).agg(
        *named_columns(
            last_request_at="max(ts)",
            requests="count(*)",
            failures=f"count_if(NOT {SUCCEEDED})",
        )
    )
