from collections import Counter
from itertools import cycle

import pytest

from tallylake.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_ROWS_SETTING
from tallylake.services import fleet, health, queues, sessions
from tallylake.services.jobs import weighted_request_assignment
from tallylake.session import create_local_df
from tests.support import at, make_df, get_test_data_dir, run_duckdb, settings


def test_failures_accumulate_until_reset_by_recovery(spark):
    results = [False, True, False, None, False, False, True, False]
    checks = [
        {"check_id": n, "worker_id": 1, "ts": at(0), "passed": passed}
        for n, passed in enumerate(results)
    ]
    transitions_df = health.find_health_transitions(
        make_df(spark, "worker_checks", checks)
    ).select("check_id", "new_state", "failures")
    assert sorted(map(tuple, transitions_df.collect())) == [
        (4, "unhealthy", 3),
        (6, "healthy", 4),
    ]


def test_session_ends_on_absolute_timeout_or_worker_change(spark):
    events = [
        (1, 0),
        (1, 3000),
        (1, 3600),
        (1, 3600.000001),
        (None, 3601),
        (1, 3602),
        (2, 3603),
        (1, 3604),
    ]
    requests = [
        {"request_id": n, "client_id": 1, "worker_id": w, "ts": at(ts)}
        for n, (w, ts) in enumerate(events)
    ]
    labelled_df = sessions.label_sessions(
        make_df(spark, "request_log", requests)
    ).select("request_id", "session_id")
    assert dict(labelled_df.collect()) == {0: 0, 1: 0, 2: 0, 3: 3, 5: 3, 6: 6, 7: 7}


def test_request_to_unhealthy_worker_ends_session(spark):
    probes = [(1, False), (2, False), (10, False), (30, True)]
    checks = [
        {"check_id": n, "worker_id": 1, "ts": at(ts), "passed": passed}
        for n, (ts, passed) in enumerate(probes)
    ]
    requests = [
        {"request_id": ts, "client_id": 1, "worker_id": 1, "ts": at(ts)}
        for ts in (0, 9, 10, 30)
    ]
    routed_df = health.with_health_at_request(
        make_df(spark, "request_log", requests), make_df(spark, "worker_checks", checks)
    )
    labelled_rows = sessions.label_sessions(
        routed_df, may_join="worker_healthy"
    ).collect()
    actual = {
        row.request_id: (row.worker_healthy, row.session_id) for row in labelled_rows
    }
    assert actual == {0: (True, 0), 9: (True, 0), 10: (False, 10), 30: (True, 10)}


def collect_assignments(spark, weights):
    checks = [
        {
            "check_id": worker,
            "worker_id": worker,
            "ts": at(1),
            "status": "healthy",
            "weight": weight,
        }
        for worker, weight in {**weights, 99: 5}.items()
    ]
    checks.append(
        {"check_id": 100, "worker_id": 99, "ts": at(1), "status": "busy", "weight": 5}
    )
    requests = [
        {"request_id": n, "client_id": n // 2 or None, "ts": at(n // 7)}
        for n in range(9000)
    ]
    assigned_df = fleet.assign_requests(
        make_df(spark, "request_log", requests[::-1]),
        make_df(spark, "worker_checks", checks),
    )
    return sorted(assigned_df.collect())


@pytest.mark.parametrize(
    "limits", [{}, {BLOCK_ROWS_SETTING: "1000", BROADCAST_ROWS_SETTING: "1"}]
)
def test_weighted_and_sticky_request_routing(spark, limits):
    with settings(spark, limits):
        rows = collect_assignments(spark, {7: 1, 3: 2, 5: 0, 8: 3})
    assert [row.weighted_worker for row in rows] == [3, 3, 7, 8, 8, 8] * 1500
    sticky_assignments = {(row.client_id, row.sticky_worker) for row in rows}
    assert len(sticky_assignments) == 4500
    clients_per_worker = Counter(worker for _, worker in sticky_assignments)
    assert clients_per_worker == {
        None: 1,
        **dict.fromkeys([3, 7, 8], pytest.approx(1500, rel=0.1)),
    }


def test_assignment_matches_reference_weighted_round_robin(spark):
    data_dir = get_test_data_dir("sf0.01")
    latest_checks = {
        row["worker_id"]: row
        for row in run_duckdb("FROM worker_checks ORDER BY ts, check_id", data_dir)
    }
    worker_slots = [
        key
        for key, row in sorted(latest_checks.items())
        if row["status"] == "healthy"
        for _ in range(row["weight"])
    ]
    request_ids = [
        row["request_id"]
        for row in run_duckdb("FROM request_log ORDER BY ts, request_id", data_dir)
    ]
    actual = weighted_request_assignment(spark, data_dir).collect()
    assert {row.request_id: row.weighted_worker for row in actual} == dict(
        zip(request_ids, cycle(worker_slots))
    )
    assert {row.sticky_worker for row in actual if row.client_id is not None} <= set(
        worker_slots
    )


def test_assignment_handles_large_weights_and_no_healthy_workers(spark):
    rows = collect_assignments(spark, {1: 5000, 2: 2**31 - 1, 3: 2**31 - 1})
    assert [row.weighted_worker for row in rows] == [1] * 5000 + [2] * 4000
    assert {row[2:] for row in collect_assignments(spark, {})} == {(None, None)}


def test_overflow_counts_sends_to_full_queue(spark):
    event_types = [
        "sent",
        "sent",
        "sent",
        "received",
        "received",
        "sent",
        "failed",
        "failed",
        "failed",
        "failed",
        "sent",
    ]
    events = [
        {
            "event_id": n,
            "message_id": 1,
            "queue_name": "q",
            "event_type": event_type,
            "ts": at(600 * n),
        }
        for n, event_type in enumerate(event_types)
    ]
    hourly_df = queues.compute_hourly_depth(
        make_df(spark, "queue_events", events), queues.QueuePolicy(max_size=2)
    )
    assert sorted(map(tuple, hourly_df.collect())) == [
        ("q", at(0), 4, 3, 2, 1),
        ("q", at(3600), 1, 6, 6, 1),
    ]


def test_completion_status_of_awaited_tasks(spark):
    messages_df = create_local_df(
        spark,
        [(0, "processing"), (1, "dead_letter")],
        "message_id bigint, status string",
    )
    actual = queues.get_completion_status(
        spark.range(3).toDF("message_id"), messages_df
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, "processing", False),
        (1, "dead_letter", True),
        (2, "unknown", True),
    ]


def test_task_list_waits_until_timeout_but_not_for_unknown_or_failed_tasks(spark):
    messages_df = create_local_df(
        spark,
        [
            (1, "completed", at(0), at(5)),
            (2, "dead_letter", at(10), at(70)),
            (3, "expired", at(20), None),
        ],
        "message_id bigint, status string, created_at timestamp_ntz, finished_at timestamp_ntz",
    )
    list_entries = [
        ("done", 1),
        ("done", 1),
        ("done", 2),
        ("done", 9),
        ("stuck", 1),
        ("stuck", 3),
        ("void", 9),
    ]
    awaited_df = create_local_df(spark, list_entries, "name string, message_id bigint")

    def summarize_completion(timeout):
        outcomes_df = queues.get_awaited_outcomes(
            awaited_df, messages_df, ["name"], timeout
        )
        return sorted(
            map(
                tuple,
                queues.summarize_list_completion(
                    outcomes_df, ["name"], timeout
                ).collect(),
            )
        )

    assert summarize_completion(60) == [
        ("done", 2, 1, 1, 0, True, 60),
        ("stuck", 2, 1, 0, 1, False, 60),
        ("void", 0, 0, 0, 0, True, 0),
    ]
    assert summarize_completion(59)[0] == ("done", 2, 1, 0, 1, False, 59)


def test_closing_depth_includes_retries_across_block_boundaries(spark, tiny_blocks):
    events = [
        {
            "event_id": n,
            "message_id": n,
            "queue_name": "q",
            "event_type": "failed",
            "ts": at(3600 * n),
        }
        for n in range(301)
    ]
    # Disable partition coalescing so blocks run in separate tasks, as they would for a large table.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        hourly_rows = (
            queues.compute_hourly_depth(make_df(spark, "queue_events", events))
            .orderBy("hour_start")
            .collect()
        )
    assert [row.closing_depth for row in hourly_rows] == list(range(1, 302))
