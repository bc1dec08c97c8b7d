"""Streaming results must match batch results regardless of batching, row order, duplicates or restarts."""

import os
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake.sources.tables import FOC, SALES, stream_table
from tallylake.streaming import jobs
from tallylake.streaming.maintained import MaintainedTable
from tallylake.streaming.sessions import ClientSessions
from tallylake.streaming.windows import QueueThroughput, RequestMetrics
from tallylake.streaming.workers import STATE_RETENTION_HOURS, WorkerHealth
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_rows,
    as_dicts,
    assert_same_rows,
    at,
    expected,
    get_test_data_dir,
)

SECONDS_PER_DAY = 86_400
INPUTS = {
    "stream_alert_notifications": ["metric_points"],
    "stream_client_sessions": ["request_log"],
    "stream_customer_totals": [SALES, FOC],
    "stream_heartbeat_timeouts": ["worker_checks"],
    "stream_message_outcomes": ["queue_events"],
    "stream_metric_windows": ["metric_points"],
    "stream_queue_throughput": ["queue_events"],
    "stream_request_metrics": ["request_log"],
    "stream_worker_health": ["worker_checks"],
}


def split_into_batches(rows):
    """Split rows into three time-ordered batches and a fourth of late rows and duplicates from all three."""
    rng = Random(1)
    sorted_rows = sorted(rows, key=lambda row: row.get("ts") or row["loaded_at"])
    batches = [[], [], [], []]
    for index, row in enumerate(sorted_rows):
        batches[3 if rng.random() < 0.04 else 3 * index // len(sorted_rows)].append(row)
    return batches


def assert_up_to_date(name, result_df, data_dir):
    if name != "stream_metric_windows":
        return assert_same_rows(result_df, expected(name, data_dir))
    actual_rows = as_dicts(result_df)
    expected_rows = expected("metric_window_values", data_dir)
    values_by_window = {
        (window["metric_name"], window["window_start"]): window.pop("all_values")
        for window in expected_rows
    }
    for window in actual_rows:
        median, values = (
            window.pop("median_value"),
            values_by_window[window["metric_name"], window["window_start"]],
        )
        assert median in values
        assert max(
            sum(v < median for v in values), sum(v > median for v in values)
        ) <= 0.51 * len(values)
    return assert_same_rows(actual_rows, expected_rows)


@pytest.fixture(scope="module", params=["awkward rows", "a week, with snapshots"])
def resumed_streams(request, spark, tmp_path_factory, side_by_side):
    tables, root, patch = (
        generate_edge_case_tables(),
        tmp_path_factory.mktemp("streams"),
        pytest.MonkeyPatch(),
    )
    if request.param != "awkward rows":
        tables = {
            table: pq.read_table(
                f"{get_test_data_dir('sf0.001')}/{table}.parquet"
            ).to_pylist()
            for table in tables
        }
        patch.setattr(MaintainedTable, "snapshot_every", 2)

    def run_and_verify_stream(name):
        data_dir = root / f"{name}_data"
        add_rows(data_dir, "alert_rules", tables["alert_rules"])
        for batch_index, batches in enumerate(
            zip(*(split_into_batches(tables[table]) for table in INPUTS[name]))
        ):
            for table, batch in zip(INPUTS[name], batches):
                add_rows(data_dir, table, batch)
                if batch_index == 2:
                    month_ago = time.time() - 30 * SECONDS_PER_DAY
                    os.utime(
                        data_dir / f"{table}.parquet/part-{batch_index}.parquet",
                        (month_ago, month_ago),
                    )
            assert_up_to_date(
                name, getattr(jobs, name)(spark, str(data_dir), str(root)), data_dir
            )

    futures = side_by_side(
        "test_result_is_exact_after_every_delivery", run_and_verify_stream
    )
    patch.undo()
    return futures


@pytest.mark.parametrize("name", INPUTS)
def test_result_is_exact_after_every_delivery(resumed_streams, name):
    resumed_streams[name].result()


@pytest.mark.parametrize(
    "name, job",
    [
        ("stream_queue_throughput", QueueThroughput),
        ("stream_request_metrics", RequestMetrics),
    ],
)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, name, job):
    class FailAfterWriteJob(job):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("lost before the checkpoint was written")

    (table,) = INPUTS[name]
    rows = generate_edge_case_tables()[table]
    add_rows(tmp_path, table, rows[::2])
    with pytest.raises(StreamingQueryException):
        FailAfterWriteJob(spark, f"{tmp_path}/out").catch_up(
            stream_table(spark, str(tmp_path), table)
        )
    add_rows(tmp_path, table, rows[1::2])
    assert_up_to_date(
        name,
        job(spark, f"{tmp_path}/out").catch_up(
            stream_table(spark, str(tmp_path), table)
        ),
        tmp_path,
    )


def test_callbacks_receive_each_alert_once_and_late_points_retract_alerts(
    spark, tmp_path
):
    def make_point(point_id, value):
        return {
            "point_id": point_id,
            "worker_id": 1,
            "metric_name": "cpu",
            "ts": at(point_id),
            "value": value,
        }

    def failing_callback(alerts_df):
        raise RuntimeError("the pager is down")

    notified_ids = []

    def process_points(*points):
        add_rows(tmp_path, "metric_points", points)
        callbacks = [
            failing_callback,
            lambda alerts_df: notified_ids.extend(
                alert.point_id for alert in alerts_df.collect()
            ),
        ]
        result_df = jobs.stream_alert_notifications(
            spark, str(tmp_path), f"{tmp_path}/out", callbacks
        )
        return dict(result_df.select("point_id", "notification").collect())

    add_rows(tmp_path, "alert_rules", generate_edge_case_tables()["alert_rules"][:1])
    first_result = process_points(
        make_point(1, 90.0),
        make_point(2, 90.0),
        make_point(3, 0.0),
        make_point(4, 90.0),
        make_point(6, 90.0),
    )
    assert first_result == {2: "triggered", 3: "resolved", 6: "triggered"}
    assert process_points(
        make_point(2, 90.0), make_point(5, 0.0), make_point(7, 90.0)
    ) == {2: "triggered", 3: "resolved", 7: "triggered"}
    assert sorted(notified_ids) == [2, 6, 7]


def test_alert_resolves_after_data_gap_longer_than_its_period(spark, tmp_path):
    add_rows(tmp_path, "alert_rules", generate_edge_case_tables()["alert_rules"][:1])
    for values in ([(1, 90.0), (2, 90.0)], [(9000, 0.0), (9001, 0.0)]):
        points = [
            {
                "point_id": n,
                "worker_id": 1,
                "metric_name": "cpu",
                "ts": at(n),
                "value": v,
            }
            for n, v in values
        ]
        add_rows(tmp_path, "metric_points", points)
        result_df = jobs.stream_alert_notifications(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert dict(result_df.select("point_id", "notification").collect()) == {
        2: "triggered",
        9000: "resolved",
    }


def test_median_is_within_tolerance_when_window_exceeds_sketch_size(spark, tmp_path):
    rng = Random(3)
    for first_id in (0, 12_000):
        seconds_by_id = {
            point_id: rng.uniform(0, 150)
            for point_id in range(first_id, first_id + 12_000)
        }
        points = [
            {
                "point_id": point_id,
                "metric_name": "cpu",
                "ts": at(second),
                "value": second + rng.expovariate(0.1),
            }
            for point_id, second in seconds_by_id.items()
        ]
        add_rows(tmp_path, "metric_points", points)
    assert_up_to_date(
        "stream_metric_windows",
        jobs.stream_metric_windows(spark, str(tmp_path)),
        tmp_path,
    )


def test_late_requests_are_not_dropped(spark, tmp_path):
    for request_id, second in enumerate(
        [0, 9 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY + 1, 1]
    ):
        add_rows(
            tmp_path,
            "request_log",
            [{"request_id": request_id, "worker_id": 1, "ts": at(second)}],
        )
        result_df = jobs.stream_request_metrics(spark, str(tmp_path), f"{tmp_path}/out")
    assert dict(result_df.select("minute_start", "requests").collect()) == {
        at(0): 2,
        at(9 * SECONDS_PER_DAY): 2,
    }


def test_multi_day_alert_stays_open_and_notifies_once(spark, tmp_path):
    notified_ids = []
    add_rows(tmp_path, "alert_rules", generate_edge_case_tables()["alert_rules"][5:6])
    for values in ({0: 1.0, 1: 7.0, 2: 1.0}, {4: 1.0}, {6: 7.0}, {3: 7.0}):
        points = [
            {"point_id": n, "ts": at(n * SECONDS_PER_DAY), "value": value}
            for n, value in values.items()
        ]
        add_rows(
            tmp_path,
            "metric_points",
            [{**point, "worker_id": 1, "metric_name": "cpu"} for point in points],
        )
        callbacks = [
            lambda alerts_df: notified_ids.extend(
                alert.point_id for alert in alerts_df.collect()
            )
        ]
        result_df = jobs.stream_alert_notifications(
            spark, str(tmp_path), f"{tmp_path}/out", callbacks
        )
        assert_up_to_date("stream_alert_notifications", result_df, tmp_path)
    assert sorted(notified_ids) == [0, 2, 4]


def test_micro_batch_prunes_result_partitions_of_earlier_days(spark, tmp_path):
    def process_days(*days):
        requests = [
            {
                "request_id": day,
                "client_id": 1,
                "worker_id": 1,
                "ts": at(day * SECONDS_PER_DAY + 7200),
            }
            for day in days
        ]
        add_rows(tmp_path, "request_log", requests)
        sessions.catch_up(stream_table(spark, str(tmp_path), "request_log"))

    sessions = ClientSessions(spark, f"{tmp_path}/out")
    process_days(0, 1)
    (first_day_file,) = tmp_path.glob("out/result/changes/*/day=2025-03-01/*.parquet")
    first_day_file.write_text("damaged on purpose: reading this file would fail")
    process_days(2)
    assert sorted(
        row.session_id for row in sessions.stored_since(at(SECONDS_PER_DAY)).collect()
    ) == [1, 2]


def test_worker_state_is_bounded_and_very_late_checks_are_counted(spark, tmp_path):
    health = WorkerHealth(spark, f"{tmp_path}/out")
    for hours in (
        range(1, 2 * STATE_RETENTION_HOURS),
        [2 * STATE_RETENTION_HOURS - 4.5],
        [2.5],
        [0],
    ):
        checks = [
            {"check_id": int(2 * hour), "ts": at(3600 * hour), "passed": hour % 3 == 1}
            for hour in hours
        ]
        add_rows(
            tmp_path, "worker_checks", [{**check, "worker_id": 1} for check in checks]
        )
        result_df = health.catch_up(stream_table(spark, str(tmp_path), "worker_checks"))
        assert_up_to_date("stream_worker_health", result_df, tmp_path)
        assert len(health.table.read().first().hours) == STATE_RETENTION_HOURS
