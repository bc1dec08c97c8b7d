"""Tests for log, alert and retention behavior that the cross-check queries do not fully cover."""

import json

import pytest

from tallylake.observability import alerts, jobs, retention
from tallylake.observability.retention import RetentionPolicy, TelemetryStore
from tallylake.session import create_local_df
from tallylake.sources.tables import read_table
from tallylake.storage import add_note
from tests.support import add_rows, at, make_df

SECONDS_PER_DAY = 86_400


def test_every_log_line_is_parsed_or_quarantined(spark, tmp_path):
    # The log lines, including the malformed ones, are synthetic.
    event = {
        "timestamp": "2025-03-01 00:00:00",
        "event_type": "error",
        "level": "ERROR",
        "error_message": "lost",
    }
    lines = [
        json.dumps(event),
        json.dumps({**event, "level": "info"}),
        json.dumps(event) + "}",
        "",
    ]
    add_rows(
        tmp_path,
        "run_logs",
        [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)] * 2,
    )
    events_df = jobs.parse_run_logs(spark, str(tmp_path), str(tmp_path))
    assert sorted(row.line_id for row in events_df.collect()) == [0, 1]
    assert dict(read_table(spark, str(tmp_path), "quarantined_lines").collect()) == {
        2: lines[2],
        3: "",
    }
    errors_df = read_table(spark, str(tmp_path), "error_log").select(
        "line_id", "error_message"
    )
    assert dict(errors_df.collect()) == {0: "lost"}


def test_acknowledgements_apply_only_while_alert_is_open(spark):
    episodes_df = create_local_df(
        spark,
        [
            ("r", 1, 1, "low", at(0), at(10)),
            ("r", 2, 1, "low", at(20), None),
            ("r", 3, 2, "low", at(0), None),
        ],
        """rule_id string, trigger_point_id bigint, worker_id bigint, severity string,
            triggered_at timestamp_ntz, resolved_at timestamp_ntz""",
    )
    ack_events = [
        (0, ""),
        (10, "too late"),
        (19, "too early"),
        (22.5, "first"),
        (30, "tied"),
        (30, None),
    ]
    acknowledgements = [
        {
            "ack_id": ack_id,
            "rule_id": "r",
            "worker_id": 1,
            "acknowledged_at": at(second),
            "acknowledged_by": name,
        }
        for ack_id, (second, name) in enumerate(ack_events)
    ]
    result_df = alerts.with_acknowledgements(
        episodes_df, make_df(spark, "alert_acks", acknowledgements * 2)
    )
    assert [row[6:] for row in result_df.orderBy("trigger_point_id").collect()] == [
        (1, at(0), "", 0, "resolved"),
        (3, at(30), "system", 2.5, "acknowledged"),
        (0, None, None, None, "active"),
    ]


@pytest.fixture
def store(spark, tmp_path):
    seconds_by_id = {
        1: SECONDS_PER_DAY - 0.000001,
        2: SECONDS_PER_DAY,
        3: 5 * SECONDS_PER_DAY,
        4: 5 * SECONDS_PER_DAY,
        5: 8 * SECONDS_PER_DAY,
    }
    points = [
        {"point_id": n, "worker_id": 1, "metric_name": "cpu", "ts": at(ts)}
        for n, ts in seconds_by_id.items()
    ]
    trace_by_span = {1: 1, 2: 2, 3: 1, 4: 2, 5: 3}
    spans = [
        {"span_id": n, "trace_id": trace_by_span[n], "start_time": at(ts)}
        for n, ts in seconds_by_id.items()
    ]
    telemetry = TelemetryStore(spark, str(tmp_path))
    telemetry.append("metric_points", make_df(spark, "metric_points", points * 2))
    telemetry.append("trace_spans", make_df(spark, "trace_spans", spans * 2))
    return telemetry


def read_stored_ids(store):
    return [
        sorted(row[0] for row in store.read(table).collect())
        for table in ("metric_points", "trace_spans")
    ]


def test_retention_applies_policy_and_is_idempotent(store):
    def sum_by_table(report_df):
        return {
            row[0]: row[1:] for row in report_df.groupBy("table_name").sum().collect()
        }

    policy = RetentionPolicy(points_per_series=2)
    assert sum_by_table(store.apply_retention(policy)) == {
        "metric_points": (2, 1, 2),
        "trace_spans": (3, 2, 0),
    }
    assert read_stored_ids(store) == [[4, 5], [2, 4, 5]]
    assert sum_by_table(store.apply_retention(policy)) == {
        "metric_points": (2, 0, 0),
        "trace_spans": (3, 0, 0),
    }


def test_interrupted_retention_loses_no_rows(store, monkeypatch):
    def simulate_crash(*_):
        raise OSError("lost before the switch")

    ids_before = read_stored_ids(store)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retention, "add_note", simulate_crash)
        store.apply_retention()
    assert read_stored_ids(store) == ids_before
    store.apply_retention()
    assert read_stored_ids(store) == [[2, 3, 4, 5], [2, 4, 5]]
    assert store.retired("metric_points") == []


def test_retention_preserves_concurrent_appends(store, monkeypatch):
    def append_before_commit(spark, folder, note):
        if folder.endswith("metric_points"):
            point = {
                "point_id": 6,
                "worker_id": 1,
                "metric_name": "cpu",
                "ts": at(5 * SECONDS_PER_DAY),
            }
            store.append("metric_points", make_df(spark, "metric_points", [point]))
        add_note(spark, folder, note)

    monkeypatch.setattr(retention, "add_note", append_before_commit)
    store.apply_retention()
    assert read_stored_ids(store)[0] == [2, 3, 4, 5, 6]


def test_retention_rewrites_only_affected_partitions_and_keeps_files_from_earlier_runs(
    spark, store, tmp_path
):
    def get_partition_dates(paths):
        return {path.partition("event_date=")[2][:10] for path in paths}

    store.apply_retention()
    reopened_store = TelemetryStore(spark, str(tmp_path))
    files_before = set(store.read("metric_points").inputFiles())
    reopened_store.apply_retention(RetentionPolicy(points_per_series=2))
    assert get_partition_dates(
        files_before & set(reopened_store.read("metric_points").inputFiles())
    ) == {"2025-03-09"}
    assert get_partition_dates(reopened_store.retired("metric_points")) == {
        "2025-03-02",
        "2025-03-06",
    }
    assert (
        read_stored_ids(reopened_store) == [[4, 5], [2, 4, 5]]
        and reopened_store.retired("trace_spans") == []
    )
