"""Test jobs on small synthetic datasets against manually calculated results."""

import json
from datetime import date

import pytest

from tallylake.cli import available_jobs
from tallylake.profiling.storage_advice import suggestions
from tallylake.profiling.tables import profile_columns
from tallylake.session import create_local_df
from tallylake.sources.tables import CUSTOMERS, FOC, SALES
from tests.support import add_rows, as_dicts, assert_same_rows, at

JOBS = available_jobs()


def table(columns, *rows, **shared_values):
    return [
        {**shared_values, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]


def error(offset_seconds, run_id, message, **fields):
    event = {
        "timestamp": str(at(offset_seconds)),
        "event_type": "error",
        "run_id": run_id,
        "error_message": message,
    }
    return json.dumps({**event, "component": "loader", **fields})


def model(name, folder):
    return {
        "resource_type": "model",
        "name": name,
        "original_file_path": f"models/{folder}/{name}.sql",
    }


NODES = {
    "model.stg_a": model("stg_a", "staging"),
    "model.orders": model("orders", "staging"),
    "model.dim_a": model("dim_a", "marts"),
    "test.a": {"resource_type": "test", "depends_on": {"nodes": ["model.stg_a"]}},
}
TABLES = {
    CUSTOMERS: table(
        "customer_id first_name",
        (1, "Ana"),
        (2, "Bo"),
        (3, None),
        last_name="X",
        country="Spain",
    ),
    SALES: table(
        "transaction_id customer_id year material_code quantity",
        (1, 1, 2023, "MAT-001", 10),
        (2, 1, 2024, "MAT-001", 20),
        (3, 2, 2023, "MAT-002", 4),
        (4, 9, 2024, "MAT-003", 99),
        month=1,
        loaded_at=at(0),
    ),
    FOC: table(
        "foc_id customer_id material_code quantity_foc",
        (1, 1, "MAT-001", 10),
        year=2024,
        month=1,
        loaded_at=at(0),
    ),
    "cluster_history": table(
        "customer_id cluster_id", (1, 2), (2, 1), period_key=202312, assigned_at=at(0)
    ),
    # Worker 1 is busy, 2 is idle and 3 is new. Worker 4 is stopped, 5 no longer reports, and 6 fails health checks.
    "worker_checks": table(
        "check_id worker_id ts status passed current_tasks cpu_usage",
        (1, 1, at(70), "healthy", True, 0, 10.0),
        (2, 1, at(100), "busy", True, 2, 90.0),
        (3, 2, at(85), "healthy", True, 0, 20.0),
        (4, 3, at(100), "healthy", None, 0, None),
        (5, 4, at(100), "stopped", True, 0, 0.0),
        (6, 5, at(30), "busy", True, 1, 50.0),
        *(
            (check_id, 6, at(90 + check_id), "healthy", False, 0, 10.0)
            for check_id in (7, 8, 9)
        ),
        worker_type="small",
        weight=1,
        uptime_seconds=60,
    ),
    "request_log": table(
        "request_id worker_id ts response_ms status_code",
        (1, 2, at(10), 100, 200),
        (2, 5, at(20), 300, 200),
        (3, 4, at(40), 50, 500),
        (4, 6, at(98), 200, 200),
        (5, 6, at(99), 200, 200),
        (6, 1, at(99.5), 1200, 200),
        (7, None, at(100), None, None),
        client_id=1,
    ),
    "queue_events": table(
        "event_id message_id event_type ts",
        *(
            (1, 1, "sent", at(0)),
            (2, 1, "received", at(1)),
            (3, 1, "completed", at(11)),
        ),
        *(
            (4, 2, "sent", at(0)),
            (5, 2, "received", at(2)),
            (6, 2, "completed", at(4)),
            (7, 3, "sent", at(5)),
        ),
        queue_name="q",
    ),
    "metric_points": table(
        "point_id ts value",
        *((1, at(0), 1.0), (2, at(1), 2.0), (2, at(1), 2.0), (3, at(3601), 3.0)),
        worker_id=1,
        metric_name="cpu",
    ),
    "run_logs": table(
        "line_id line",
        (1, error(5, "r1", "second", error_type="Timeout")),
        (2, error(1, "r1", "first", error_type="Timeout")),
        (3, error(2, "r2", "odd")),
    ),
    "stored_files": table(
        "path content",
        ("builds/b/manifest.json", json.dumps({"nodes": NODES})),
        (
            "builds/b/catalog.json",
            json.dumps(
                {"nodes": {"model.stg_a": {"stats": {"row_count": {"value": 7}}}}}
            ),
        ),
    ),
}
EXPECTED_RESULTS = {
    "least_connection_ranking": table(
        "worker_id in_flight requests target_rank",
        (3, 0, 0, 1),
        (2, 0, 1, 2),
        (1, 1, 1, 3),
    ),
    "service_overview": table(
        "requests failures avg_response_ms unrouted requests_last_minute "
        "healthy_workers unhealthy_workers offline_workers",
        (7, 2, 400.0, 1, 5, 3, 1, 2),
    ),
    "fleet_rollup": table(
        "minute_start workers healthy busy running_tasks avg_cpu utilization pressure",
        (at(0), 1, 0, 1, 1, 50.0, 1.0, "high"),
        (at(60), 5, 3, 1, 2, 30.0, 1 / 3, "normal"),
    ),
    "health_aware_sessions": table(
        "request_id worker_healthy session_id",
        *(
            (1, True, 1),
            (2, True, 2),
            (3, True, 3),
            (4, True, 4),
            (5, False, 5),
            (6, True, 6),
        ),
    ),
    "queue_processing_trend": table(
        "message_id processed running_avg_seconds", (2, 1, 2.0), (1, 2, 6.0)
    ),
    "metric_history": table("point_id value", (2, 2.0), (3, 3.0)),
    "error_digest": table(
        "operation error_type errors runs first_seen latest_message",
        ("unknown", "Timeout", 2, 1, at(1), "second"),
        ("unknown", "unknown", 1, 1, at(2), "odd"),
    ),
    "model_layer_listing": table(
        "layer models row_count tests untested_models misnamed_models model_names",
        ("Staging", 2, 7, 1, 1, 1, ["orders", "stg_a"]),
        ("Marts", 1, 0, 0, 1, 0, ["dim_a"]),
    ),
    "yearly_customer_kpis": table(
        "sales_year active_customers avg_sold_quantity retained_customers retention_rate champion_share",
        (2023, 2, 7.0, 0, None, 0.5),
        (2024, 1, 20.0, 1, 0.5, 1.0),
    ),
    "marts_customer_summary": table(
        "customer_id mat_1_total_sold_quantity mat_1_foc_ratio mat_2_total_sold_transactions mat_2_foc_ratio",
        (1, 30, 0.25, 0, None),
        (2, 0, None, 1, 0.0),
        (3, 0, None, 0, None),
    ),
    "customer_summary_overview": table(
        "records customers last_date materials feature_columns",
        (3, 3, date(2024, 12, 1), [1, 2], 6),
    ),
    "persona_profiles": table(
        "persona cluster_ids customer_count pct_customers",
        ("Champions", [2], 1, 50.0),
        ("Loyalists", [1], 1, 50.0),
    ),
    "persona_scorecard": table(
        "kpi persona value tier",
        *(
            (kpi, *entry, tier)
            for kpi, ranked_personas in {
                "customer_count": {
                    "Champions": 1.0,
                    "Not Active": 1.0,
                    "Potentials": 1.0,
                },
                "total_quantity": {
                    "Champions": 30.0,
                    "Potentials": 4.0,
                    "Not Active": 0.0,
                },
                "avg_quantity": {
                    "Champions": 30.0,
                    "Potentials": 4.0,
                    "Not Active": 0.0,
                },
                "avg_foc_ratio": {
                    "Not Active": 0.0,
                    "Potentials": 0.0,
                    "Champions": 0.25,
                },
                "avg_transactions": {
                    "Champions": 2.0,
                    "Potentials": 1.0,
                    "Not Active": 0.0,
                },
            }.items()
            for entry, tier in zip(ranked_personas.items(), ("best", "second", "rest"))
        ),
    ),
    "model_test_categories": table(
        "category passed failed",
        ("Data Quality", 3, 1),
        ("Data Integrity", 4, 0),
        ("Referential Integrity", 1, 2),
        ("Domain Validation", 1, 0),
        ("Business Logic", 1, 0),
        ("Range Validation", 1, 0),
        ("Other Tests", 2, 0),
    ),
    "warehouse_table_report": table(
        "table_name found row_count data_owner checks failed_checks success_pct",
        (
            CUSTOMERS,
            True,
            3,
            "CRM Team",
            8,
            ["not_null_first_name", "not_null_phone", "row_count_*"],
            62.5,
        ),
        (SALES, True, 4, "Sales Team", 8, ["row_count_*"], 87.5),
        (FOC, True, 1, "Marketing Team", 8, ["row_count_*"], 87.5),
        ("stg_customers", True, 3, None, 4, ["not_null_first_name"], 75.0),
        ("fct_transactions", True, 4, None, 3, ["relationships_customer_id"], 200 / 3),
        ("fct_returns", False, None, None, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        add_rows(data_dir, table_name, rows)
    return side_by_side(
        "test_worked_example", lambda name: as_dicts(JOBS[name](spark, str(data_dir)))
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_worked_example(results, name):
    expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        (
            {column: row[column] for column in expected[0]}
            for row in results[name].result()
        ),
        expected,
    )


def test_storage_suggestions(spark):
    df = create_local_df(
        spark,
        [(n, None if n == 0 else "x" * 30, True) for n in range(4)],
        "id bigint, tag string, ok boolean",
    )
    assert sorted(
        map(tuple, suggestions(profile_columns(df), 4).drop("size_pct").collect())
    ) == [
        ("id", "Check whether a narrower integer type holds it"),
        ("tag", "Decide on a default for its nulls"),
        ("tag", "Store it as a category: few of its values differ"),
    ]
