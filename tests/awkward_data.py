"""Small edge-case input tables covering ties, boundary values, duplicates, nulls, extreme values and skewed keys.

All data is synthetic, including the names, secrets and corrupted text.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

MAX_BIGINT = 2**63 - 1

# One hour before a daylight saving time (DST) transition in the test session's time zone.
BASE_TIME = datetime(2025, 3, 9, 1)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "raw_customer": _generate_customers(rng),
        "raw_sales_quantity": _with_duplicates(
            rng, _generate_deliveries(rng, "transaction_id", "quantity", 500)
        ),
        "raw_free_of_charge_quantity": _with_duplicates(
            rng, _generate_deliveries(rng, "foc_id", "quantity_foc", 200)
        ),
        "cluster_history": _with_duplicates(rng, _generate_cluster_history(rng)),
        "stored_files": _generate_stored_files(rng),
        "run_logs": _with_duplicates(rng, _generate_log_lines(rng)),
        "metric_points": _with_duplicates(rng, _generate_metric_points(rng)),
        "alert_rules": _generate_alert_rules(),
        "worker_checks": _generate_worker_checks(rng),
        "trace_spans": _with_duplicates(rng, _generate_spans(rng)),
        "queue_events": _with_duplicates(rng, _generate_queue_events(rng)),
        "request_log": _generate_requests(rng),
        "alert_acks": _with_duplicates(rng, _generate_acknowledgements(rng)),
    }


def _choose_with_outliers(
    rng: Random, default: object, *outliers: object, odds: float = 0.1
) -> object:
    return rng.choice(outliers) if rng.random() < odds else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(all_rows, len(all_rows))


def _generate_timestamps(
    rng: Random, count: int, gap_seconds: list[float]
) -> list[datetime]:
    timestamps = [BASE_TIME + timedelta(seconds=rng.choice([0, 3500, 3590]))]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(gap_seconds)))
    return timestamps


def _assign_ids(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    """Assign unique IDs uncorrelated with time, including the minimum and maximum bigint, and shuffle the rows."""
    ids = rng.sample([-MAX_BIGINT - 1, MAX_BIGINT, *range(len(rows) - 2)], len(rows))
    return rng.sample(
        [{id_column: row_id, **row} for row_id, row in zip(ids, rows)], len(rows)
    )


def _generate_customers(rng: Random) -> list[dict]:
    names = ["Ána", "  jo   an ", "", "   ", None, "\tTab\t", "O'Neil"]
    companies = [
        'A, "B" \\ C',
        "two\nlines",
        "cr\r\nlf",
        "🧪 Labs",
        "",
        " ",
        None,
        "NULL",
        "#1",
        "ends\\",
        '"\0',
    ]
    emails = [
        "a@b.co",
        " A.B@Mail.Example ",
        "a@b.co\n",
        "a @b.co",
        "é@b.co",
        "a@b",
        "",
        None,
    ]
    return [
        {
            "customer_id": customer_id,
            "first_name": rng.choice(names),
            "last_name": rng.choice(names),
            "company": companies[index % len(companies)],
            "country": rng.choice(
                ["östra", " ÖSTRA ", "Nor  valia", "unknown", "", None]
            ),
            "email": rng.choice(emails),
        }
        for index, customer_id in enumerate([*range(1, 46), MAX_BIGINT, -5])
    ]


def _generate_deliveries(
    rng: Random, id_column: str, quantity_column: str, count: int
) -> list[dict]:
    load_times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 12, 1),
        datetime(2024, 12, 9),
        datetime(2025, 1, 1),
    ]
    valid_codes = ["MAT-001", "mat-1", " MAT-002 ", "Mat-3", "MAT-0", "MAT-999999999"]
    invalid_codes = [
        None,
        "",
        "MAT-",
        "MAT-0O7",
        "MAT-1\n",
        "\tMAT-1",
        "MAT-1234567890",
        "MAT-٣",
        "MAT--1",
    ]
    return [
        {
            id_column: transaction_id,
            "customer_id": _choose_with_outliers(
                rng, rng.randint(1, 38), 1, 1, 1, 1, 900, None, MAX_BIGINT, odds=0.6
            ),
            "year": _choose_with_outliers(
                rng, rng.choice([2020, 2021, 2023, 2024]), None, 2019, 2025, MAX_BIGINT
            ),
            "month": _choose_with_outliers(
                rng, rng.choice([1, 6, 7, 12]), None, 0, 13, -MAX_BIGINT
            ),
            "material_code": _choose_with_outliers(
                rng, rng.choice(valid_codes), *invalid_codes
            ),
            quantity_column: _choose_with_outliers(
                rng, rng.choice([1, 2, 2, 5, 90, 400]), None, 0, -3
            ),
            "loaded_at": loaded_at,
        }
        for transaction_id in [MAX_BIGINT, *range(count)]
        for loaded_at in rng.sample(load_times, rng.choice([1, 1, 2, 3]))
    ]


def _generate_cluster_history(rng: Random) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "period_key": period_key,
            "cluster_id": rng.choice([0, 0, 1, 2, 2, 3, -1, None]),
            "assigned_at": datetime(2025, 1, day),
        }
        for customer_id in [*range(3, 44), 900, 901]
        for period_key in rng.sample(
            [201912, 202106, 202112, 202306, 202412, 202506], rng.randint(1, 5)
        )
        for day in rng.sample(range(1, 9), rng.choice([1, 1, 2]))
    ]


def _generate_log_lines(rng: Random) -> list[dict]:
    event_types = [
        "run_start",
        "run_end",
        "error",
        "data_operation",
        "quality_check",
        "test_execution",
        "model_start",
    ]
    event_types += [
        "model_success",
        "quality_metric",
        "cache_hit",
        "cache_hit_disk",
        "cache_miss",
        "cache_eviction",
    ]
    event_types += [
        "cache_set",
        "Cache_hit",
        "data_operation",
        *["function_start", "function_end"] * 4,
    ]
    invalid_timestamps = [
        "2025-02-30 01:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09",
        "2025-03-09T02:00:00.1234567",
        "",
        5,
    ]
    lines = ["", "plain text", "[1, 2]", "null", '"text"']
    for _ in range(700):
        ts = f"2025-03-{rng.choice(['08', '09'])}{rng.choice('T ')}02:00:0{rng.randint(0, 5)}"
        event = {
            "timestamp": _choose_with_outliers(
                rng, ts + rng.choice(["", "Z", ".5", ".000001Z"]), *invalid_timestamps
            ),
            "event_type": _choose_with_outliers(
                rng, rng.choice(event_types), None, 7, odds=0.03
            ),
            "level": rng.choice(["info", "error", None]),
            "component": rng.choice(["a", "unknown", None, 3]),
            "run_id": _choose_with_outliers(
                rng, "service", "r1", "R1", "r2", "r3", None, 1, odds=0.4
            ),
            "correlation_id": rng.choice(["c1", "c2", "c3", None]),
            "operation": _choose_with_outliers(
                rng, "load", "extract", None, ["load"], odds=0.3
            ),
            "table_name": rng.choice(["t1", "t2", None]),
            "record_count": rng.choice([0, 7, 10**16, -1, "12", 1.0, 2**63, None]),
            "duration_ms": rng.choice([0, 3, 999, 1000, 4999, 5000, 2.5, None]),
            "success": rng.choice([True, True, False, "true", 1, None]),
            "status": rng.choice(
                ["PASS", "passed", "Fail", "FAILED", "warn", "WARNING", " PASS", None]
            ),
            "model_name": rng.choice(["m1", "m2", "m3", None]),
            "rows_affected": rng.choice([4, 9, "4", None]),
            "metric_value": rng.choice([0.25, 1, 1e-20, "0", None]),
            "details": {"event_type": "cache_hit", "status": "FAILED"},
        }
        line = json.dumps(
            {name: value for name, value in event.items() if rng.random() < 0.95}
        )
        escaped = line.replace('"cache', '"\\u0063ache')
        lines.append(
            _choose_with_outliers(
                rng,
                line,
                line[:-9],
                line + " tail",
                line + line,
                f" {line} ",
                escaped,
                escaped,
            )
        )
    return _assign_ids(rng, "line_id", [{"line": line} for line in lines])


def _generate_metric_points(rng: Random) -> list[dict]:
    points = [
        {
            "worker_id": worker_id,
            "metric_name": metric,
            "metric_type": _choose_with_outliers(
                rng, "counter" if metric == "done" else "gauge", "counter", "Counter"
            ),
            "unit": rng.choice(["percent", None]),
            "ts": ts,
            "value": _choose_with_outliers(
                rng, rng.choice([0.1, 80.0, 95.5, 95.5, 95.5]), None, nan, -inf, -2.0
            ),
            "tags": rng.choice([None, [("zone", "a")]]),
        }
        for worker_id, count in {1: 120, 2: 25, 3: 1}.items()
        for metric in ("cpu", "done")
        for ts in _generate_timestamps(
            rng, count, [0, 0, 30, 30, 60, 60, 300, 300.000001]
        )
    ]
    return _assign_ids(rng, "point_id", points)


def _generate_alert_rules() -> list[dict]:
    columns = "rule_id metric_name comparison threshold severity evaluation_period datapoints_to_alarm enabled".split()
    rules = [
        ("above", "cpu", ">", 80.0, "high", 300, 2, True),
        ("at_least", "cpu", ">=", 80.0, "high", 60, 3, True),
        ("below", "cpu", "<", 80.0, "low", 300, 0, True),
        ("at_most", "done", "<=", 95.5, "low", 1500, 15, True),
        ("equal", "done", "==", 95.5, "High", 0, 2, True),
        ("unequal", "cpu", "!=", 7.0, "medium", 10**9, 1, True),
        ("mistyped", "cpu", "=>", 0.0, "medium", 300, 1, True),
        ("disabled", "cpu", ">", 0.0, "critical", 300, 1, False),
        ("unsent", "gpu", ">", 0.0, "low", 300, 1, True),
    ]
    return [dict(zip(columns, rule)) for rule in rules]


def _generate_acknowledgements(rng: Random) -> list[dict]:
    acknowledgements = [
        {
            "rule_id": _choose_with_outliers(
                rng, rng.choice(["above", "unequal", "below"]), "ABOVE", "disabled"
            ),
            "worker_id": _choose_with_outliers(rng, 1, 2, 99, odds=0.3),
            "acknowledged_at": ts,
            "acknowledged_by": rng.choice([None, "", " Kim ", "lee"]),
        }
        for _ in range(3)
        for ts in _generate_timestamps(rng, 120, [0, 0, 30, 60, 300])
    ]
    return _assign_ids(rng, "ack_id", acknowledgements)


def _generate_worker_checks(rng: Random) -> list[dict]:
    worker_profiles = [(150, 0.4), (70, 0.95), (40, 0.05), *[(5, 0.5)] * 8]
    checks = [
        {
            "worker_id": worker_id,
            "ts": ts,
            "worker_type": rng.choice(["small", "large"]),
            "weight": rng.choice([-1, 0, 1, 2, 2, 5, 5]),
            "status": _choose_with_outliers(
                rng,
                "healthy",
                "busy",
                "busy",
                "unhealthy",
                "stopping",
                "stopped",
                odds=0.4,
            ),
            "passed": _choose_with_outliers(rng, rng.random() > failure_rate, None),
            "cpu_usage": rng.choice([None, 12.5, 99.0]),
            "memory_usage": rng.choice([None, 40.0]),
            "uptime_seconds": rng.randint(0, 999),
            "current_tasks": rng.randint(0, 3),
        }
        for worker_id, (count, failure_rate) in enumerate(worker_profiles, start=2)
        for ts in _generate_timestamps(rng, count, [0, 10, 10, 15, 15.000001, 70])
    ]
    return _assign_ids(rng, "check_id", checks)


def _generate_spans(rng: Random) -> list[dict]:
    chain = [
        (1, span_id, span_id - 1 if span_id > 1 else None) for span_id in range(1, 41)
    ]
    fan_out = [(1, span_id, 20) for span_id in range(41, 90)]
    cycles_and_orphans = [
        (1, 90, 91),
        (1, 91, 92),
        (1, 92, 90),
        (1, 93, 92),
        (1, 94, 94),
        (1, 95, 9999),
        (1, 96, 95),
        (1, 97, None),
    ]
    small_traces = [
        (2, 100, None),
        (2, 101, 100),
        (2, 102, 5),
        (3, 103, 103),
        (4, 104, 105),
        (4, 105, 104),
    ]
    small_traces += [
        (5, MAX_BIGINT, None),
        (5, MAX_BIGINT - 1, MAX_BIGINT),
        (5, MAX_BIGINT - 2, MAX_BIGINT - 1),
    ]
    error_log = {"ts": BASE_TIME, "level": "error", "message": "no"}
    return [
        {
            "span_id": span_id,
            "trace_id": trace_id,
            "parent_span_id": parent_span_id,
            "operation_name": "read",
            "service_name": rng.choice(["api", "Api", "édge", "store"]),
            "start_time": (start := BASE_TIME + timedelta(minutes=30 * trace_id)),
            "end_time": rng.choice(
                [None, start + timedelta(microseconds=rng.randint(-5, 10**8))]
            ),
            "tags": rng.choice([None, [], [("status", "error")], [("status", None)]]),
            "logs": rng.choice(
                [None, [], [error_log, None, error_log], [{**error_log, "level": None}]]
            ),
        }
        for trace_id, span_id, parent_span_id in chain
        + fan_out
        + cycles_and_orphans
        + small_traces
    ]


def _generate_queue_events(rng: Random) -> list[dict]:
    event_types = ["received"] * 4 + ["failed"] * 5 + ["completed", "sent", "peeked"]
    events = [
        {
            "message_id": message_id,
            "queue_name": _choose_with_outliers(
                rng, "busy" if message_id % 3 else "Calm", "calm"
            ),
            "event_type": (
                rng.choice(event_types) if index or message_id % 11 == 10 else "sent"
            ),
            "ts": ts,
            "priority": rng.choice([None, 0, 5, 9]),
        }
        for message_id in range(90)
        for index, ts in enumerate(
            _generate_timestamps(
                rng, rng.choice([1, 1, 2, 4, 9]) if message_id else 90, [0, 0.5, 1]
            )
        )
    ]
    last_event = {
        "message_id": 99,
        "queue_name": "idle",
        "event_type": "sent",
        "ts": BASE_TIME + timedelta(seconds=7100),
    }
    return _assign_ids(rng, "event_id", [*events, last_event])


def _generate_requests(rng: Random) -> list[dict]:
    requests = [
        {
            "client_id": client_id,
            "worker_id": _choose_with_outliers(
                rng, 1, 2, 3, 4, 5, None, odds=switch_probability
            ),
            "ts": ts,
            "url_path": "/",
            "response_ms": rng.choice([None, -4, 0, 1, 60_000, 60_001, 900_000]),
            "status_code": rng.choice([200, 200, 500, None]),
        }
        for client_id, count, switch_probability, gap_seconds in [
            (1, 160, 0.01, [0, 60, 540, 1200, 1800]),
            (2, 60, 0.3, [0, 60, 60.000001, 3600, 3600.000001]),
            (3, 9, 0.0, [1800]),
            (None, 20, 0.5, [0, 30]),
        ]
        for ts in _generate_timestamps(rng, count, gap_seconds)
    ]
    return _assign_ids(rng, "request_id", requests)


def _generate_dbt_artifacts(rng: Random, num_models: int) -> dict[str, dict]:
    model_ids = [f"model.shop.m{index}" for index in range(num_models)]

    def generate_dependencies(candidates: list[str]) -> object:
        dependencies = [
            *rng.choices(candidates or ["source.raw"], k=rng.randint(0, 3)),
            "model.gone",
            4,
        ]
        return _choose_with_outliers(
            rng, {"nodes": dependencies}, None, {"nodes": "model.shop.m0"}
        )

    models = {
        node_id: {
            "resource_type": "model",
            "name": rng.choice(
                [
                    "stg_a",
                    "int_b",
                    "dim_c",
                    "marts_d",
                    "stg_",
                    "stg_A",
                    "stg_a\n",
                    5,
                    None,
                ]
            ),
            "original_file_path": rng.choice(
                ["marts/staging/a", "intermediate/b", "marts/c", "Staging", 1]
            ),
            "config": rng.choice(
                [{"materialized": "table"}, {"materialized": 1}, [], None]
            ),
            "depends_on": generate_dependencies(
                _choose_with_outliers(
                    rng,
                    model_ids[max(index - 3, 0) : index],
                    model_ids[index : index + 3],
                )
            ),
        }
        for index, node_id in enumerate(model_ids)
    }
    test_types = [
        "unique_not_null",
        "unique",
        "relationships",
        "accepted_values",
        "expression_is_true",
        "accepted_range",
    ]
    tests = {
        f"test.unique.{rng.choice([*test_types, 'other'])}_{index}": {
            "resource_type": _choose_with_outliers(rng, "test", "seed"),
            "test_metadata": rng.choice(
                [{"name": "unique"}, {"name": "Z"}, {"name": 2}, None]
            ),
            "status": rng.choice(["success", "error", "fail", None]),
            "execution_time": rng.choice([0.25, 2, "3", None]),
            "depends_on": generate_dependencies(model_ids),
        }
        for index in range(2 * num_models)
    }
    catalog_nodes = {
        node_id: {"stats": {"row_count": {"value": rng.choice([7, "7", 7.5, None])}}}
        for node_id in model_ids[1:]
    }
    return {
        "manifest": {"nodes": {**models, **tests, "odd": 3}},
        "catalog": {"nodes": catalog_nodes},
        "run_results": {
            "results": [
                None,
                *({"unique_id": test_id, **test} for test_id, test in tests.items()),
            ]
        },
    }


_FEED_VALUES = {
    "customer_id": [
        "7",
        " -8 ",
        "+9",
        "1.0",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        "\t3",
        "x",
    ],
    "customer_name": [
        "Plain",
        ' Padded, "quoted" ',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "tab\t🧪",
        " ",
    ],
    "industry": ["lab", "12", "true"],
    "country": ["Östra"],
    "annual_revenue": [
        "1.5",
        "2",
        ".5",
        "5.",
        "-1e3",
        "1e999",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p2",
    ],
    "contract_start": [
        "2024-02-29",
        "2023-02-29",
        "2025-03-09T02:30:00",
        " 2024-01-01 24:00:00",
        "2024-1-1",
    ],
    "is_active": ["true", " FALSE ", "1", "yes"],
    "risk_score": ["0.25", "1"],
    "Country": ["x"],
    "extra.field": ["1", "2"],
}
_JSON_VALUES = [
    "null",
    "7",
    "-0",
    "12.0",
    "1.50",
    "1e2",
    str(MAX_BIGINT + 1),
    "true",
    '{"b": 1, "a": [2]}',
    "[]",
    '""',
]


def _generate_feed(rng: Random, extension: str) -> str:
    columns = rng.sample(list(_FEED_VALUES), rng.choice([1, 4, 9, 10, 10]))
    newline = rng.choice(["\n", "\r\n"])
    if "json" in extension.lower():
        values_by_column = {
            name: rng.sample([*map(json.dumps, _FEED_VALUES[name]), *_JSON_VALUES], 2)
            for name in columns
        }
        objects = [
            "{"
            + ", ".join(
                f'"{name}": {rng.choice(values_by_column[name])}'
                for name in columns
                if rng.random() < 0.95
            )
            + "}"
            for _ in range(rng.randint(0, 5))
        ]
        records = [
            *objects,
            *objects[:1],
            *rng.choices(["3", "null", "[{}]", '"{}"', "{}"], k=rng.randint(0, 2)),
        ]
        if extension.lower() == "json":
            json_array = f"[{f',{newline}'.join(records)}]"
            return _choose_with_outliers(
                rng,
                json_array,
                json_array[:-1],
                json_array + "]",
                " ",
                '{"a": 1}',
                odds=0.3,
            )
        malformed_lines = ["", " ", '{"a": ', '{"a": 1} x', "{'a': 1}", '{"a": NaN}']
        return newline.join([*records, *rng.choices(malformed_lines, k=2)])

    separator = "\t" if extension == "tsv" else ","
    values_by_column = {
        name: [*rng.choices(_FEED_VALUES[name], k=2)] * 4 + [""] for name in columns
    }

    def format_field(text: str) -> str:
        needs_quotes = set(text) & {separator, '"', "\n"} or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        separator.join(
            format_field(rng.choice(values_by_column[name])) for name in columns
        )
        for _ in range(rng.randint(0, 5))
    ]
    malformed_records = rng.choices(
        ["", " ", separator * 11, "short"], k=rng.randint(0, 2)
    )
    header = separator.join(map(format_field, columns))
    return newline.join(
        [header, *records, *malformed_records, *records[:1]]
    ) + rng.choice(["", newline])


def _generate_stored_files(rng: Random) -> list[dict]:
    files = {
        f"feeds/a b/{index}.{extension}": (
            _generate_feed(rng, extension) if index else ""
        )
        for extension in ("csv", "CSV", "tsv", "dat", "json", "JSON", "jsonl", "ndjson")
        for index in range(9)
    }
    files |= {
        "feeds/.hidden.csv": "a\n1",
        "feeds/.old/plain": "a\n1",
        "feeds.csv": "a\n1",
        "v1.2/x.": "",
        "a.YML": "é",
    }
    for build, num_models in {"small": 2, "b.2": 12, "deep": 40}.items():
        files |= {
            f"builds/{build}/{name}.json": json.dumps(content)
            for name, content in _generate_dbt_artifacts(rng, num_models).items()
        }
    files |= {
        "builds/cut/manifest.json": files["builds/deep/manifest.json"][:-5],
        "builds/tail/manifest.json": files["builds/deep/manifest.json"] + "}",
        "builds/alone/manifest.json": files["builds/b.2/manifest.json"],
        "builds/too/deep/manifest.json": files["builds/b.2/manifest.json"],
        "builds/listed/manifest.json": '{"nodes": [1]}',
        "scripts/a.py": "DB_PASSWORD\n=\t'made-up-1'; password=\"made\nup-2'; password='short'; eval(eval(x)); EXEC(y)",
        "scripts/b": f"api_key='{'k' * 16}' secret='{'s' * 15}' token = \"{'t' * 20}\" os.system(a) osXsystem(b)",
        "scripts/exempt.py": "password = 'made-up-3'  # noqa",
    }
    return [
        {"path": path, "modified_at": BASE_TIME, "content": content}
        for path, content in files.items()
    ]
