from datetime import datetime

import pytest

from tallylake.quality import jobs
from tallylake.quality.checks import Check, evaluate_checks
from tallylake.quality.raw_layer import evaluate_acceptance_thresholds
from tallylake.quality.secrets import scan_files
from tallylake.session import create_local_df
from tallylake.sources.tables import CUSTOMERS, FOC, SALES
from tallylake.storage import read_json
from tests.support import add_rows, assert_same_rows, expected, make_df


def test_failure_counts_for_each_check_type(spark):
    df = create_local_df(
        spark, [(1, "5"), (1, "x"), (-2, "50"), (None, None)], "`n.b` int, text string"
    )
    parent_df = create_local_df(spark, [(-2,), (-2,), (None,)], "`n.b` int")
    cases = [
        (Check("row_count", minimum=4, maximum=4), 0),
        (Check("row_count", maximum=3), 1),
        (Check("column_exists", "absent"), 1),
        (Check("numeric_type", "text"), 1),
        (Check("of_type", "n.b", data_type="int"), 0),
        (Check("not_null", "n.b"), 1),
        (Check("not_null", "absent"), None),
        (Check("unique", "n.b"), 1),
        (Check("regex", "text", pattern=r"\d|y"), 2),
        (Check("between", "n.b", minimum=0), 1),
        (Check("between", "text", minimum=1, maximum=12), 2),
        (Check("in_set", "text", values=["x"]), 2),
        (Check("positive_values", "n.b"), 1),
        (Check("expression_is_true", "short", expression="length(text) = 1"), 1),
        (Check("relationships", "n.b", parent="parent"), 2),
        (Check("relationships", "absent", parent="parent"), None),
    ]
    results = evaluate_checks(
        df, [check for check, _ in cases], lambda name: parent_df
    ).collect()
    assert [(row.failing, row.success) for row in results] == [
        (count, count == 0) for _, count in cases
    ]


def test_invalid_check_definitions_are_rejected():
    with pytest.raises(ValueError, match="Unknown kind"):
        Check("sorted", "a")
    with pytest.raises(ValueError, match="minimum or maximum"):
        Check("between", "a")


def test_validation_reports_unreadable_empty_and_incomplete_tables(spark, tmp_path):
    add_rows(tmp_path, SALES, [])
    spark.range(2).toDF("customer_id").write.parquet(f"{tmp_path}/{CUSTOMERS}.parquet")
    checks = jobs.validate_raw_layer(
        spark, str(tmp_path), str(tmp_path), {CUSTOMERS: 2, SALES: 0, FOC: 0}
    ).collect()
    failed = {
        (row.table_name, row.check_name): row.observed
        for row in checks
        if not row.passed
    }
    unreadable = {
        (FOC, name): None for name in ("row_count", "required_columns", "month_range")
    }
    assert len(checks) == 9 and failed == {
        (CUSTOMERS, "required_columns"): 3,
        **unreadable,
    }
    report = read_json(spark, f"{tmp_path}/raw_quality.json")["tables"]
    actual = {
        table: (entry["status"], entry["row_count"]) for table, entry in report.items()
    }
    assert actual == {CUSTOMERS: ("OK", 2), SALES: ("EMPTY", 0), FOC: ("ERROR", None)}


def test_expectations_are_summarised_per_table(spark, awkward_dir, tmp_path):
    suite = {CUSTOMERS: [Check("unique", "customer_id"), Check("unique", "email")]}
    jobs.expectation_suite(spark, awkward_dir, str(tmp_path), suite)
    summary = spark.read.parquet(f"{tmp_path}/expectation_summary.parquet").collect()
    assert list(map(tuple, summary)) == [(CUSTOMERS, 2, 1, 1, 50.0, "FAILED")]


def test_union_of_accepted_and_quarantined_rows_matches_input(
    spark, awkward_dir, tmp_path
):
    quarantined_df = jobs.quarantine_invalid_rows(
        spark, awkward_dir, str(tmp_path)
    ).drop("reasons")
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_deliveries.parquet")
    assert_same_rows(
        accepted_df.unionByName(quarantined_df), expected("raw_deliveries", awkward_dir)
    )


def test_empty_table_fails_completeness_check(spark):
    result = evaluate_acceptance_thresholds(
        make_df(spark, SALES, []), datetime(2025, 3, 9)
    ).first()
    assert tuple(result) == (None, False, 0, True, None, None)


def test_secret_scan_warns_on_few_findings_without_exposing_secrets(spark):
    # These are dummy passwords.
    files_df = make_df(
        spark,
        "stored_files",
        [{"path": "a.py", "content": "password='made-up-1'; PASSWORD = 'made-up-2'"}],
    )
    assert list(map(tuple, scan_files(files_df).collect())) == [
        ("a.py", "password", 2, "WARNING")
    ]
