"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallylake.cli import available_jobs
from tallylake.sources.versioned import UpsertTable
from tests.support import settings

JOBS = available_jobs()

# Disable automatic broadcast joins to simulate large tables, and avoid truncating the printed plans.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.debug.maxToStringFields": "500",
}


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(job, condition="true"):
        with settings(spark, LARGE_TABLE_CONF):
            JOBS[job](spark, awkward_dir).where(condition).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", ["run_summaries", "cache_hit_ratios", "model_test_results"]
)
def test_json_is_parsed_once_per_row(plan, job):
    assert plan(job).count("parseJson") == 1


@pytest.mark.parametrize(
    "job", ["read_feed_files", "validate_feed_files", "infer_feed_schemas"]
)
def test_feed_jobs_scan_once_and_use_no_python_udfs(plan, job):
    plan_text = plan(job)
    assert (
        plan_text.count("FileScan") == 1
        and "StringStartsWith(path,feeds/)" in plan_text
    )
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize("job", ["health_transitions", "service_overview"])
def test_health_jobs_use_no_python_udfs(plan, job):
    assert not re.search("Python|Arrow|Pandas", plan(job))


def test_deliveries_are_partially_aggregated_before_single_shuffle(plan):
    operators = re.findall(
        r"HashAggregate|SortAggregate|Exchange|Window", plan("int_transactions_unified")
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_queue_events_are_shuffled_once_by_message_id(plan):
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan("message_states")) == [
        "message_id"
    ]


def test_both_medians_share_one_window(plan):
    assert plan("int_customer_analytics").count("Window ") == 1


def test_orphan_customers_aggregates_before_join(plan):
    assert re.findall(r"Join|HashAggregate", plan("orphan_customers")) == [
        "Join",
        "HashAggregate",
        "HashAggregate",
    ]


def test_work_list_limits_are_applied_map_side(plan):
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan("queue_work_lists"))) == 3


def test_month_filter_prunes_fact_partitions(plan):
    assert re.search(
        r"PartitionFilters: \[.*period_key#\d+ = 202401",
        plan("fct_transactions", "period_key = 202401"),
    )


def test_lookup_pushes_down_key_range_to_sorted_files(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    table.write(0, spark.range(99, -1, -1, 1))
    assert [row.id for row in table.read().collect()] == list(range(100))
    with settings(spark, LARGE_TABLE_CONF):
        table.with_stored(spark.range(90, 120)).explain()
    assert (
        "GreaterThanOrEqual(id,90), LessThanOrEqual(id,119)" in capsys.readouterr().out
    )
    assert table.with_stored(spark.range(0)).isEmpty()


@pytest.mark.parametrize(
    "job", ["trace_rollup", "metric_dashboard", "message_states", "cluster_separation"]
)
def test_plans_have_no_cartesian_or_nested_loop_joins(plan, job):
    assert not re.search("CartesianProduct|NestedLoop", plan(job))
