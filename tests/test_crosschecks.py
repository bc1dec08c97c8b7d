"""Cross-check every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from tallylake.cli import available_jobs
from tallylake.crosscheck import crosscheck_files
from tests.support import (
    TINY_BLOCKS,
    as_dicts,
    assert_same_rows,
    expected,
    get_test_data_dir,
    settings,
)

JOBS = available_jobs()
CROSSCHECKED_JOBS = sorted(JOBS.keys() & crosscheck_files().keys())
BLOCK_SPLITTING_JOBS = [
    "alert_acknowledgements",
    "alert_episodes",
    "cluster_profiles",
    "counter_running_totals",
    "dim_customers",
    "feature_summary_stats",
    "function_call_durations",
    "grouped_sales_aggregates",
    "health_aware_sessions",
    "health_transitions",
    "least_connection_ranking",
    "message_states",
    "metric_trailing_stats",
    "queue_depth_overflow",
    "request_running_load",
    "sales_foc_outer_merge",
    "span_tree",
    "sticky_sessions",
    "stream_heartbeat_timeouts",
    "target_request_ranking",
]


@pytest.fixture(scope="module")
def on_given_data(spark, side_by_side):
    return side_by_side(
        "test_given_data",
        lambda name: as_dicts(JOBS[name](spark, get_test_data_dir("sf0.001"))),
    )


@pytest.fixture(scope="module")
def on_awkward_data(spark, awkward_dir, side_by_side):
    return side_by_side(
        "test_awkward_data", lambda name: as_dicts(JOBS[name](spark, awkward_dir))
    )


@pytest.fixture(scope="module")
def with_split_groups(spark, awkward_dir, side_by_side):
    with settings(spark, TINY_BLOCKS):
        return side_by_side(
            "test_splitting_changes_nothing",
            lambda name: as_dicts(JOBS[name](spark, awkward_dir)),
        )


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_given_data(on_given_data, name):
    assert_same_rows(
        on_given_data[name].result(), expected(name, get_test_data_dir("sf0.001"))
    )


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_awkward_data(on_awkward_data, awkward_dir, name):
    assert on_awkward_data[name].result()
    assert_same_rows(on_awkward_data[name].result(), expected(name, awkward_dir))


@pytest.mark.parametrize("name", BLOCK_SPLITTING_JOBS)
def test_splitting_changes_nothing(with_split_groups, awkward_dir, name):
    assert_same_rows(with_split_groups[name].result(), expected(name, awkward_dir))
