from collections import Counter
from dataclasses import replace

import pytest

from tallylake.observability import logs
from tallylake.observability.run_log import RunContext, read_run_logs
from tallylake.plans import daily, jobs
from tallylake.plans.stages import RunSettings, run_stages
from tallylake.warehouse.ingest import IngestionError, get_folder_sources
from tallylake.warehouse.store import Warehouse
from tests.support import as_dicts, assert_same_rows, expected

NIGHTLY = RunSettings("nightly", RunContext("test"), retry_delay_seconds=0)


def test_failed_stage_is_retried_twice_and_completed_stages_are_skipped(spark):
    calls = Counter()

    def make_stage(name, failures=0):
        def run(log):
            calls[name] += 1
            if calls[name] <= failures:
                raise OSError(name)

        return run

    warehouse = Warehouse(spark)
    stages = {"a": make_stage("a", 2), "b": make_stage("b", 3), "c": make_stage("c")}
    with pytest.raises(OSError, match="b"):
        run_stages(warehouse, "job", stages, NIGHTLY)
    assert calls == {"a": 3, "b": 3}
    run_stages(warehouse, "job", stages, NIGHTLY)
    assert calls == {"a": 3, "b": 4, "c": 1}
    run_stages(warehouse, "job", stages, replace(NIGHTLY, run_id=None))
    assert calls == {"a": 4, "b": 5, "c": 2}


def test_interrupted_daily_run_resumes_and_produces_same_tables(
    spark, awkward_dir, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("the cluster went away")

    warehouse = Warehouse(spark)
    history_path = f"{awkward_dir}/cluster_history.parquet"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tallylake.warehouse.marts.material_dimension", simulate_failure)
        daily.run_daily(
            warehouse,
            get_folder_sources(awkward_dir),
            history_path,
            replace(NIGHTLY, retries=0),
        )
    totals = daily.run_daily(
        warehouse, get_folder_sources(awkward_dir), history_path, NIGHTLY
    )
    assert_same_rows(totals, expected("daily_warehouse_run", awkward_dir))
    for table in (
        "dim_customers",
        "dim_material",
        "marts_persona_status_change",
        "int_customer_analytics",
    ):
        assert_same_rows(warehouse.table(table), expected(table, awkward_dir))
    calls = logs.match_function_calls(
        read_run_logs(spark, f"{warehouse.root}/logs")
    ).collect()
    assert [
        name
        for name, count in Counter(call.operation for call in calls).items()
        if count > 1
    ] == ["build_marts"]


def test_daily_run_fails_on_missing_or_rejected_sources(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark)
    sources = get_folder_sources(awkward_dir)
    with pytest.raises(ValueError, match="No source is configured for raw_customer"):
        daily.run_daily(warehouse, sources[1:])
    with pytest.raises(FileNotFoundError, match="customers, sales_qty, foc_qty"):
        daily.run_daily(warehouse, get_folder_sources(str(tmp_path)))
    with pytest.raises(IngestionError, match="customers rejected"):
        daily.run_daily(
            warehouse,
            [replace(sources[0], expected_rows=1), *sources[1:]],
            settings=NIGHTLY,
        )
    assert not warehouse.has("stg_customers")


@pytest.mark.parametrize("has_history", [False, True])
def test_end_to_end_personas_propagate_to_every_fact_row(
    spark, awkward_dir, tmp_path, has_history
):
    if has_history:
        jobs.daily_warehouse_run(spark, awkward_dir, str(tmp_path))
    actual = {
        row["customer_id"]: row
        for row in as_dicts(
            jobs.raw_to_persona_facts(spark, awkward_dir, str(tmp_path))
        )
    }
    known_ids = {row["customer_id"] for row in expected("stg_customers", awkward_dir)}
    expected_totals = expected("stream_customer_totals", awkward_dir)
    assert len(actual) == len(expected_totals)
    for customer in expected_totals:
        row, is_known = (
            actual[customer["customer_id"]],
            customer["customer_id"] in known_ids,
        )
        assert row["sold_quantity"] == customer["total_sold_quantity"]
        assert row["foc_quantity"] == customer["total_foc_quantity"]
        assert row["segmented"] == (is_known and row["sold_quantity"] > 0)
        assert row["segmented"] or row["persona"] == (
            "Not Active" if is_known else None
        )
    assert {row["persona"] for row in actual.values() if row["segmented"]} == {
        "Champions",
        "Loyalists",
        "Potentials",
    }
    fact_counts_df = (
        Warehouse(spark, str(tmp_path))
        .table("fct_transactions")
        .groupBy("customer_id", "persona")
        .count()
    )
    assert set(map(tuple, fact_counts_df.collect())) == {
        (key, row["persona"], row["fact_rows"]) for key, row in actual.items()
    }
