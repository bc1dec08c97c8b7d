import logging
from collections import Counter
from datetime import date, datetime

import pytest

from tallylake.observability import logs
from tallylake.observability.run_log import RunContext, read_run_logs
from tallylake.session import create_local_df
from tallylake.sources.footers import summarize_file_layout
from tallylake.sources.tables import CUSTOMERS, FOC, SALES, read_table
from tallylake.storage import read_json
from tallylake.warehouse import build, jobs, marts, persona_history, views
from tallylake.warehouse.catalog import DERIVED_MODELS, TRANSACTIONS_VIEW, select_models
from tallylake.warehouse.describe import discover_tables
from tallylake.warehouse.export import export_facts
from tallylake.warehouse.incremental import IncrementalFacts
from tallylake.warehouse.ingest import (
    IngestionError,
    Source,
    get_folder_sources,
    require_loaded,
    run_ingestion,
)
from tallylake.warehouse.inputs import open_warehouse
from tallylake.warehouse.store import MissingTableError, Warehouse
from tallylake.warehouse.summary import SummarySnapshot
from tests.support import (
    add_rows,
    as_dicts,
    assert_same_rows,
    at,
    expected,
    make_df,
    get_test_data_dir,
)


def make_sale(transaction_id, loaded_at, **overrides):
    defaults = {
        "customer_id": 1,
        "year": 2024,
        "month": 1,
        "material_code": "MAT-001",
        "quantity": 5,
    }
    return {
        "transaction_id": transaction_id,
        "loaded_at": at(loaded_at),
        **defaults,
        **overrides,
    }


def test_latest_record_supersedes_earlier_ones_even_if_invalid(spark):
    sales = [
        make_sale(1, 0),
        make_sale(1, 1, quantity=0),
        make_sale(2, 0, month=13),
        make_sale(2, 1, material_code=" mat-07 "),
    ]
    foc_row = {**make_sale(0, 0), "foc_id": 1, "quantity_foc": 2}
    current_df = views.get_current_transactions(
        make_df(spark, SALES, sales * 2), make_df(spark, FOC, [foc_row])
    )
    assert sorted(map(tuple, current_df.collect())) == [
        ("foc", 1, 1, 202401, date(2024, 1, 1), 1, 2),
        ("sold", 2, 1, 202401, date(2024, 1, 1), 7, 5),
    ]


def test_booking_window_is_configurable(spark):
    sales_df = make_df(
        spark, SALES, [make_sale(1, 0, year=2020), make_sale(2, 0, year=2025)]
    )
    current_df = views.get_current_transactions(
        sales_df, make_df(spark, FOC, []), views.BusinessRules(2021, 2025)
    )
    assert [row.period_key for row in current_df.collect()] == [202501]


def test_ingestion_validates_each_source_independently(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    require_loaded(run_ingestion(warehouse, get_folder_sources(awkward_dir)))
    add_rows(tmp_path, CUSTOMERS, [{"customer_id": 1}, {"customer_id": None}])
    add_rows(tmp_path, FOC, [])
    (tmp_path / "broken.parquet").write_text("made up, and not Parquet")
    (tmp_path / "returns.csv").write_text("id,reason\n1,late\n")
    results = run_ingestion(
        warehouse,
        [
            Source(
                "null_id",
                f"{tmp_path}/{CUSTOMERS}.parquet",
                CUSTOMERS,
                not_null=["customer_id"],
            ),
            Source(
                "wrong_count", f"{awkward_dir}/{SALES}.parquet", SALES, expected_rows=3
            ),
            Source("empty", f"{tmp_path}/{FOC}.parquet", FOC),
            Source("broken", f"{tmp_path}/broken.parquet", "raw_broken"),
            Source("absent", f"sqlite://{tmp_path}/none.db?table=t", "raw_absent"),
            Source(
                "returns",
                f"file://{tmp_path}/returns.csv",
                "raw_returns",
                expected_rows=1,
            ),
        ],
    )
    assert [result.status for result in results] == ["rejected"] * 3 + [
        "failed",
        "missing",
        "loaded",
    ]
    for table in (CUSTOMERS, SALES, FOC):
        assert_same_rows(warehouse.table(table), read_table(spark, awkward_dir, table))
    assert as_dicts(warehouse.table("raw_returns")) == [{"id": 1, "reason": "late"}]
    assert (
        warehouse.structure().where("table_name = 'raw_returns'").first().row_count == 1
    )
    with pytest.raises(IngestionError, match="absent missing"):
        require_loaded(results)
    runs = (
        logs.summarize_runs(read_run_logs(spark, f"{warehouse.root}/logs"))
        .orderBy("started_at")
        .collect()
    )
    assert [(run.status, run.tables_loaded, run.error_count) for run in runs] == [
        ("succeeded", 3, 0),
        ("failed", 1, 2),
    ]


def test_audit_trail_records_run_context_for_each_step(spark, tmp_path):
    warehouse = Warehouse(spark)
    (tmp_path / "returns.csv").write_text("id\n1\n2\n")
    for expected_rows, context in (
        (2, RunContext(version="7")),
        (3, RunContext("test", "kim", "app", "8")),
    ):
        run_ingestion(
            warehouse,
            [
                Source(
                    "returns", f"{tmp_path}/returns.csv", "raw_returns", expected_rows
                )
            ],
            context,
        )
    first_context = ("tallylake", "7", "production", "system")
    second_context = ("app", "8", "test", "kim")
    assert sorted(
        map(tuple, logs.audit_trail(read_run_logs(spark, warehouse.logs)).collect())
    ) == [
        *(
            (1, step, "raw_returns", 2, True, *first_context)
            for step in ("check", "extract", "load")
        ),
        (1, "run_end", "*", 2, True, *first_context),
        (2, "check", "raw_returns", 2, False, *second_context),
        (2, "extract", "raw_returns", 2, True, *second_context),
        (2, "run_end", "*", 0, False, *second_context),
    ]


def test_model_selection():
    assert select_models() == list(DERIVED_MODELS)
    assert select_models(["staging"]) == [
        "stg_customers",
        *views.RAW_TABLE_BY_STAGING_MODEL,
    ]
    assert select_models(["int_transactions_unified"]) == [
        *views.RAW_TABLE_BY_STAGING_MODEL,
        "int_transactions_unified",
    ]
    assert select_models(["dim_material"], with_upstream=False) == ["dim_material"]
    with pytest.raises(ValueError, match="raw_customer"):
        select_models(["raw_customer"])


def test_new_session_restores_published_tables_but_not_dropped_tables(
    spark, awkward_dir, tmp_path
):
    def clear_catalog_and_reopen(warehouse):
        for schema in spark.catalog.listDatabases(f"{warehouse.name}_*"):
            for table in spark.catalog.listTables(schema.name):
                spark.sql(
                    f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {schema.name}.{table.name}"
                )
        return Warehouse(spark, warehouse.root)

    warehouse = open_warehouse(spark, awkward_dir, str(tmp_path / "a b"))
    build.run_model_tests(
        warehouse, build.build_models(warehouse, ["fct_transactions"])[-1:]
    )
    assert (
        len(read_json(spark, f"{warehouse.reports}/model_tests/fct_transactions.json"))
        == 3
    )
    warehouse = clear_catalog_and_reopen(warehouse)
    facts_df = warehouse.table("fct_transactions").drop("persona", "persona_period")
    assert_same_rows(facts_df, expected("fct_transactions", awkward_dir))
    assert (
        spark.catalog.getTable(
            warehouse.qualified("int_transactions_unified")
        ).tableType
        == "VIEW"
    )
    warehouse.drop_derived()
    with pytest.raises(MissingTableError, match="fct_transactions"):
        export_facts(clear_catalog_and_reopen(warehouse), str(tmp_path))


def test_failed_overwrite_preserves_published_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish_table("raw_numbers", spark.range(2))
    warehouse.publish_table(
        "raw_numbers", warehouse.table("raw_numbers").selectExpr("id + 10 AS id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish_table(
            "raw_numbers",
            spark.range(2).selectExpr("INT(raise_error('made-up failure')) AS id"),
        )
    (tmp_path / "published/raw_numbers/00000002.json").write_text('{"kind": "dro')
    assert sorted(
        row.id
        for row in Warehouse(spark, str(tmp_path), "again")
        .table("raw_numbers")
        .collect()
    ) == [10, 11]


def test_drop_derived_continues_after_failure_and_does_not_affect_other_warehouses(
    spark, awkward_dir
):
    warehouse = open_warehouse(spark, awkward_dir)
    other_warehouse = open_warehouse(spark, awkward_dir)
    build.build_models(other_warehouse, ["stg_customers"])
    build.build_models(warehouse, ["stg_customers"])
    spark.sql(
        f"CREATE TABLE {warehouse.qualified('stg_foc_transactions')} (not_a_view int) USING parquet"
    )
    outcomes = warehouse.drop_derived()
    assert Counter(outcomes.values()) == {"absent": 8, "failed": 1, "dropped": 1}
    assert (
        other_warehouse.has("stg_customers")
        and warehouse.has(CUSTOMERS)
        and not warehouse.has("stg_customers")
    )


def test_view_is_cached_for_downstream_models_only_during_build(
    spark, awkward_dir, capsys
):
    def plan_uses_cache():
        warehouse.table("int_customer_analytics").explain()
        return "InMemoryRelation" in capsys.readouterr().out

    warehouse = open_warehouse(spark, awkward_dir)
    with warehouse.caching(TRANSACTIONS_VIEW):
        build.build_models(warehouse, ["stg_customers"])
    with warehouse.caching(TRANSACTIONS_VIEW):
        build.build_models(warehouse, ["int_customer_analytics"])
        assert plan_uses_cache()
    assert not plan_uses_cache()


def test_discover_tables_includes_unknown_and_broken_views(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish_table("raw_price_list", spark.range(3))
    warehouse.publish_table("raw_gone", spark.range(1))
    schema = warehouse.schemas[0]
    spark.sql(
        f"CREATE VIEW {schema}.my_notes AS SELECT id, id AS again FROM {schema}.raw_price_list WHERE id > 0"
    )
    spark.sql(f"CREATE VIEW {schema}.dim_old AS SELECT * FROM {schema}.raw_gone")
    spark.sql(f"DROP TABLE {schema}.raw_gone")
    tables_df = discover_tables(spark, "|".join(warehouse.schemas)).drop(
        "schema_name", "estimated_size_mb"
    )
    assert sorted(map(tuple, tables_df.collect())) == [
        ("dim_old", "view", "Marts", "Old", None, None),
        ("my_notes", "view", "Unknown", "My Notes", 2, ["id", "again"]),
        ("raw_price_list", "table", "Raw", "Price List", 3, ["id"]),
    ]


def test_file_layout_is_read_from_parquet_footers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b"))
    warehouse.publish_table("raw_numbers", spark.range(0, 100, 1, 4))
    sizes = [file.stat().st_size for file in tmp_path.rglob("part-*.parquet")]
    (layout,) = (
        summarize_file_layout(spark, warehouse.location("raw_numbers"))
        .drop("format_version")
        .collect()
    )
    assert tuple(layout) == (4, max(sizes), sum(sizes), 4, 100)
    spark.sql(f"CREATE VIEW {warehouse.qualified('raw_view')} AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="is a view"):
        warehouse.location("raw_view")


def test_persona_upsert_overwrites_only_with_newer_assignments(spark):
    def upsert(*rows):
        history = [
            dict(
                zip(("customer_id", "cluster_id", "assigned_at"), row),
                period_key=202401,
            )
            for row in rows
        ]
        build.upsert_personas(
            warehouse,
            persona_history.get_latest_assignments(
                make_df(spark, "cluster_history", history)
            ),
        )
        return dict(
            warehouse.personas.read().select("customer_id", "persona").collect()
        )

    warehouse = Warehouse(spark)
    assert (
        upsert((1, 0, at(5)), (2, 2, at(5)))
        == upsert((1, 0, at(5)))
        == {1: "Loyalists", 2: "Champions"}
    )
    assert upsert((1, None, at(6)), (2, 1, at(4)), (3, 9, at(0))) == {
        1: "Not Active",
        2: "Champions",
        3: "Cluster 9",
    }


def test_incremental_merge_matches_full_rebuild_after_crash_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("lost between the ledger and the fact table")

    sales_df = read_table(spark, awkward_dir, SALES)
    foc_df = read_table(spark, awkward_dir, FOC)
    incremental = IncrementalFacts(spark, str(tmp_path))
    for increment, cutoff in enumerate(
        [datetime(2000, 1, 1), datetime(2024, 12, 2), datetime(2026, 1, 1)], start=1
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(incremental.facts, "write", simulate_crash)
            incremental.merge(sales_df, foc_df, before=cutoff)
        incremental.merge(sales_df, foc_df, before=cutoff)
        incremental.merge(sales_df, foc_df, increment)
        current_df = views.get_current_transactions(
            *(df.where(f"loaded_at < '{cutoff}'") for df in (sales_df, foc_df))
        )
        rebuilt_df = marts.aggregate_measures(
            marts.to_measures(current_df), *marts.FACT_GRAIN
        )
        assert_same_rows(incremental.facts.read().drop("last_increment"), rebuilt_df)
    assert list(tmp_path.glob("facts/changes/*/period_key=202401"))
    with pytest.raises(ValueError, match="Increment 4"):
        incremental.merge(sales_df, foc_df, 5)


def test_merges_foc_rows_arriving_after_sales_from_same_load(spark, tmp_path):
    incremental = IncrementalFacts(spark, str(tmp_path))
    sales_df = make_df(spark, SALES, [make_sale(1, 5)])
    incremental.merge(sales_df, make_df(spark, FOC, []))
    incremental.merge(
        sales_df,
        make_df(spark, FOC, [{**make_sale(0, 5), "foc_id": 1, "quantity_foc": 7}]),
    )
    assert tuple(
        incremental.facts.read().select("sold_quantity", "foc_quantity").first()
    ) == (5, 7)


def test_late_correction_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    incremental = IncrementalFacts(spark, str(tmp_path), ids_per_range=10)
    empty_foc_df = make_df(spark, FOC, [])
    ledger = incremental.ledger.table
    facts = incremental.facts
    ledger.snapshot_every = facts.snapshot_every = 1
    history = [
        make_sale(transaction_id, 0, month=1 + transaction_id // 10)
        for transaction_id in range(50)
    ]
    incremental.merge(make_df(spark, SALES, history), empty_foc_df)
    for unaffected_file in [
        *tmp_path.rglob("id_range=[123]/*.parquet"),
        *tmp_path.rglob("period_key=20240[234]/*.parquet"),
    ]:
        unaffected_file.write_text("damaged on purpose: reading this file would fail")
    incremental.merge(
        make_df(
            spark,
            SALES,
            [*history, make_sale(3, 1, quantity=6), make_sale(49, 1, month=6)],
        ),
        empty_foc_df,
    )
    assert ledger.snapshots.partitions(2) == ["id_range=0", "id_range=4"]
    assert facts.snapshots.partitions(2) == [
        f"period_key={period}" for period in (202401, 202405, 202406)
    ]
    changed_df = facts.read(where="period_key IN (202401, 202405, 202406)").select(
        "period_key", "sold_quantity"
    )
    assert dict(changed_df.collect()) == {202401: 51, 202405: 45, 202406: 5}


def test_wide_summary_contains_totals_for_all_known_customers(spark, awkward_dir):
    summary_rows = as_dicts(jobs.marts_customer_summary(spark, awkward_dir))
    assert (
        len({row["surrogate_id"] for row in summary_rows})
        == read_table(spark, awkward_dir, CUSTOMERS).count()
    )
    expected_totals = Counter()
    for fact in expected("fct_transactions", awkward_dir):
        for measure in (
            ("sold_quantity", "sold_transactions") if fact["known_customer"] else ()
        ):
            expected_totals[
                fact["customer_id"], f"mat_{fact['material_id']}_total_{measure}"
            ] += fact[measure]
    assert (
        Counter(
            {
                (row["customer_id"], name): row[name]
                for row in summary_rows
                for name in row
                if "total" in name
            }
        )
        == expected_totals
    )


def test_summary_snapshot_load_filters_and_validates_input(spark, caplog):
    old_date = date(2023, 1, 1)
    new_date = date(2024, 1, 1)
    summary_df = create_local_df(
        spark,
        [
            (1, old_date, "a", 9, 9, 0),
            (1, new_date, None, 1, None, 0),
            (2, new_date, "c", 1, 2, 0),
        ],
        """customer_id bigint, transaction_date date, surrogate_id string, mat_4_total_sold_transactions bigint,
            mat_12_total_sold_transactions bigint, mat_x_total_sold_transactions bigint""",
    )
    with caplog.at_level(logging.WARNING):
        latest = SummarySnapshot.load(summary_df, min_transactions=3)
    assert "1 rows without surrogate_id" in caplog.text
    assert (latest.snapshot, latest.materials) == (new_date, (4, 12))
    assert list(map(tuple, latest.by_material().collect())) == [
        (2, 4, 0, 1, None),
        (2, 12, 0, 2, None),
    ]
    assert (
        SummarySnapshot.load(summary_df.select(summary_df.columns[:3]), old_date, 2)
        .by_material()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="no rows"):
        SummarySnapshot.load(summary_df, date(2020, 1, 1))
    with pytest.raises(ValueError, match="surrogate_id"):
        SummarySnapshot.load(summary_df.drop("surrogate_id"))


def test_fact_sample_is_representative_subset_without_duplicates(spark):
    sample_df = jobs.random_fact_sample(spark, get_test_data_dir("sf0.001"))
    facts = [
        tuple(row[name] for name in sample_df.columns)
        for row in expected("monthly_totals", get_test_data_dir("sf0.001"))
    ]
    sampled_rows = set(map(tuple, sample_df.collect()))
    assert len(sampled_rows) == 1000 and sampled_rows <= set(facts)
    for key_fn in (lambda row: row[0], lambda row: row[1] // 100, lambda row: row[2]):
        sample_counts = Counter(map(key_fn, sampled_rows))
        assert all(
            abs(sample_counts[key] / 1000 - n / len(facts)) < 0.07
            for key, n in Counter(map(key_fn, facts)).items()
        )
