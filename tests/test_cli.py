import json

import pytest

from tallylake.cli import available_jobs, main


def test_every_job_is_listed_with_its_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == available_jobs().keys()


def test_invalid_arguments_exit_with_usage_error():
    for argv in (
        ["run", "no_such_job", "--data-dir", "x"],
        ["segment", "--warehouse", "w", "--output", "o", "--snapshot", "2024-02-30"],
        ["validate", "--warehouse", "w", "--expect", "customers=many"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(argv)


def test_run_writes_job_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "orphan_customers",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/orphan_customers.parquet")
    assert {row.customer_id for row in result_df.collect()} == {900, 901}


def test_ingest_reports_missing_source(spark, awkward_dir, tmp_path, capsys):
    sources = {
        "customers": {
            "url": f"{awkward_dir}/raw_customer.parquet",
            "target": "raw_customer",
        },
        "returns": {"url": f"{tmp_path}/returns.csv", "target": "raw_returns"},
    }
    (tmp_path / "sources.json").write_text(json.dumps({"test": sources}))
    command = [
        "ingest",
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--sources",
        f"{tmp_path}/sources.json",
    ]
    assert main(command) == 1
    assert "no sources for the environment 'production'" in capsys.readouterr().err
    assert main([*command, "--environment", "test"]) == 1
    assert "returns missing" in capsys.readouterr().err


def test_feed_folder_is_validated_and_converted(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text("customer_id;note\n1;x\n2\n")
    assert (
        main(
            [
                "feeds",
                f"{tmp_path}/in",
                "--separator",
                ";",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    report = spark.read.parquet(f"{tmp_path}/out/feed_report.parquet").first()
    assert (
        report.good_records,
        report.bad_records,
        report.is_valid,
        report.extra_fields,
    ) == (1, 1, False, ["note"])
    assert (
        spark.read.parquet(f"{tmp_path}/out/accounts.parquet/status=good")
        .first()
        .customer_id
        == 1
    )


def test_inventory_lists_files_and_layout_describes_parquet(spark, awkward_dir, capsys):
    assert main(["inventory", f"{awkward_dir}/raw_customer.parquet"]) == 0
    assert "part-1.parquet" in capsys.readouterr().out
    assert main(["layout", f"{awkward_dir}/raw_customer.parquet"]) == 0
    assert "INTEGER" in capsys.readouterr().out
    assert main(["layout", f"{awkward_dir}/absent"]) == 1


def test_warehouse_lifecycle_from_ingest_to_reset(spark, awkward_dir, tmp_path, capsys):
    def run(command, *options):
        capsys.readouterr()
        return main([command, *options, "--warehouse", f"{tmp_path}/warehouse"])

    (tmp_path / "suite.json").write_text(
        json.dumps({"dim_material": [{"kind": "unique", "column": "material_id"}]})
    )
    assert run("ingest", "--data-dir", awkward_dir, "--user", "analyst") == 0
    assert (
        run("validate"),
        run("validate", "--strict", "--expect", "raw_customer=47"),
    ) == (0, 1)
    assert run("export", "--output", f"{tmp_path}/export") == 1
    assert run("build") == 0
    assert run("tables") == 0
    assert "marts_customer_summary" in capsys.readouterr().out
    assert run("files", "fct_transactions") == 0
    assert run("check", "--suite", f"{tmp_path}/suite.json", "--strict") == 0
    assert run("write-back", "--history", f"{awkward_dir}/cluster_history.parquet") == 0
    assert "Champions" in capsys.readouterr().out
    assert run("describe", "stg_customers") == 0
    report = json.loads(capsys.readouterr().out)
    assert (
        report["size"]["row_count"],
        len(report["columns"]),
        len(report["checks"]),
    ) == (47, 9, 4)
    assert report["suggestions"] and report["checks_by_category"]
    assert (
        run("score", "--model", f"{tmp_path}/model", "--output", f"{tmp_path}/scores")
        == 1
    )
    assert (
        run(
            "segment",
            "--output",
            f"{tmp_path}/model",
            "--strategy",
            "hybrid",
            "--k-max",
            "3",
        )
        == 0
    )
    assert (
        run("score", "--model", f"{tmp_path}/model", "--output", f"{tmp_path}/scores")
        == 0
    )
    assert (
        run(
            "segment",
            "--output",
            f"{tmp_path}/past",
            "--snapshot",
            "2023-12-01",
            "--k-max",
            "3",
        )
        == 0
    )
    assert (
        json.loads((tmp_path / "past/segmentation_model.json").read_text())["snapshot"]
        == "2023-12-01"
    )
    assert (
        run(
            "segment",
            "--output",
            f"{tmp_path}/past",
            "--snapshot",
            "2019-01-01",
            "--min-transactions",
            "3",
        )
        == 1
    )
    assert "too few" in capsys.readouterr().err
    assert run("report", "dim_material", "fct_returns", "--examples", "2") == 0
    existing_table, missing_table = json.loads(capsys.readouterr().out)
    assert [len(json.loads(row)) for row in existing_table["sample_rows"]] == [
        len(existing_table["column_types"])
    ] * 2
    assert set(missing_table.values()) == {"fct_returns", False, None}
    assert run("audit") == 0
    assert "analyst" in capsys.readouterr().out
    assert run("explore", "stg_customers") == 0
    assert "missing" in capsys.readouterr().out
    assert run("merge-facts") == 0
    assert run("reset") == 0
    assert run("describe", "stg_customers") == 1
