import uuid

import numpy as np
import pandas as pd
import pytest

from tallylake.operators.skew import BLOCK_ROWS_SETTING
from tallylake.profiling import jobs
from tallylake.profiling.exploration import explore
from tallylake.profiling.storage_advice import advise_types
from tallylake.profiling.tables import profile_columns, profile_table, sketch_columns
from tallylake.session import create_local_df
from tallylake.sources.tables import SALES, read_table
from tests.support import (
    assert_same_rows,
    expected,
    make_df,
    get_test_data_dir,
    run_duckdb,
    settings,
)


def measure_max_stage_tasks(spark, action):
    """Run the action with a block size of 100 rows and return the highest task count of any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {BLOCK_ROWS_SETTING: "100"}):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_approximate_profile_is_within_error_bounds(spark):
    for row in jobs.column_profile_approx(spark, get_test_data_dir("sf0.01")).collect():
        sql = f"SELECT {row.column_name} AS value FROM {row.table_name} WHERE value IS NOT NULL ORDER BY value"
        values = [
            record["value"] for record in run_duckdb(sql, get_test_data_dir("sf0.01"))
        ]
        assert row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if not isinstance(values[0], int):
            assert row[-5:] == (None,) * 5
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for fraction, quartile in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert (
                quartile
                in values[
                    int((fraction - 0.01) * len(values)) : int(
                        (fraction + 0.01) * len(values)
                    )
                ]
            )


def test_sketches_preserve_large_integers_and_empty_strings(spark):
    df = spark.range(5).selectExpr(
        f"{2**62} + id AS huge", "'' AS empty", "INT(NULL) AS absent"
    )
    assert list(map(tuple, sketch_columns(df).collect())) == [
        ("huge", 5, 5, *range(2**62, 2**62 + 5)),
        ("empty", 5, 1, *[None] * 5),
        ("absent", 0, 0, *[None] * 5),
    ]


def test_empty_and_nested_tables_can_be_profiled(spark, awkward_dir):
    empty_df = make_df(spark, SALES, [])
    assert tuple(profile_table(empty_df).first()) == (0, 7, 0, 0, 0, 0, 0, 0)
    assert {
        (row.null_pct, row.size_pct, row.is_large)
        for row in profile_columns(empty_df).collect()
    } == {(0, 0, False)}
    spans_df = read_table(spark, awkward_dir, "trace_spans")
    assert (
        profile_table(spans_df).first().distinct_rows
        == spans_df.select("span_id").distinct().count()
    )
    assert [
        row.data_type for row in profile_columns(spans_df).orderBy("ordinal").tail(2)
    ] == ["OBJECT", "ARRAY"]


@pytest.mark.parametrize(
    "count",
    [lambda df: profile_columns(df).first(), advise_types],
    ids=["profile", "types"],
)
def test_task_count_scales_with_row_count_and_value_length(spark, count):
    def measure_tasks(num_rows, value_length):
        df = spark.range(0, num_rows, 1, 1).selectExpr(
            f"lpad(STRING(id), {value_length}, '0') AS code"
        )
        return measure_max_stage_tasks(spark, lambda: count(df))

    assert measure_tasks(50, 8) == 1
    assert measure_tasks(3000, 8) >= 30
    assert measure_tasks(50, 4000) >= 20


def test_type_advice_for_boundary_values(spark):
    cases = [
        ("bigint", [-127, 126], "tinyint"),
        ("bigint", [127], "smallint"),
        ("int", [-32768], "int"),
        ("bigint", [2**31 - 1], "bigint"),
        ("bigint", [], "bigint"),
        ("tinyint", [127], "tinyint"),
        ("double", [float("nan"), -3e38], "float"),
        ("double", [float("inf")], "double"),
        ("double", [4e38], "double"),
        ("string", ["a", "A"], "category"),
        ("string", ["a", "A", ""], "string"),
        ("string", [], "string"),
    ]
    schema = ", ".join(f"c{i} {case[0]}" for i, case in enumerate(cases))
    rows = zip(*((values + [None] * 6)[:6] for _, values, _ in cases))
    assert list(advise_types(create_local_df(spark, rows, schema)).values()) == [
        advised for *_, advised in cases
    ]


def test_compact_copies_use_advised_types_and_preserve_rows(
    spark, awkward_dir, tmp_path
):
    advice_df = jobs.storage_type_advice(spark, awkward_dir, str(tmp_path)).where(
        "table_name = 'worker_checks'"
    )
    compact_df = spark.read.parquet(f"{tmp_path}/worker_checks_compact.parquet")
    stored_types_df = advice_df.replace("category", "string").select(
        "column_name", "advised_type"
    )
    assert dict(compact_df.dtypes) == dict(stored_types_df.collect())
    assert_same_rows(compact_df, read_table(spark, awkward_dir, "worker_checks"))


def test_exploratory_report_matches_pandas(spark):
    rng = np.random.default_rng(0)
    size = rng.lognormal(size=200)
    pdf = pd.DataFrame(
        {
            "size": size,
            "twice": np.where(size > 0.5, 2 * size + rng.normal(0, 0.1, 200), np.nan),
            "same": 7,
            "kind": rng.choice(["a", "a", "b", None], 200),
        }
    )
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    report = {
        tuple(row[:3]): row.value for row in explore(df, bins=4, frequent=1).collect()
    }

    def get_section(name, column):
        return {
            key[2]: value
            for key, value in sorted(report.items())
            if key[:2] == (name, column)
        }

    stats = (
        pdf["twice"]
        .describe()
        .rename({"25%": "p25", "50%": "p50", "75%": "p75"})
        .drop("count")
    )
    assert [
        get_section("statistics", "twice")[name] for name in stats.index
    ] == pytest.approx(list(stats))
    skewness = ((size - size.mean()) ** 3).mean() / size.std() ** 3
    assert get_section("statistics", "size")["skewness"] == pytest.approx(skewness)
    assert get_section("correlation", "size") == {
        "same": None,
        "twice": pytest.approx(pdf["size"].corr(pdf["twice"])),
    }
    assert list(get_section("histogram", "size").values()) == [
        count for count in np.histogram(size, 4)[0] if count
    ]
    assert get_section("frequent_values", "kind") == {"a": (pdf["kind"] == "a").sum()}
    assert (
        get_section("missing_patterns", "*")["twice, kind"]
        == pdf[["twice", "kind"]].isna().all(axis=1).sum()
    )
    warnings = {
        column: set(get_section("warning", column))
        for column in ("size", "same", "kind")
    }
    assert warnings == {
        "size": {"unique", "correlated_with_twice"},
        "same": {"constant"},
        "kind": {"missing"},
    }


def test_fact_table_report_covers_all_rows(spark, awkward_dir):
    report_df = jobs.exploratory_table_report(spark, awkward_dir)
    totals_df = (
        report_df.where("section IN ('histogram', 'missing_patterns')")
        .groupBy("column_name")
        .sum("value")
    )
    assert {total for _, total in totals_df.collect()} == {
        len(expected("monthly_totals", awkward_dir))
    }
