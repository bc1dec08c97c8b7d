import statistics
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tallylake.functions.sql import literal
from tallylake.operators import jobs
from tallylake.operators.chains import resolve_roots, find_reachable_nodes
from tallylake.operators.ordered import (
    BLOCK,
    UNSPLIT_BLOCK,
    OrderedGroups,
    following,
    group_sum,
    previous,
    running_max,
    running_sum,
)
from tallylake.operators.quantiles import exact_quantiles
from tallylake.operators.relational import (
    aggregate_by,
    map_chunks,
    merge,
    uniform_sample,
)
from tallylake.operators.skew import (
    BLOCK_ROWS_SETTING,
    top_n_per_group,
    measure_key_distribution,
)
from tallylake.operators.trailing import with_trailing_statistics
from tallylake.session import collect_at_most, create_local_df, repartition_to_cores
from tallylake.storage import read_json
from tests.support import as_dicts, assert_same_rows, at, run_duckdb, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: key "hot" has half the rows, mostly with the same time value; null is also a hot key."""
    rng = Random(0)
    keys = ["hot"] * 100 + [None] * 40 + [f"k{i % 20}" for i in range(60)]
    rows = [
        (key, rng.choice([5] * 9 + [1, 9]), i, rng.choice([None, -3, 1, 8]))
        for i, key in enumerate(keys)
    ]
    return create_local_df(spark, rows, "key string, time int, id int, value bigint")


def test_only_high_frequency_keys_are_hot(skewed, tiny_blocks):
    assert {
        row.key for row in measure_key_distribution(skewed, ["key"]).hot_keys.collect()
    } == {"hot", None}


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id DIV 1000) AS key")
    assert [
        row.key for row in measure_key_distribution(df, ["key"]).hot_keys.collect()
    ] == [-1]


def test_hot_keys_with_tied_times_are_split_into_blocks(skewed, tiny_blocks):
    block_sizes = (
        OrderedGroups.of(skewed, ["key"], ["time", "id"])
        .labelled.groupBy("key", BLOCK)
        .count()
        .collect()
    )
    assert max(size for _, _, size in block_sizes) <= 24
    assert {key for key, block, _ in block_sizes if block != UNSPLIT_BLOCK} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_window_functions(skewed, tiny_blocks, keys):
    partition_by = "PARTITION BY key" if keys else ""
    scans = {"sum": running_sum, "max": running_max, "lag": previous, "lead": following}
    expected_df = skewed.where("id NOT BETWEEN 20 AND 70").selectExpr(
        "*",
        *(
            f"{name}(value) OVER ({partition_by} ORDER BY time, id) AS {name}"
            for name in scans
        ),
        f"sum(value) OVER ({partition_by}) AS total",
    )
    with_empty_blocks = OrderedGroups.of(skewed, keys, ["time", "id"]).where(
        "id NOT BETWEEN 20 AND 70"
    )
    scanned = with_empty_blocks.scan(
        **{name: scan("value") for name, scan in scans.items()},
        total=group_sum("value"),
    )
    assert_same_rows(scanned.rows, expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_rows", ["12", "100000"], ids=["split", "whole"])
def test_distinct_scan_deduplicates_heavily_duplicated_input(skewed, keys, block_rows):
    duplicated_df = skewed.selectExpr(
        "*", "explode(sequence(1, if(id = 150, 900, 1 + id % 2))) AS copy"
    ).drop("copy")
    partition_by = "PARTITION BY key" if keys else ""
    with settings(skewed.sparkSession, {BLOCK_ROWS_SETTING: block_rows}):
        scanned = OrderedGroups.of(
            duplicated_df, keys, ["time", "id"], distinct=True
        ).scan(total=running_sum("value"))
    assert_same_rows(
        scanned.rows,
        skewed.selectExpr(
            "*", f"sum(value) OVER ({partition_by} ORDER BY time, id) AS total"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_pandas_when_salted(spark, skewed, tiny_blocks, how):
    left = skewed.select("key", "id")
    right = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("absent", 5)],
        "key string, id int",
    )
    expected_pdf = pd.merge(
        left.toPandas(), right.toPandas(), how, "key", indicator="side"
    ).convert_dtypes()
    assert_same_rows(merge(left, right, ["key"], how), expected_pdf.to_dict("records"))


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(0, 3000, 1, 4).selectExpr("id < 2 AS key", "id")
    top_rows = top_n_per_group(df, ["key"], [desc("id")], limit).collect()
    assert {row.id: row.position for row in top_rows} == {1: 1, 0: 2} | {
        3000 - n: n for n in range(1, limit + 1)
    }


def test_exact_quantiles_match_numpy(spark, tiny_blocks):
    rng = Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "many": [round(rng.expovariate(1), 1) for _ in range(333)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    quantiles = {"least": 0, "low": 0.1, "middle": 0.5, "most": 1}
    actual_df = exact_quantiles(
        create_local_df(spark, rows, "key string, value double"),
        ["key"],
        "value",
        quantiles,
    )
    expected_rows = [
        {
            "key": key,
            **{
                name: float(np.quantile(values, quantile))
                for name, quantile in quantiles.items()
            },
        }
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df, expected_rows)


@pytest.mark.parametrize(
    "block_rows", ["1000", "100", "30"], ids=["whole series", "tiles", "split tiles"]
)
def test_trailing_statistics_keep_precision_after_outlier_leaves_window(
    spark, block_rows
):
    rng = Random(2)
    points = [
        (rng.choice("aab"), at(rng.randint(0, 90)), rng.randint(1, 30) / 10)
        for _ in range(300)
    ]
    points += [("a", at(3), 1e15), (None, at(3), 2.0)]
    df = create_local_df(spark, points, "key string, ts timestamp_ntz, value double")
    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        actual_rows = with_trailing_statistics(df, ["key"], "ts", "value", 10).collect()
    assert Counter(tuple(row[:3]) for row in actual_rows) == Counter(points)
    for row in actual_rows:
        window = [
            value
            for key, ts, value in points
            if key == row.key and 0 <= (row.ts - ts).total_seconds() <= 10
        ]
        aggregates = (len, min, max, sum, statistics.mean, statistics.median)
        expected_stats = [
            *(agg(window) for agg in aggregates),
            statistics.stdev(window) if len(window) > 1 else 0,
        ]
        assert list(row[3:]) == pytest.approx(expected_stats, rel=1e-12, abs=0)


def test_resolve_roots_traverses_long_chains_and_terminates_on_cycles(spark):
    chain_df = spark.range(130).selectExpr(
        "0 AS scope", "id AS node", "nullif(id - 1, -1) AS parent"
    )
    cycle_df = spark.range(200, 207).selectExpr(
        "0 AS scope", "id AS node", "200 + (id - 199) % 7 AS parent"
    )
    roots = resolve_roots(chain_df.union(cycle_df), ["scope"]).collect()
    assert {row.node: (row.root, row.depth) for row in roots} == {
        node: (0, node) for node in range(130)
    }


def test_reachable_nodes_exclude_side_branches(spark):
    edges_df = spark.range(40).selectExpr(
        "id AS node", "(id DIV 3 + 1) * 3 AS successor"
    )
    reachable_df = find_reachable_nodes(
        create_local_df(spark, [(1,)], "node bigint"), edges_df
    )
    assert sorted(row.node for row in reachable_df.collect()) == [1, *range(3, 43, 3)]


def test_aggregate_by_can_keep_null_keys_and_rejects_unknown_functions(skewed):
    null_group_df = aggregate_by(
        skewed, ["key"], {"id": ["median", "var"]}, drop_null_keys=False
    ).where("key IS NULL")
    assert tuple(null_group_df.first()) == (
        None,
        119.5,
        pytest.approx(statistics.variance(range(40))),
    )
    with pytest.raises(ValueError, match="mode"):
        aggregate_by(skewed, ["key"], {"id": ["mode"]})


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    def sample_ids(input_df, seed):
        return {
            row.id for row in uniform_sample(input_df, ["id"], 1000, seed).collect()
        }

    df = spark.range(50_000)
    sample = sample_ids(df, 42)
    assert len(sample) == 1000
    assert sample == sample_ids(df.repartition(5), 42) != sample_ids(df, 43)
    assert all(
        150 < count < 250
        for count in Counter(row_id // 10_000 for row_id in sample).values()
    )
    assert sample_ids(spark.range(7), 42) == set(range(7))


@pytest.mark.parametrize("chunk_rows", [7, 10_000])
def test_chunks_are_bounded_and_do_not_change_the_result(
    spark, awkward_dir, chunk_rows
):
    rows = as_dicts(jobs.apply_chunked_user_function(spark, awkward_dir, chunk_rows))
    assert all(1 <= row.pop("chunk_rows") <= chunk_rows for row in rows)
    reference_sql = """
        SELECT foc_id, customer_id, upper(trim(material_code, ' ')) AS material_code, quantity_foc
        FROM raw_free_of_charge_quantity WHERE quantity_foc > 0"""
    assert_same_rows(rows, run_duckdb(reference_sql, awkward_dir))


def test_map_chunks_allows_empty_output(spark):
    assert map_chunks(
        spark.range(5), lambda chunk: pd.DataFrame(), "id bigint"
    ).isEmpty()


def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path):
    distinct_count = jobs.deduplicate_table(spark, awkward_dir, str(tmp_path)).count()
    jobs.deduplicate_table(
        spark, str(tmp_path), str(tmp_path), "raw_sales_quantity_distinct"
    )
    assert (
        read_json(spark, f"{tmp_path}/raw_sales_quantity_deduplication.json")[
            "rows_removed"
        ]
        > 0
    )
    rerun_report = read_json(
        spark, f"{tmp_path}/raw_sales_quantity_distinct_deduplication.json"
    )
    assert rerun_report == {
        "rows_before": distinct_count,
        "rows_after": distinct_count,
        "rows_removed": 0,
    }


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="More than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_repartitions_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_to_cores(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    )
    partitioned_df = spark.range(0, 100, 1, cores)
    assert repartition_to_cores(partitioned_df) is partitioned_df


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**63),
        0.1,
        1e-300,
        "it's \\ a\n${env:HOME} %_ 🧪",
        at(0.000001),
        at(0).date(),
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
