import pytest
from pyspark.sql.functions import col

from tallylake.llm import sieve
from tallylake.llm.frames import left_join_as_struct
from tallylake.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings

ROWS = 100_000


def run_prefilter(spark, step):
    df = spark.range(ROWS).selectExpr("INT(id) AS number")
    return sieve.split_by_bloom_filter(
        df, spark.range(0, ROWS, step), {"id": col("number")}, "_sieve"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = run_prefilter(spark, 10)
    candidate_keys = {key for (key,) in candidates_df.collect()}
    assert (
        candidate_keys >= set(range(0, ROWS, 10)) and len(candidate_keys) < 0.11 * ROWS
    )
    assert unmatched_df.count() == ROWS - len(candidate_keys)
    assert not any(
        node in physical_plan(unmatched_df)
        for node in ("SortMergeJoin", "ShuffledHashJoin", "Python")
    )


@pytest.mark.parametrize("step, sets_some_aside", [(10, True), (2, False)])
def test_saturated_bloom_filter_preserves_all_rows(
    spark, monkeypatch, step, sets_some_aside
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", 1)
    candidates_df, unmatched_df = run_prefilter(spark, step)
    unmatched_keys = [key for (key,) in unmatched_df.collect()]
    assert bool(unmatched_keys) == sets_some_aside and all(
        key % step for key in unmatched_keys
    )
    assert candidates_df.count() == ROWS - len(unmatched_keys)


@pytest.mark.parametrize(
    "overrides", [{}, TINY_BLOCKS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}]
)
def test_left_join_as_struct_with_and_without_broadcast(spark, overrides):
    keys = [(1, "a"), (1, "a"), (1, None), (2, "a"), (None, "a"), (None, None)]
    left_df = with_conflicting_columns(
        create_local_df(spark, keys, "doc_id int, source string")
    )
    right_df = create_local_df(
        spark,
        [(1, "a", 7), (None, None, 8), (None, None, 9)],
        "id bigint, source string, n int",
    )
    with settings(spark, overrides):
        joined_df, struct_col = left_join_as_struct(
            left_df, right_df, {"id": col("doc_id"), "source": col("source")}
        )
        assert collect_sorted_tuples(
            joined_df, "doc_id", "source", f"{struct_col}.n"
        ) == [
            (1, "a", 7),
            (1, "a", 7),
            (1, None, None),
            (2, "a", None),
            (None, "a", None),
            (None, None, 8),
            (None, None, 9),
        ]
        assert_conflicting_columns_preserved(joined_df)


def test_empty_key_set_yields_no_candidates(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(5), spark.range(0), {"id": col("id")}, "_sieve"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
