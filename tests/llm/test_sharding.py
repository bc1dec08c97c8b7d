from collections import Counter

import pytest

from tallylake.llm.sharding import (
    assign_shards,
    build_lookup_table,
    slot_preferences,
    lookup_table_size,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def test_preferences_are_permutations():
    assert all(
        sorted(slot_preferences(shard, 101)) == list(range(101)) for shard in range(20)
    )


def test_slots_are_assigned_round_robin():
    slot_to_shard: dict[int, int] = {}
    for i in range(101):
        slot_to_shard[
            next(
                slot
                for slot in slot_preferences(i % 7, 101)
                if slot not in slot_to_shard
            )
        ] = (i % 7)
    assert build_lookup_table([1] * 7, 101) == [
        slot_to_shard[slot] for slot in range(101)
    ]


def test_slot_counts_are_proportional_to_weights():
    assert set(
        Counter(build_lookup_table([1] * 64, lookup_table_size(64))).values()
    ) == {1024, 1025}
    assert Counter(build_lookup_table([3, 0, 1], 1009)) == {0: 757, 2: 252}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table([1] * 50, 65537)
    after = build_lookup_table([0] + [1] * 49, 65537)
    assert sum(old != new for old, new in zip(before, after) if old != 0) < 0.01 * 65537


@pytest.mark.parametrize(
    "weights, slots", [([], 7), ([0], 7), ([1, -1], 7), ([1], 8), ([1] * 9, 7)]
)
def test_rejects_invalid_weights_or_table_size(weights, slots):
    with pytest.raises(ValueError):
        build_lookup_table(weights, slots)


def test_shard_assignment_is_balanced_and_uses_broadcast_join(spark):
    sharded_df = assign_shards(spark.range(20_000).toDF("doc_id"), 8)
    plan = physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    lookup_table = build_lookup_table([1] * 8, lookup_table_size(8))
    rows = sharded_df.collect()
    assert len(rows) == 20_000 and all(
        lookup_table[row.slot] == row.shard for row in rows
    )
    assert all(
        2300 < size < 2700 for size in Counter(row.shard for row in rows).values()
    )


def test_edge_case_rows(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 500_000)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "source", "shard"
    )
    sharded_df = assign_shards(docs, 1000)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert (
        sharded_df.count() == 5
        and len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))) == 3
    )
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == collect_sorted_tuples(sharded_df, "doc_id", "shard")


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
