import random
from collections import Counter, defaultdict
from math import comb
from statistics import mean, pvariance

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallylake.llm.mixing import mix_sources, assign_cyclic_weights, allocate_targets
from tallylake.llm.splitting_tree import hypergeometric, split_quotas
from tallylake.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings


def make_weights_df(spark, rows):
    return create_local_df(spark, rows, "source string, weight double")


def sample_hypergeometric(spark, population, successes, draws, num_samples):
    outcome = hypergeometric(
        *(lit(value).cast("long") for value in (population, successes, draws)),
        col("id"),
    )
    return [value for (value,) in spark.range(num_samples).select(outcome).collect()]


def reference_allocation(sizes, source_weights, volume, max_epochs):
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        remaining, total_weight = volume * sum(sizes.values()) - sum(
            capped.values()
        ), sum(source_weights[name] for name in uncapped)
        shares = {
            name: remaining * source_weights[name] / total_weight for name in uncapped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_hypergeometric_frequencies(spark):
    counts = Counter(sample_hypergeometric(spark, 20, 14, 9, 20_000))
    assert set(counts) <= set(range(3, 10))
    for outcome in range(3, 10):
        assert counts[outcome] / 20_000 == pytest.approx(
            comb(14, outcome) * comb(6, 9 - outcome) / comb(20, 9), abs=0.01
        )


def test_hypergeometric_moments_for_large_population(spark):
    samples = sample_hypergeometric(spark, 10**10, 4 * 10**9, 10**4, 1000)
    assert mean(samples) == pytest.approx(4000, abs=6) and pvariance(
        samples
    ) == pytest.approx(2400, rel=0.15)


@pytest.mark.parametrize(
    "shards, small_sources", [(1, 0), (7, 0), (600, 0), (4, 30_000)]
)
def test_split_satisfies_source_quotas_and_shard_capacities(
    spark, shards, small_sources
):
    quotas = {
        "a": 300,
        "b": 1,
        None: 120,
        "c": 0,
        **{f"site {i}": 2 for i in range(small_sources)},
    }
    total = sum(quotas.values())
    runs = split_quotas(
        create_local_df(spark, quotas.items(), "source string, blocks bigint"), shards
    ).collect()
    positions = defaultdict(list)
    shard_sizes = Counter()
    for run in runs:
        positions[run.source] += range(run.first, run.first + run.blocks)
        shard_sizes[run.shard] += run.blocks
    assert all(
        sorted(positions[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert [shard_sizes[shard] for shard in range(shards)] == [
        (n + 1) * total // shards - n * total // shards for n in range(shards)
    ]


def test_shard_variance_matches_random_assignment(spark):
    quotas_df = create_local_df(
        spark, [("a", 15_000), ("b", 35_000)], "source string, blocks bigint"
    )
    block_counts = [
        run.blocks
        for run in split_quotas(quotas_df, 500).where("source = 'a'").collect()
    ]
    assert (mean(block_counts), pvariance(block_counts)) == (
        30,
        pytest.approx(100 * 0.3 * 0.7, rel=0.2),
    )


@pytest.mark.parametrize("volume", [0.1, 1.5, 1.99, 3])
def test_targets_match_iterative_reallocation(spark, volume):
    rng = random.Random(2)
    sizes = {f"s{i}": int(rng.paretovariate(0.7) * 100) - 100 for i in range(30)}
    source_weights = {name: float(rng.choice([1, 2, 5])) for name in sizes}
    rows = [(name, size, source_weights[name]) for name, size in sizes.items()]
    targets_df = allocate_targets(
        create_local_df(
            spark, rows, "source string, source_size bigint, weight double"
        ),
        volume,
        2,
    )
    assert dict(collect_sorted_tuples(targets_df, "source", "target")) == pytest.approx(
        reference_allocation(sizes, source_weights, volume, 2)
    )


def test_weights_cycle_in_code_point_order(spark):
    docs = documents(
        spark, [(0, "", source) for source in ("b", None, "é", "B", "b", "a10", "a2")]
    )
    actual = dict(collect_sorted_tuples(assign_cyclic_weights(docs, (5, 2, 1))))
    assert actual == {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}


def test_mixture_meets_targets_with_balanced_shuffled_shards(spark):
    rng = random.Random(3)
    rows = [
        (n, "w " * rng.randint(1, 60), rng.choice(["hot", "hot", "hot", "b", None]))
        for n in range(3000)
    ]
    weights_df = make_weights_df(spark, [("hot", 1), ("b", 5), (None, 1)])

    def build_mixture(partitions, seed=0):
        return mix_sources(
            documents(spark, rows, partitions),
            weights_df,
            1.0,
            2,
            6,
            block_documents=10,
            seed=seed,
        )

    mixture = build_mixture(3)
    sampled = mixture.rows.withColumn("partition", spark_partition_id()).collect()
    word_counts = Counter()
    for row in sampled:
        word_counts[row.source] += len(row.text.split())
    assert word_counts == pytest.approx(
        dict(collect_sorted_tuples(mixture.sources, "source", "target")), abs=30
    )
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled) and {
        row.epoch for row in sampled
    } == {0, 1}
    assert all(row.partition == row.shard for row in sampled)
    for shard in range(6):
        sources = [row.source for row in sampled if row.shard == shard]
        assert len(sources) == pytest.approx(len(sampled) / 6, rel=0.15)
        assert len(set(sources[:30])) == 3
    with settings(spark, TINY_BLOCKS):
        assert [tuple(row) for row in build_mixture(5).rows.collect()] == [
            tuple(row)[:-1] for row in sampled
        ]
    assert collect_sorted_tuples(
        build_mixture(3, seed=1).rows, "doc_id"
    ) != collect_sorted_tuples(mixture.rows, "doc_id")


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x", "a"),
        (4, "long " * 300_000, None),
        (5, " ", "wordless"),
        (6, "x", "unweighted"),
    ]
    weights_df = make_weights_df(
        spark,
        [
            ("a", 1),
            ("a", 1),
            (None, 1),
            ("wordless", 1),
            ("absent", 1),
            ("unweighted", None),
        ],
    )
    mixture = mix_sources(
        with_conflicting_columns(documents(spark, rows)), weights_df, volume=5
    )
    assert collect_sorted_tuples(
        mixture.sources, "source", "source_size", "weight", "target"
    ) == [
        ("a", 5, 2, 10),
        ("unweighted", 1, 0, 0),
        ("wordless", 0, 1, 0),
        (None, 300_000, 1, 600_000),
    ]
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixture.rows, "doc_id")
    ) == {1: 2, 2: 2, 3: 4, None: 2, 4: 2}
    assert_conflicting_columns_preserved(mixture.rows)


def test_meets_target_despite_oversized_document(spark):
    rows = [(0, "w " * 1000), *((doc_id, "w " * 10) for doc_id in range(1, 101))]
    mixture = mix_sources(
        documents(spark, rows), make_weights_df(spark, [("web", 1)]), volume=0.6
    )
    assert (
        sum(
            len(text.split()) for (text,) in collect_sorted_tuples(mixture.rows, "text")
        )
        == 1200
    )


def test_empty_table(spark):
    assert (
        mix_sources(
            documents(spark, []), make_weights_df(spark, []), shards=4
        ).rows.collect()
        == []
    )
