"""Distribute exact block quotas across shards as a full random shuffle would, without shuffling the blocks.

The root of a binary tree holds all shards and every source's quota. Each node assigns a multivariate hypergeometric
sample of its blocks to its left child and the rest to its right child. As a result, every quota is met exactly, shard
sizes differ by at most one block, and each shard's composition matches a uniform random assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.functions.sql import named_columns, evaluate_once
from tallylake.llm.frames import uniform
from tallylake.session import task_count

# Outcomes further from the mean have negligible probability at double precision.
TAIL_DEVIATIONS = 12

CATEGORIES_PER_GROUP = 256

# From this tree depth on, there are enough nodes to distribute across tasks.
PARALLEL_LEVEL = 8


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses single-pass weighted reservoir sampling: each outcome replaces the current choice according to its share of
    the cumulative probability. This needs only the ratio of consecutive probabilities and avoids factorials.
    """
    mean = draws.cast("double") * successes / population
    max_deviation = TAIL_DEVIATIONS * (sqrt(mean) + 1)
    min_outcome = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_outcome = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        k = outcome.cast("double")
        previous_over_current = (
            k
            * (population - successes - draws + k)
            / ((successes - k + 1) * (draws - k + 1))
        )
        total_over_current = 1 + state["total_over_last"] * previous_over_current
        choice = when(
            uniform(seed, outcome) * total_over_current < 1, outcome
        ).otherwise(state["choice"])
        return struct(
            total_over_current.alias("total_over_last"), choice.alias("choice")
        )

    initial_state = struct(
        lit(0.0).alias("total_over_last"), min_outcome.alias("choice")
    )
    return aggregate(
        sequence(min_outcome, max_outcome),
        initial_state,
        update_reservoir,
        lambda state: state["choice"],
    )


def _sample_sequentially(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample a count for each category in turn, drawing it against all remaining categories."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            remaining_population.alias("left"),
            remaining_draws.alias("to_draw"),
            samples.alias("drawn"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            return make_state(
                state["left"] - count,
                state["to_draw"] - sampled,
                array_append(state["drawn"], sampled),
            )

        outcome = hypergeometric(
            state["left"], count, state["to_draw"], xxhash64(seed, size(state["drawn"]))
        )
        # Bind the outcome to a lambda variable so it is evaluated once, although it is used twice.
        return transform(array(outcome), update_state)[0]

    initial_state = make_state(population, draws, array().cast("array<bigint>"))
    return aggregate(
        counts, initial_state, sample_category, lambda state: state["drawn"]
    )


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample across category groups, then within each, because sequential sampling copies its array at every step."""

    def sum_counts(group: Column) -> Column:
        return aggregate(group, lit(0).cast("long"), lambda acc, count: acc + count)

    def get_group(index: Column) -> Column:
        return F.slice(counts, index * CATEGORIES_PER_GROUP + 1, CATEGORIES_PER_GROUP)

    def sample_group(group_draws: Column, index: Column) -> Column:
        return _sample_sequentially(
            get_group(index),
            sum_counts(get_group(index)),
            group_draws,
            xxhash64(seed, lit("bundle"), index),
        )

    group_indices = sequence(lit(0), (size(counts) / CATEGORIES_PER_GROUP).cast("int"))
    draws_by_group = _sample_sequentially(
        transform(group_indices, lambda i: sum_counts(get_group(i))),
        population,
        draws,
        seed,
    )
    return flatten(transform(draws_by_group, sample_group))


def _split_nodes(nodes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each node's shard range ``[low, high)`` into two children, dropping any child with no blocks."""

    def count_blocks(low: str, high: str) -> Column:
        return expr(f"{high} * total DIV {num_shards} - {low} * total DIV {num_shards}")

    def slice_quota(quota: Column, offset: Column, num_blocks: Column) -> Column:
        first = quota["first"] + offset
        return struct(
            quota["source"].alias("source"),
            first.alias("first"),
            num_blocks.alias("blocks"),
        )

    def make_child(low: str, high: str, quotas: Column) -> Column:
        nonempty_quotas = F.filter(quotas, lambda quota: quota["blocks"] > 0)
        return struct(
            col(low).alias("low"),
            col(high).alias("high"),
            nonempty_quotas.alias("quotas"),
        )

    node_seed = xxhash64(lit(seed), "low", "high")
    left_counts = _multivariate_hypergeometric(
        col("counts"),
        count_blocks("low", "high"),
        count_blocks("low", "middle"),
        node_seed,
    )
    left = zip_with(
        "quotas", "drawn", lambda quota, sampled: slice_quota(quota, lit(0), sampled)
    )
    right = zip_with(
        "quotas",
        "drawn",
        lambda quota, sampled: slice_quota(quota, sampled, quota["blocks"] - sampled),
    )
    return (
        nodes.select(
            "*",
            *named_columns(
                middle="(low + high + 1) DIV 2", counts=evaluate_once("quotas.blocks")
            ),
        )
        .withColumn("drawn", left_counts)
        .select(
            "total",
            inline(
                array(
                    make_child("low", "middle", left),
                    make_child("middle", "high", right),
                )
            ),
        )
        .where(size("quotas") > 0)
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split each ``source``'s quota of ``blocks`` into ranges: ``shard``, ``source``, ``first`` and ``blocks``.

    A source's ranges are disjoint and cover ``[0, quota)``. Each tree node stores one entry per source and no
    per-block state.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    root_quota = struct(
        "source",
        lit(0).cast("long").alias("first"),
        col("blocks").cast("long").alias("blocks"),
    )
    nodes = quotas.where("blocks > 0").agg(
        F.sum("blocks").alias("total"),
        lit(0).cast("long").alias("low"),
        lit(num_shards).cast("long").alias("high"),
        sort_array(collect_list(root_quota)).alias("quotas"),
    )
    for level in range((num_shards - 1).bit_length()):
        if level == PARALLEL_LEVEL:
            nodes = nodes.repartition(task_count(quotas.sparkSession), "low")
        nodes = _split_nodes(nodes, num_shards, seed)
    return nodes.select(col("low").cast("int").alias("shard"), inline("quotas"))
