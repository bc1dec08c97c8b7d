"""Weighted source mixing into shards that each approximate a random sample of the whole mixture.

Each source's documents are hashed into blocks. The blocks are reshuffled every epoch and sampled until the source's
target is reached, which determines its block quota. A splitting tree distributes the quotas across shards, each shard
gets a contiguous range of every source's sampled blocks, and rows are shuffled within the shard. Text data is only
moved in that last step.

Sizes are word counts, and null or empty texts have size zero. A null source is treated like any other source. Rows of
one source with the same id, including null, are included or excluded together. Texts are never truncated: a source
misses its target by at most half of one document. The result is deterministic for a given input and seed, regardless
of partitioning. Empty input produces an empty mixture.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallylake.llm.frames import left_join_as_struct, broadcast_if_small, text_or_empty
from tallylake.llm.id_ranges import shard_count
from tallylake.llm.splitting_tree import split_quotas
from tallylake.operators.skew import join_null_safe
from tallylake.storage import materialize

BLOCK_DOCUMENTS = 256
BYTES_PER_WORD = 6

# In a source's last sampled block, documents with more than this fraction of the block's words are packed first.
LARGE_DOCUMENT_FRACTION = 0.02


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    ``sizes`` has the ``doc_id``, ``source`` and ``size`` of every input row. ``sources`` has each ``source`` with its
    ``source_size``, ``weight`` and ``target``. ``rows`` has one copy of an input row for each time it is sampled, with
    its ``epoch`` and ``shard``; each shard is one partition, in shuffled order.
    """

    sizes: DataFrame
    sources: DataFrame
    rows: DataFrame


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def allocate_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate ``volume`` times the total words by ``weight``, capping each ``target`` at ``max_epochs * source_size``.

    Uses water-filling: a capped source's excess is redistributed to the others by weight. Sources reach their caps in
    order of capacity per unit weight. Each possible number of capped sources implies a level of words per unit weight,
    and the correct level is the maximum of these.
    """
    capacity = when(
        col("weight") > 0, col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    fill_window = Window.orderBy(try_divide(capacity, "weight"), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0.0),
        )

    remaining_words = volume * F.sum("source_size").over(global_window) - sum_preceding(
        capacity
    )
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding(
        col("weight")
    )
    allocation = coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    with_level = sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    return with_level.withColumn("target", least(capacity, allocation)).drop("level")


def _block(block_count: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), block_count)


def _sample_blocks(members: DataFrame, seed: int) -> DataFrame:
    """Sample blocks up to each source's target, with their ``epoch``, ``position`` and remaining budget (``room``).

    The running total over a source's n blocks is computed in about sqrt(n) buckets of sqrt(n) blocks, so no single
    task has to process the whole source.
    """
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    permuted = materialize(
        members.where("target > 0")
        .groupBy("source", "source_size", "target", "block_count", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", xxhash64(lit(seed), "source", "epoch", "block"))
        .withColumn("stretch", pmod("lot", ceil(sqrt("block_count"))))
    )

    def sum_preceding(
        value: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_cols = ["source", "epoch", "stretch"]
    offset_cols = [
        sum_preceding(name, bucket_cols[:1], bucket_cols[1:]).alias(f"{name}_before")
        for name in ("blocks", "words")
    ]
    offsets = (
        permuted.groupBy(*bucket_cols)
        .agg(count("*").alias("blocks"), F.sum("words").alias("words"))
        .select(*bucket_cols, *offset_cols)
    )
    position = col("blocks_before") + sum_preceding(
        lit(1), bucket_cols, ["lot", "block"]
    )
    remaining_words = (
        col("target")
        - col("words_before")
        - sum_preceding("words", bucket_cols, ["lot", "block"])
    )
    return (
        join_null_safe(permuted, offsets, bucket_cols)
        .select(
            "source",
            "block",
            "epoch",
            "words",
            position.alias("position"),
            remaining_words.alias("room"),
        )
        .where("room > 0")
    )


def _find_excluded_documents(
    members: DataFrame, sampled_blocks: DataFrame, seed: int
) -> DataFrame:
    """Return the id hashes (``left_out``) of the documents excluded from each source's last sampled block.

    Documents are included greedily if they fit the remaining word budget. The smallest skipped document is then also
    included if that brings the total closer to the target.
    """
    partial_blocks = broadcast_if_small(sampled_blocks.where("room < words"))
    priority = when(
        col("size") > LARGE_DOCUMENT_FRACTION * col("words"), -col("size")
    ).otherwise(0)
    candidate = struct(
        priority.alias("bulk"), xxhash64(lit(seed), "key").alias("lot"), "size", "key"
    )

    def make_state(budget: Column, skipped: Column) -> Column:
        return struct(budget.alias("room"), skipped.alias("skipped"))

    def pack_document(acc: Column, document: Column) -> Column:
        budget = acc["room"]
        skipped = acc["skipped"]
        size = document["size"]
        entry = struct(size.alias("size"), document["key"].alias("key"))
        return when(size <= budget, make_state(budget - size, skipped)).otherwise(
            make_state(budget, array_append(skipped, entry))
        )

    def finalize(acc: Column) -> Column:
        by_size = sort_array(acc["skipped"])
        return F.filter(
            by_size, lambda entry, rank: (rank > 0) | (entry["size"] >= 2 * acc["room"])
        )["key"]

    initial_state = make_state(
        col("room"), array().cast("array<struct<size: bigint, key: bigint>>")
    )
    return (
        join_null_safe(members, partial_blocks, ["source", "block"])
        .groupBy("source", "position", "words", "room", xxhash64("doc_id").alias("key"))
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "position", "room")
        .agg(sort_array(collect_list(candidate)).alias("documents"))
        .select(
            "source",
            "position",
            aggregate("documents", initial_state, pack_document, finalize).alias(
                "left_out"
            ),
        )
    )


def _assign_blocks_to_shards(members: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return ``source``, ``block``, ``epoch``, ``shard`` and ``left_out`` for every sampled block."""
    sampled_blocks = materialize(_sample_blocks(members, seed))
    shard_ranges = materialize(
        split_quotas(
            sampled_blocks.groupBy("source").agg(count("*").alias("blocks")),
            shards,
            seed,
        )
    )
    shard_positions = shard_ranges.repartition("shard").selectExpr(
        "source", "shard", "explode(sequence(first, first + blocks - 1)) AS position"
    )
    assignments = join_null_safe(
        sampled_blocks, shard_positions, ["source", "position"]
    )
    with_exclusions = join_null_safe(
        assignments,
        _find_excluded_documents(members, sampled_blocks, seed),
        ["source", "position"],
        "left",
    )
    return materialize(
        with_exclusions.select("source", "block", "epoch", "shard", "left_out")
    )


def _select_sampled_documents(
    docs: DataFrame, sources: DataFrame, assignments: DataFrame, shards: int, seed: int
) -> DataFrame:
    joined, source_info_col = left_join_as_struct(
        docs, sources.select("source", "block_count"), {"source": col("source")}
    )
    join_keys = {
        "source": col("source"),
        "block": _block(col(source_info_col)["block_count"], seed),
    }
    joined, assignment_col = left_join_as_struct(
        joined, assignments, join_keys, F.size("left_out")
    )
    is_excluded = coalesce(
        array_contains(col(assignment_col)["left_out"], xxhash64("doc_id")), lit(False)
    )
    return (
        joined.where(col(assignment_col).isNotNull() & ~is_excluded)
        .withColumns(
            {
                "epoch": col(assignment_col)["epoch"],
                "shard": col(assignment_col)["shard"],
            }
        )
        .drop(source_info_col, assignment_col)
        .repartitionById(shards, "shard")
        .sortWithinPartitions(xxhash64("epoch", "doc_id", "source", lit(seed)))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    shards: int | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> Mixture:
    """Sample documents by ``source`` to ``volume`` times the input word count, using each at most ``max_epochs`` times.

    ``weights`` has ``source`` and ``weight`` columns. Multiple weights for a source are summed, and sources without a
    positive weight are excluded. By default, the number of shards is derived from the size of the mixture.
    """
    if volume < 0 or max_epochs < 1 or block_documents < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs and block_documents must be at least 1"
        )
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    source_stats = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / block_documents).alias("block_count"),
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted = join_null_safe(source_stats, weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    sources = materialize(allocate_targets(weighted, volume, max_epochs))
    if shards is None:
        shards = shard_count(
            BYTES_PER_WORD * (sources.agg(F.sum("target")).first()[0] or 0)
        )
    members = join_null_safe(sizes, broadcast_if_small(sources), ["source"])
    assignments = _assign_blocks_to_shards(
        members.withColumn("block", _block(col("block_count"), seed)), shards, seed
    )
    return Mixture(
        sizes,
        sources.drop("block_count"),
        _select_sampled_documents(docs, sources, assignments, shards, seed),
    )
