"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Documents with the same shingle set are treated as exact duplicates and reduced to one representative text.
2. An LSH forest finds candidate texts that share a trie node. Candidates are grouped into bounded-size blocks by
   their minimum candidate id, so a cluster of near-duplicates usually forms a single block.
3. A tile is a pair of blocks that share a node, or a block paired with itself. A task verifies each tile exactly with
   one matrix product and returns link counts and a spanning forest. Pairs are never materialized as rows.
4. Tiles are verified starting from the longest matched prefix. The similarities found so far are used to estimate how
   many links are still missing, and the prefix is shortened until the target recall is reached.

A cluster larger than a block is split across many tiles without dropping any pairs. If that would produce too many
tiles, the optimizations in ``crowds`` first resolve the pairs that are clearly above or below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallylake.llm.batches import iter_sorted_groups
from tallylake.llm.components import connected_components
from tallylake.llm.crowds import (
    find_cliques,
    select_prefix_shingles,
    build_shingle_sets,
)
from tallylake.llm.frames import (
    left_join_as_struct,
    broadcast_if_small,
    fits_broadcast,
    materialize_result,
    valid_text,
)
from tallylake.llm.lsh_forest import (
    LshForestConfig,
    find_candidate_leaves,
    compute_signatures,
)
from tallylake.llm.shingles import count_shared_shingles
from tallylake.llm.sieve import split_by_bloom_filter
from tallylake.session import task_count
from tallylake.storage import materialize

BLOCK_TEXTS = 256

# A long text uses several block slots. In very large clusters, short texts share a slot to reduce the tile count.
SHINGLES_PER_BLOCK_SLOT = 2048
DENSE_NODE_TEXTS_PER_BLOCK_SLOT = 4

# Verifying tiles is cheaper than counting shingles as long as no node exceeds this many blocks. Once one does, every
# node larger than one block is treated as dense.
CROWD_BLOCKS = 16

RESULT_BATCH_TILES = 1000


def _join_texts(
    selected: DataFrame, texts: DataFrame, entries: Column | None = None
) -> DataFrame:
    """Join ``text`` onto a materialized DataFrame that has one row per ``id``."""
    if fits_broadcast(selected, entries):
        selected = broadcast(selected)
    else:
        texts, _ = split_by_bloom_filter(
            texts, selected, {"id": col("doc_id")}, "sieve"
        )
    passthrough_cols = [name for name in selected.columns if name != "id"]
    joined = texts.join(selected, col("doc_id") == col("id"))
    return (
        joined.groupBy("id")
        .agg(F.min(struct("text", *passthrough_cols)).alias("first"))
        .select("id", "first.*")
    )


def _summarize_roots(leaves: DataFrame) -> DataFrame:
    """Return the minimum id (``leader``) and text count (``texts``) for each shared shortest prefix."""
    roots = leaves.groupBy(col("path")[0].alias("root")).agg(
        F.min("id").alias("leader"), count("*").alias("texts")
    )
    return materialize(roots.where("texts > 1"))


def _find_min_candidate_ids(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum ``id`` among each text and its candidates as ``home``."""
    leaves_with_roots = leaves.join(roots, col("path")[0] == col("root"))
    return leaves_with_roots.groupBy("id").agg(F.min("leader").alias("home"))


def _build_candidate_groups(
    leaves: DataFrame, texts: DataFrame, forest: LshForestConfig, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with dense nodes regrouped, and each text's ``home`` and nullable ``clique``."""
    roots = _summarize_roots(leaves)
    if roots.where(col("texts") > CROWD_BLOCKS * block_texts).isEmpty():
        return leaves, _find_min_candidate_ids(leaves, roots).withColumn(
            "clique", lit(None).cast("long")
        )
    dense_roots = broadcast_if_small(roots.where(col("texts") > block_texts))
    matches_root = col("path")[0] == col("root")
    dense_ids = materialize(
        leaves.join(dense_roots, matches_root, "semi").select("id").distinct()
    )
    shingle_sets = build_shingle_sets(
        _join_texts(dense_ids, texts), forest.shingle_words
    )
    path = array(
        *(
            xxhash64("shingle", lit(d))
            for d in range(forest.shortest_prefix, forest.depth + 1)
        )
    )
    regrouped = select_prefix_shingles(shingle_sets, forest.threshold).select(
        "id", path.alias("path")
    )
    leaves = materialize(
        leaves.join(dense_roots, matches_root, "anti").union(regrouped)
    )
    groups = materialize(_find_min_candidate_ids(leaves, _summarize_roots(leaves)))
    # Follow ``home`` one more hop to merge a cluster that was split by a candidate from outside it.
    clusters = materialize(
        groups.join(dense_ids, "id")
        .join(groups.toDF("home", "family"), "home")
        .select("id", "family")
    )
    return leaves, groups.join(
        find_cliques(shingle_sets, clusters, forest.threshold), "id", "left"
    )


def _blocks(groups: DataFrame, distinct: DataFrame, block_texts: int) -> DataFrame:
    """Return each text's ``id``, ``copies``, ``clique`` and ``block``. A group's blocks are numbered consecutively."""
    first_block = shiftrightunsigned(xxhash64("home", "clique"), 2)
    members = materialize(
        groups.join(distinct.select("id", "copies", "shingles"), "id").withColumn(
            "first", first_block
        )
    )

    def count_blocks(min_slots: float) -> Column:
        return ceil(
            F.sum(greatest(col("shingles") / SHINGLES_PER_BLOCK_SLOT, lit(min_slots)))
            / block_texts
        )

    num_blocks = greatest(
        least(count_blocks(1), lit(CROWD_BLOCKS)),
        count_blocks(1 / DENSE_NODE_TEXTS_PER_BLOCK_SLOT),
    )
    split_groups = (
        members.groupBy("first").agg(num_blocks.alias("parts")).where("parts > 1")
    )
    block = col("first") + pmod(xxhash64("id"), coalesce("parts", lit(1)))
    return members.join(split_groups, "first", "left").select(
        "id", "copies", "clique", block.alias("block")
    )


def _repartition_by_tile(assignments: DataFrame) -> DataFrame:
    """Add the ``tile`` for ``block`` and ``other`` and repartition by ``task``, spreading a cluster over all tasks."""
    num_tasks = task_count(assignments.sparkSession)
    low = least("block", "other")
    high = greatest("block", "other")
    task = (low + math.isqrt(num_tasks) * ((high - low) % num_tasks)) % num_tasks
    tiled = assignments.withColumns(
        {"tile": concat_ws(" ", low, high), "task": task.cast("int")}
    )
    return tiled.repartitionById(num_tasks, "task")


def _assign_comparison_blocks(
    leaves: DataFrame, blocks: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return ``id``, ``copies``, ``block`` and ``visits``: each ``other`` block to compare with, and its ``depth``.

    A tile's depth is the longest prefix matched between its two blocks, so each tile is verified once and in full.
    Blocks in the same clique are not compared.
    """
    depths = range(forest.depth, forest.shortest_prefix - 1, -1)
    members = (
        leaves.join(broadcast_if_small(blocks), "id")
        .select(
            "id", "copies", "block", "clique", posexplode("path").alias("step", "node")
        )
        .withColumn("depth", forest.shortest_prefix + col("step"))
    )
    nodes = members.groupBy("node", col("clique").alias("theirs")).agg(
        sort_array(collect_set("block")).alias("present"), count("*").alias("texts")
    )
    blocks_by_depth = [
        array_distinct(flatten(collect_set(when(col("depth") == d, col("present")))))
        for d in depths
    ]
    match_depth = coalesce(
        *(when(array_contains(f"met_{d}", col("other")), d) for d in depths)
    )
    assignments = (
        members.join(nodes, "node")
        .where("NOT clique <=> theirs OR clique IS NULL AND texts > 1")
        .groupBy("id", "copies", "block")
        .agg(
            *(
                candidate_blocks.alias(f"met_{d}")
                for d, candidate_blocks in zip(depths, blocks_by_depth)
            )
        )
        .withColumn("other", explode(f"met_{forest.shortest_prefix}"))
        .select("id", "copies", "block", "other", match_depth.alias("matched"))
    )
    tile_window = Window.partitionBy("task", "tile")
    return (
        _repartition_by_tile(assignments)
        .withColumns(
            {
                "depth": F.max("matched").over(tile_window),
                "texts": count("*").over(tile_window),
            }
        )
        .where("texts > 1")
        .groupBy("id", "copies", "block")
        .agg(collect_list(struct("other", "depth")).alias("visits"))
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def _verify_tile(tile: pa.RecordBatch, forest: LshForestConfig) -> pa.RecordBatch:
    """Compute exact similarities within a tile and return one row per linked text.

    Each row has ``id``, ``links``, the minimum link similarity (``weakest``) and the minimum connected id (``anchor``).
    """
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    intersections = count_shared_shingles(tile["text"], forest.shingle_words)
    sizes = intersections.diagonal()
    similarity = intersections / (sizes[:, None] + sizes - intersections)
    # Pairs within a block are counted only in the tile that pairs the block with itself.
    adjacency = (similarity >= forest.threshold) & (
        tile["other"].to_numpy()[:, None] == block
    )
    np.fill_diagonal(adjacency, False)
    has_links = adjacency.any(axis=1)
    columns = {
        "id": ids,
        "links": adjacency @ copies,
        "weakest": np.where(adjacency, similarity, 1).min(axis=1),
        "anchor": ids[_label_components(adjacency)],
    }
    return pa.record_batch(
        {name: values[has_links] for name, values in columns.items()}
    )


def _verify_tiles(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = []
    for tile in iter_sorted_groups(batches, "tile"):
        results.append(_verify_tile(tile, forest))
        if len(results) == RESULT_BATCH_TILES:
            yield pa.concat_batches(results)
            results = []
    if results:
        yield pa.concat_batches(results)


def _links(visitors: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Verify tiles at decreasing depths until the estimated recall reaches the target."""
    assignments = visitors.select("id", "copies", "block", "text", inline("visits"))
    tile_depths = [
        depth for (depth,) in assignments.select("depth").distinct().collect()
    ]

    def verify_depth_range(min_depth: int, max_depth: int) -> DataFrame:
        return materialize(
            _repartition_by_tile(
                assignments.where(col("depth").between(min_depth, max_depth))
            )
            .sortWithinPartitions("tile", "id")
            .mapInArrow(
                partial(_verify_tiles, forest),
                "id bigint, links bigint, weakest double, anchor bigint",
            )
        )

    searched_depth = forest.depth
    links = verify_depth_range(searched_depth, searched_depth)
    while any(depth < searched_depth for depth in tile_depths):
        # Count each text once, at its minimum similarity, so one large cluster cannot mask missed links in others.
        min_similarities = links.groupBy("id").agg(
            (floor(F.min("weakest") * 1000) / 1000).alias("similarity")
        )
        next_depth = forest.needed_depth(
            dict(min_similarities.groupBy("similarity").count().collect()),
            searched_depth,
        )
        if next_depth == searched_depth:
            break
        links, searched_depth = (
            links.union(verify_depth_range(next_depth, searched_depth - 1)),
            next_depth,
        )
    return links


def _compute_clique_links(blocks: DataFrame) -> DataFrame:
    clique_members = blocks.where("clique IS NOT NULL")
    totals = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("documents"), F.min("id").alias("anchor")
    )
    return clique_members.join(totals, "clique").selectExpr(
        "id", "documents - copies AS links", "anchor"
    )


def _compute_classes(
    docs: DataFrame, forest: LshForestConfig, block_texts: int
) -> DataFrame:
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), valid_text().alias("text")
    )
    signatures = materialize(compute_signatures(texts, forest))
    duplicate_groups = materialize(
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    members = signatures.join(
        broadcast_if_small(duplicate_groups), "digest", "left"
    ).withColumns(
        {"id": coalesce("id", "doc_id"), "copies": coalesce("copies", lit(1))}
    )
    distinct = members.where("doc_id = id")
    leaves = materialize(
        find_candidate_leaves(distinct.select("id", "signature"), forest)
    )
    leaves, groups = _build_candidate_groups(leaves, texts, forest, block_texts)
    blocks = materialize(_blocks(groups, distinct.dropDuplicates(["id"]), block_texts))
    candidates = materialize(
        _join_texts(
            materialize(_assign_comparison_blocks(leaves, blocks, forest)),
            texts,
            size("visits"),
        )
    )
    links = (
        _links(candidates, forest).drop("weakest").union(_compute_clique_links(blocks))
    )
    link_totals = materialize(
        links.groupBy("id").agg(
            F.sum("links").alias("links"), F.min("anchor").alias("node")
        )
    )
    link_totals = broadcast_if_small(link_totals)
    components = connected_components(
        links.select("id", "anchor").join(link_totals, "id").select("anchor", "node")
    )
    return (
        members.join(link_totals, "id", "left")
        .withColumn("node", coalesce("node", "id"))
        .join(broadcast_if_small(components), "node", "left")
        .select(
            "doc_id",
            coalesce("component", "node").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )


def jaccard_classes(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row with a non-null id. Other columns are ignored.

    Two rows are linked if the similarity of their full texts is at least the forest's threshold. ``n_links`` is the
    number of linked rows, including exact duplicates and repeated rows. ``class_id`` is the minimum id in the row's
    connected component. Null, empty and blank texts are duplicates of each other. An id should identify one text; if
    it has several, the first in sort order is verified. Empty input returns no rows.
    """
    if block_texts < 1:
        raise ValueError("A block holds at least one text")
    return materialize_result(
        docs.sparkSession, lambda: _compute_classes(docs, forest, block_texts)
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep one row per class, the one with the minimum id, with all its columns. Rows with a null id are all kept."""
    dedup_decisions = materialize(
        jaccard_classes(docs, forest, block_texts)
        .where("n_links > 0")
        .groupBy("doc_id")
        .agg(
            F.max(col("class_id") == col("doc_id")).alias("stays"),
            count("*").alias("rows"),
        )
        .where("NOT stays OR rows > 1")
    )
    joined, decision_col = left_join_as_struct(
        docs, dedup_decisions, {"doc_id": col("doc_id")}
    )
    deduplicated = joined.where(col(decision_col).isNull())
    if not dedup_decisions.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.where(col(decision_col)["stays"]).dropDuplicates(["doc_id"])
        )
    return deduplicated.drop(decision_col)
