"""Model lineage: transitive dependency counts for impact analysis, and topological build order.

A build's entire dependency graph is in a single row, its manifest. Computing the transitive closure with self-joins
would produce a row for every connected pair of models just to count them. Instead, each graph is condensed once into
strongly connected components, and each component gets a bitset of reachable models. Large builds are split across
tasks by bitset slice. Each task receives only integer edges, and Spark sums the per-slice counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.builds.artifacts import parse_build_artifacts
from tallylake.functions.json_values import object_at, string_at, strings_at
from tallylake.functions.sql import named_columns, evaluate_once
from tallylake.session import task_count
from tallylake.storage import materialize

MODELS_PER_SLICE = 4096

# Each model's component ID and the edges between components. IDs are in topological order (parents first).
_CONDENSED_GRAPH_SCHEMA = """
    build_id string, models array<struct<node_id: string, in_cycle: boolean, build_level: int>>,
    component array<int>, parent array<int>, child array<int>"""
_SLICE_COUNTS_SCHEMA = (
    "build_id string, number bigint, upstream bigint, downstream bigint"
)

Graph = Sequence[Sequence[int]]


def _depth_first_search(graph: Graph, roots: Iterable[int]) -> Iterator[list[int]]:
    """For each unvisited root, yield the unvisited nodes reachable from it, in post-order."""
    visited: set[int] = set()
    for root in (root for root in roots if root not in visited):
        visited.add(root)
        postorder, stack = [], [(root, iter(graph[root]))]
        while stack:
            node = next(
                (target for target in stack[-1][1] if target not in visited), None
            )
            if node is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(node)
                stack.append((node, iter(graph[node])))
        yield postorder


def _build_adjacency_list(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> Graph:
    order = np.argsort(sources)
    offsets = np.searchsorted(sources[order], np.arange(num_nodes + 1))
    return pa.LargeListArray.from_arrays(offsets, targets[order]).to_pylist()


def _strongly_connected_components(
    parent: np.ndarray, child: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's strongly connected component ID, numbered in topological order (Kosaraju's algorithm)."""
    postorder = list(
        chain.from_iterable(
            _depth_first_search(
                _build_adjacency_list(parent, child, num_nodes), range(num_nodes)
            )
        )
    )
    members = list(
        _depth_first_search(
            _build_adjacency_list(child, parent, num_nodes), reversed(postorder)
        )
    )
    component = np.empty(num_nodes, np.int32)
    component[list(chain.from_iterable(members))] = np.repeat(
        np.arange(len(members)), list(map(len, members))
    )
    return component


def _condense(models: pa.StructArray) -> dict[str, pa.Array | np.ndarray]:
    node_ids = models.field("node_id")
    depends_on = models.field("depends_on")
    parent = pc.index_in(depends_on.flatten(), node_ids).fill_null(-1).to_numpy()
    child = np.repeat(np.arange(len(models)), depends_on.value_lengths())
    parent, child = parent[parent >= 0], child[parent >= 0]
    component = _strongly_connected_components(parent, child, len(models))
    parent, child = np.unique([component[parent], component[child]], axis=1)
    in_cycle = np.isin(np.arange(component.max() + 1), child[parent == child])
    parent, child = parent[parent != child], child[parent != child]
    component_levels = np.where(in_cycle, np.inf, 0).tolist()
    for parent_id, child_id in zip(parent.tolist(), child.tolist()):
        component_levels[child_id] = max(
            component_levels[child_id], component_levels[parent_id] + 1
        )
    model_levels = np.array(component_levels)[component]
    fields = [
        node_ids,
        pa.array(in_cycle[component]),
        pa.array(model_levels, mask=np.isinf(model_levels)).cast(pa.int32()),
    ]
    model_structs = pa.StructArray.from_arrays(
        fields, ["node_id", "in_cycle", "build_level"]
    )
    return {
        "models": model_structs,
        "component": component,
        "parent": parent,
        "child": child,
    }


def _condense_builds(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for build_id, models in zip(*batch.columns):
            graph = _condense(models.values)
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in graph.items()
            }
            yield pa.record_batch(
                {"build_id": [build_id.as_py()], **list_columns}
            ).cast(schema)


def _count_reachable(
    initial_bitsets: Sequence[int], sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Propagate bitsets along the edges and count each component's set bits. Edges must be in topological order."""
    bitsets = list(initial_bitsets)
    for source, target in zip(sources.tolist(), targets.tolist()):
        bitsets[target] |= bitsets[source]
    return np.array(list(map(int.bit_count, bitsets)))


def _count_lineage_by_slice(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each model's upstream and downstream models per slice, excluding itself. Omit rows where both are zero."""
    for batch in batches:
        for build_id, slice_start, *graph in zip(*batch.columns):
            component, parent, child = (ids.values.to_numpy() for ids in graph)
            in_slice = np.arange(len(component)) // size == slice_start.as_py() // size
            initial_bitsets = [0] * (component.max() + 1)
            for bit, component_id in enumerate(component[in_slice].tolist()):
                initial_bitsets[component_id] |= 1 << bit
            upstream = (
                _count_reachable(initial_bitsets, parent, child)[component] - in_slice
            )
            downstream = (
                _count_reachable(initial_bitsets, child[::-1], parent[::-1])[component]
                - in_slice
            )
            nonzero_idx = np.flatnonzero(upstream | downstream)
            columns = [
                pa.repeat(build_id, len(nonzero_idx)),
                nonzero_idx,
                upstream[nonzero_idx],
                downstream[nonzero_idx],
            ]
            yield pa.record_batch(
                columns, ["build_id", "number", "upstream", "downstream"]
            )


def trace_lineage(
    files_df: DataFrame, models_per_slice: int = MODELS_PER_SLICE
) -> DataFrame:
    """Return transitive upstream and downstream counts, a cycle flag and the build level for each build and model."""
    models_expr = f"""
        transform(
            filter(
                map_entries({object_at("document", ".nodes")}),
                node -> {string_at("node.value", ".resource_type")} = 'model'),
            node -> struct(node.key AS node_id, {strings_at("node.value", ".depends_on.nodes")} AS depends_on))"""
    num_partitions = task_count(files_df.sparkSession)
    graphs_df = materialize(
        parse_build_artifacts(files_df, "manifest")
        .select("build_id", *named_columns(models=evaluate_once(models_expr)))
        .where("size(models) > 0")
        .repartition(num_partitions, "build_id")
        .mapInArrow(
            partial(
                _condense_builds,
                to_arrow_schema(StructType.fromDDL(_CONDENSED_GRAPH_SCHEMA)),
            ),
            _CONDENSED_GRAPH_SCHEMA,
        )
    )
    slice_starts = named_columns(
        first=f"explode(sequence(0, size(component) - 1, {models_per_slice}))"
    )
    counts_df = (
        graphs_df.select("build_id", *slice_starts, "component", "parent", "child")
        .repartition(num_partitions, "build_id", "first")
        .mapInArrow(
            partial(_count_lineage_by_slice, models_per_slice), _SLICE_COUNTS_SCHEMA
        )
        .groupBy("build_id", "number")
        .agg(
            *named_columns(
                upstream_models="sum(upstream)", downstream_models="sum(downstream)"
            )
        )
    )
    return (
        graphs_df.selectExpr("build_id", "posexplode(models) AS (number, model)")
        .join(counts_df, ["build_id", "number"], "left")
        .fillna(0, ["upstream_models", "downstream_models"])
        .select(
            "build_id",
            "model.node_id",
            "upstream_models",
            "downstream_models",
            "model.in_cycle",
            "model.build_level",
        )
    )
