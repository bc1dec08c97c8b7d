"""Chain traversal by pointer doubling: a chain of n edges takes about log2(n) joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.operators.skew import salted_join
from tallylake.storage import materialize


def resolve_roots(nodes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` whose chain of ``parent`` links ends in a null parent.

    Links are followed within each ``group_keys`` group. Nodes that lead to a missing parent or a cycle are omitted.
    """
    state = materialize(
        nodes.select(
            *group_keys,
            "node",
            *named_columns(
                target="coalesce(parent, node)",
                depth="if(parent IS NULL, 0L, 1L)",
                rooted="parent IS NULL",
            ),
        )
    )
    resolved_dfs = [state.where("rooted")]
    pending_df = state.where("NOT rooted")
    # If any pending node has a root, the one closest to its root is resolved in the next iteration.
    while not resolved_dfs[-1].isEmpty():
        ancestors = reduce(DataFrame.unionByName, resolved_dfs, pending_df).select(
            *group_keys,
            *named_columns(
                next_target="target",
                next_depth="depth",
                next_rooted="rooted",
                target="node",
            ),
        )
        state = materialize(
            salted_join(pending_df, ancestors, [*group_keys, "target"]).select(
                *group_keys,
                "node",
                *named_columns(
                    target="next_target",
                    depth="depth + next_depth",
                    rooted="next_rooted",
                ),
            )
        )
        resolved_dfs.append(state.where("rooted"))
        pending_df = state.where("NOT rooted")
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        *group_keys, "node", *named_columns(root="target"), "depth"
    )


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, including the start nodes.

    Each node may have at most one ``successor`` in ``edges``. Chains must be disjoint and acyclic.
    """
    visited_nodes = materialize(start_nodes.select("node"))
    pointers = materialize(edges.select("node", "successor"))
    while True:
        new_nodes = materialize(
            pointers.join(visited_nodes, "node", "semi").selectExpr("successor AS node")
        )
        if new_nodes.isEmpty():
            return visited_nodes
        visited_nodes = visited_nodes.unionByName(new_nodes)
        next_hops = pointers.selectExpr("node AS successor", "successor AS beyond")
        pointers = materialize(
            salted_join(pointers, next_hops, ["successor"]).selectExpr(
                "node", "beyond AS successor"
            )
        )
