"""Trace summaries and call trees built from spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.functions.times import seconds_between
from tallylake.operators.chains import resolve_roots
from tallylake.operators.relational import latest
from tallylake.operators.skew import (
    LARGE_BLOCK_ROWS,
    apply_in_buckets,
    join_null_safe,
    measure_key_distribution,
    salted_join,
)
from tallylake.storage import materialize

_CALL_TREE_SCHEMA = "span_id bigint, trace_id bigint, parent_service string, child_count bigint, root_span_id bigint, depth int"


def summarize_traces(spans: DataFrame) -> DataFrame:
    """Summarize each trace's spans, duration, services and errors; flag those starting within an hour of the latest span."""
    distinct_spans = spans.select(
        "span_id",
        "trace_id",
        "service_name",
        "start_time",
        "end_time",
        *named_columns(
            failed="tags['status'] = 'error'",
            errors="array_size(filter(logs, entry -> entry.level = 'error'))",
        ),
    ).distinct()
    traces = distinct_spans.groupBy("trace_id").agg(
        *named_columns(
            span_count="count(*)",
            open_spans="count_if(end_time IS NULL)",
            started_at="min(start_time)",
            total_duration=f"max(coalesce({seconds_between('start_time', 'end_time')}, 0))",
            services="sort_array(collect_set(service_name))",
            error_spans="count_if(failed)",
            error_logs="coalesce(sum(errors), 0)",
        )
    )
    return traces.withColumn("now", latest(spans, "start_time")).select(
        *traces.columns,
        *named_columns(in_last_hour="started_at >= now - INTERVAL '1' HOUR"),
    )


def build_call_trees(spans: DataFrame) -> DataFrame:
    """Return each span's parent service, child count, root and depth; the last two are null for orphans and cycles.

    Traces that fit in one task are resolved in memory after a single shuffle. Larger traces are resolved with joins.
    """
    distinct_spans = materialize(
        spans.select("span_id", "trace_id", "parent_span_id", "service_name").distinct()
    )
    distribution = measure_key_distribution(
        distinct_spans, ["trace_id"], LARGE_BLOCK_ROWS
    )
    if distribution.hot_keys is None:
        return apply_in_buckets(
            distinct_spans,
            ["trace_id"],
            distribution.blocks,
            _resolve_in_task,
            _CALL_TREE_SCHEMA,
        )
    small_df, large_df = (
        join_null_safe(distinct_spans, distribution.hot_keys, ["trace_id"], how)
        for how in ("anti", "semi")
    )
    resolved_df = apply_in_buckets(
        small_df, ["trace_id"], distribution.blocks, _resolve_in_task, _CALL_TREE_SCHEMA
    )
    return resolved_df.unionByName(_resolve_by_joins(large_df))


def _resolve_in_task(spans: pa.Table) -> pa.Table:
    row_idx = np.arange(spans.num_rows)
    trace_ids = spans["trace_id"].to_numpy()
    parent_idx = (
        pc.index_in(spans["parent_span_id"], spans["span_id"]).fill_null(-1).to_numpy()
    )
    has_parent = (parent_idx >= 0) & (trace_ids[parent_idx] == trace_ids)
    ancestor_idx = np.where(has_parent, parent_idx, row_idx)
    depth = has_parent.astype(np.int32)
    for _ in range(spans.num_rows.bit_length()):
        ancestor_idx, depth = ancestor_idx[ancestor_idx], depth + depth[ancestor_idx]
    is_unresolved = spans["parent_span_id"].is_valid().to_numpy()[ancestor_idx]
    return pa.table(
        {
            "span_id": spans["span_id"],
            "trace_id": spans["trace_id"],
            "parent_service": spans["service_name"].take(
                pa.array(parent_idx, mask=~has_parent)
            ),
            "child_count": np.bincount(
                parent_idx[has_parent], minlength=spans.num_rows
            ),
            "root_span_id": spans["span_id"].take(
                pa.array(ancestor_idx, mask=is_unresolved)
            ),
            "depth": pa.array(depth, mask=is_unresolved),
        }
    )


def _resolve_by_joins(spans: DataFrame) -> DataFrame:
    span_key = ["trace_id", "span_id"]
    parent_key = ["trace_id", "parent_span_id"]
    parents = spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service_name AS parent_service"
    )
    child_counts = spans.groupBy(*parent_key).count().toDF(*span_key, "child_count")
    roots = resolve_roots(
        spans.selectExpr("trace_id", "span_id AS node", "parent_span_id AS parent"),
        ["trace_id"],
    )
    return (
        salted_join(spans, parents, parent_key, "left")
        .join(child_counts, span_key, "left")
        .join(roots.toDF(*span_key, "root_span_id", "depth"), span_key, "left")
        .select(
            *span_key,
            "parent_service",
            "root_span_id",
            *named_columns(child_count="nvl(child_count, 0)", depth="INT(depth)"),
        )
    )
