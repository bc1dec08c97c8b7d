"""Derive message states and queue metrics from sent, received, failed and completed events.

Computing message states takes one shuffle. A message skewed by unbounded retries is split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import hour_start, seconds_interval, seconds_between
from tallylake.operators.ordered import ROW_NUMBER, OrderedGroups, running_sum
from tallylake.operators.relational import latest, union_all
from tallylake.operators.skew import (
    top_n_per_group,
    broadcast_or_salted_join,
    measure_key_distribution,
)
from tallylake.storage import materialize

EVENT_COLUMNS = """
    event_id bigint, message_id bigint, queue_name string, event_type string, ts timestamp_ntz, priority int"""
EVENT_ORDER = ("ts", "event_id")
STATUSES = ("pending", "processing", "completed", "expired", "dead_letter")
WAIT_SECONDS = 300


@dataclass(frozen=True)
class QueuePolicy:
    max_retries: int = 3
    ttl_seconds: int = 3600
    visibility_seconds: int = 30
    max_size: int = 1000
    batch_size: int = 10
    list_size: int = 100


DEFAULT_POLICY = QueuePolicy()


def _select_event_metadata(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", "message_id", "queue_name", "event_type", "ts", "priority"
    )


def get_message_milestones(
    events: DataFrame, policy: QueuePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate a materialized event table and aggregate it to one row per message.

    ``queue_name``, ``priority`` and ``created_at`` come from the first sent event. ``dead_at`` is the time of the failure
    that exceeded the retry limit, ``received_at`` is the time of the last received event before completion, and
    ``in_process`` is true if the latest event is a received event.
    """

    def first_sent_expr(column: str) -> str:
        return f"max(if(event_type = 'sent' AND sent = 1, {column}, NULL))"

    running_counts = {
        event_type: running_sum(f"INT(event_type = '{event_type}')")
        for event_type in ("sent", "failed", "completed")
    }
    message_groups = OrderedGroups.of(
        _select_event_metadata(events), ["message_id"], EVENT_ORDER, distinct=True
    )
    return (
        message_groups.scan(position=ROW_NUMBER, **running_counts)
        .rows.groupBy("message_id")
        .agg(
            *named_columns(
                queue_name=first_sent_expr("queue_name"),
                priority=first_sent_expr("priority"),
                created_at=first_sent_expr("ts"),
                received_at="max(if(event_type = 'received' AND completed = 0, ts, NULL))",
                completed_at="min(if(completed > 0, ts, NULL))",
                dead_at=f"min(if(failed > {policy.max_retries}, ts, NULL))",
                retry_count="max(failed)",
                first_event_at="min(ts)",
                last_event_at="max(ts)",
                in_process="max_by(event_type = 'received', position)",
            )
        )
    )


def get_message_states(
    events: DataFrame, policy: QueuePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the state of every sent message as of the latest event."""
    status_expr = f"""
        CASE
            WHEN completed_at IS NOT NULL THEN 'completed'
            WHEN dead_at IS NOT NULL THEN 'dead_letter'
            WHEN in_process THEN 'processing'
            WHEN created_at < now - {seconds_interval(policy.ttl_seconds)} THEN 'expired'
            ELSE 'pending'
        END"""
    return (
        get_message_milestones(events, policy)
        .where("created_at IS NOT NULL")
        .withColumn("now", latest(events, "ts"))
        .selectExpr(
            "message_id",
            "queue_name",
            "coalesce(priority, 0) AS priority",
            "created_at",
            f"{status_expr} AS status",
            "retry_count",
            "coalesce(completed_at, dead_at) AS finished_at",
            f"{seconds_between('received_at', 'completed_at')} AS processing_seconds",
            f"status = 'processing' AND last_event_at < now - {seconds_interval(policy.visibility_seconds)} AS overdue",
        )
    )


def statistics(messages: DataFrame, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Summarize each queue's message counts by status, retries, mean processing time and whether all work is done."""
    return messages.groupBy("queue_name").agg(
        *named_columns(
            total_messages="count(*)",
            **{status: f"count_if(status = '{status}')" for status in STATUSES},
            retries=f"sum(least(retry_count, {policy.max_retries}))",
            avg_processing_seconds="coalesce(avg(processing_seconds), 0)",
            last_processed="max(if(status = 'completed', finished_at, NULL))",
            all_done="pending + processing = 0",
        )
    )


def compute_processing_trend(messages: DataFrame) -> DataFrame:
    """Compute each queue's running count and mean processing time over completed messages with a known duration."""
    completed = messages.where("processing_seconds IS NOT NULL").select(
        "message_id", "queue_name", "finished_at", "processing_seconds"
    )
    running_totals = OrderedGroups.of(
        materialize(completed), ["queue_name"], ["finished_at", "message_id"]
    ).scan(processed=ROW_NUMBER, total=running_sum("processing_seconds"))
    return running_totals.rows.select(
        *completed.columns,
        "processed",
        *named_columns(running_avg_seconds="total / processed"),
    )


def get_completion_status(awaited: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the status (``unknown`` if never sent) and an ``is_done`` flag for each awaited ``message_id``."""
    joined = (
        awaited.select("message_id")
        .distinct()
        .join(messages, "message_id", "left")
        .fillna("unknown", ["status"])
    )
    return joined.select(
        "message_id",
        "status",
        *named_columns(is_done="status NOT IN ('pending', 'processing')"),
    )


def get_awaited_outcomes(
    awaited: DataFrame,
    messages: DataFrame,
    list_key: Sequence[str],
    timeout_seconds: float = WAIT_SECONDS,
) -> DataFrame:
    """Return each task's ``outcome`` as of the deadline of each task list that contains it.

    ``awaited`` has the ``list_key`` columns and ``message_id``. A list's timeout starts when its last task is created. A
    task is completed or failed if it finished by the deadline, unknown if it was never sent, and otherwise unfinished.
    """
    message_states = messages.select(
        "message_id", "status", "created_at", "finished_at"
    )
    tasks = materialize(
        awaited.select(*list_key, "message_id")
        .distinct()
        .join(message_states, "message_id", "left")
    )
    wait_starts = materialize(
        tasks.groupBy(*list_key).agg(*named_columns(wait_start="max(created_at)"))
    )
    outcome_expr = f"""
        CASE
            WHEN status IS NULL THEN 'unknown'
            WHEN coalesce(finished_at > wait_start + {seconds_interval(timeout_seconds)}, true) THEN 'unfinished'
            ELSE if(status = 'completed', 'completed', 'failed')
        END"""
    return broadcast_or_salted_join(tasks, wait_starts, list_key).select(
        *list_key,
        "message_id",
        "wait_start",
        "finished_at",
        *named_columns(outcome=outcome_expr),
    )


def summarize_list_completion(
    outcomes: DataFrame, list_key: Sequence[str], timeout_seconds: float = WAIT_SECONDS
) -> DataFrame:
    """Summarize on-time completion and wait time per list from ``get_awaited_outcomes``, excluding unknown tasks."""
    wait_seconds_expr = (
        f"greatest({seconds_between('max(wait_start)', 'max(finished_at)')}, 0)"
    )
    return outcomes.groupBy(*list_key).agg(
        *named_columns(
            tasks="count_if(outcome != 'unknown')",
            **{
                outcome: f"count_if(outcome = '{outcome}')"
                for outcome in ("completed", "failed", "unfinished")
            },
            all_done="unfinished = 0",
            waited_seconds=f"if(all_done, {wait_seconds_expr}, {literal(float(timeout_seconds))})",
        )
    )


def build_work_lists(
    messages: DataFrame, policy: QueuePolicy = DEFAULT_POLICY
) -> DataFrame:
    """List each queue's next batch by priority, latest dead letters and latest finished messages."""
    list_specs = {
        "next_batch": (
            ["pending"],
            [desc("priority"), "created_at", "message_id"],
            policy.batch_size,
        ),
        "dead_letters": (
            ["dead_letter"],
            [desc("finished_at"), desc("message_id")],
            policy.list_size,
        ),
        "history": (
            ["completed", "dead_letter"],
            [desc("created_at"), desc("message_id")],
            policy.list_size,
        ),
    }
    materialized = materialize(
        messages.select(
            "queue_name",
            "message_id",
            "priority",
            "created_at",
            "finished_at",
            "status",
        )
    )
    return union_all(
        top_n_per_group(
            materialized.where(col("status").isin(statuses)),
            ["queue_name"],
            order_by,
            limit,
        ).selectExpr(
            "queue_name",
            f"{literal(name)} AS list_name",
            "position AS list_position",
            "message_id",
            "priority",
            "created_at",
            "status",
        )
        for name, (statuses, order_by, limit) in list_specs.items()
    )


def compute_hourly_depth(
    events: DataFrame, policy: QueuePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each queue's hourly depth and count the messages sent while it was full. Retries are re-enqueued."""
    deduplicated = materialize(
        _select_event_metadata(events).drop("priority").distinct()
    )
    retries = top_n_per_group(
        deduplicated.where("event_type = 'failed'"),
        ["message_id"],
        EVENT_ORDER,
        policy.max_retries,
    )
    # Model each retry as a separate event right after its failure to avoid a join.
    depth_delta = (
        "CASE event_type WHEN 'sent' THEN 1 WHEN 'received' THEN -1 ELSE 0 END"
    )
    depth_changes = union_all(
        df.select(
            "queue_name",
            *EVENT_ORDER,
            *named_columns(change=delta, is_sent="event_type = 'sent'"),
        )
        for df, delta in ((deduplicated, depth_delta), (materialize(retries), "1"))
    )
    return (
        OrderedGroups.of(
            depth_changes,
            ["queue_name"],
            [*EVENT_ORDER, "change"],
            measure_key_distribution(deduplicated, ["queue_name"]),
        )
        .scan(depth=running_sum("change"))
        .rows.groupBy("queue_name", *named_columns(hour_start=hour_start("ts")))
        .agg(
            *named_columns(
                sent="count_if(is_sent)",
                peak_depth="max(depth)",
                closing_depth="max_by(depth, struct(ts, event_id, change))",
                overflow_sends=f"count_if(is_sent AND depth > {policy.max_size})",
            )
        )
    )
