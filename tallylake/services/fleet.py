"""Worker fleet health metrics and request load balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.functions.times import minute_start
from tallylake.operators.ordered import ROW_NUMBER, OrderedGroups, running_sum
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.storage import materialize

HIGH_UTILIZATION = 0.8
LOW_UTILIZATION = 0.2

_SLOTS_PER_ROW = 4096


def _get_latest_checks(
    checks_df: DataFrame, group_keys: list[str], columns: str
) -> DataFrame:
    return (
        checks_df.groupBy(*group_keys)
        .agg(*named_columns(last=f"max(struct(ts, check_id, {columns}))"))
        .select(*group_keys, "last.*")
    )


def summarize_by_minute(checks_df: DataFrame) -> DataFrame:
    """Aggregate status, load, resource usage and utilization by minute and worker type.

    Uses each worker's latest health check in that minute.
    """
    latest_df = _get_latest_checks(
        checks_df.select("*", *named_columns(minute_start=minute_start("ts"))),
        ["minute_start", "worker_id"],
        "worker_type, status, current_tasks, cpu_usage, memory_usage, uptime_seconds",
    )
    return latest_df.groupBy("minute_start", "worker_type").agg(
        *named_columns(
            workers="count(*)",
            **{
                status: f"count_if(status = '{status}')"
                for status in ("healthy", "busy", "unhealthy")
            },
            running_tasks="sum(current_tasks)",
            avg_cpu="avg(cpu_usage)",
            avg_memory="avg(memory_usage)",
            avg_uptime="avg(uptime_seconds)",
            utilization="busy / greatest(healthy, 1)",
            pressure=f"""
                CASE
                    WHEN utilization > {HIGH_UTILIZATION}D THEN 'high'
                    WHEN utilization < {LOW_UTILIZATION}D THEN 'low'
                    ELSE 'normal'
                END""",
        )
    )


def assign_requests(requests_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Assign each request one worker by weighted round-robin and a sticky worker by client ID hash.

    A worker is eligible if its latest health check is healthy and has a positive weight. Each gets as many
    consecutive slots as its weight, and requests cycle through the slots in arrival order.
    """
    eligible_df = _get_latest_checks(checks_df, ["worker_id"], "status, weight").where(
        "status = 'healthy' AND weight > 0"
    )
    workers = OrderedGroups.of(
        materialize(eligible_df.select("worker_id", "weight")), [], ["worker_id"]
    )
    workers = materialize(
        workers.scan(position=ROW_NUMBER, slots_through=running_sum("weight")).rows
    )
    worker_count, slot_count = workers.agg(
        *named_columns(targets="count(*)", slots="sum(weight)")
    ).first()
    if not worker_count:
        return requests_df.select(
            "request_id",
            "client_id",
            *named_columns(
                weighted_worker="BIGINT(NULL)", sticky_worker="BIGINT(NULL)"
            ),
        )

    # Slots beyond the request count are never used, so cap the slot table at that size regardless of the weights.
    # Explode in two stages so that a very large weight does not produce an oversized array.
    last_slot_sql = f"least(slots_through, {requests_df.count()}) - 1"
    chunk_slots_sql = f"sequence(part, least(part + {_SLOTS_PER_ROW - 1}, last))"
    slots_df = (
        workers.select(
            "worker_id",
            *named_columns(first="slots_through - weight", last=last_slot_sql),
        )
        .where("first <= last")
        .select(
            "worker_id",
            "last",
            *named_columns(part=f"explode(sequence(first, last, {_SLOTS_PER_ROW}))"),
        )
        .select(
            *named_columns(
                weighted_worker="worker_id", slot=f"explode({chunk_slots_sql})"
            )
        )
    )
    ordered_requests = OrderedGroups.of(
        requests_df.select("request_id", "client_id", "ts"), [], ["ts", "request_id"]
    )
    keyed_requests_df = ordered_requests.scan(number=ROW_NUMBER).rows.select(
        "request_id",
        "client_id",
        *named_columns(
            slot=f"(number - 1) % {slot_count}",
            position=f"if(client_id IS NULL, NULL, pmod(xxhash64(client_id), {worker_count}) + 1)",
        ),
    )
    assigned_df = broadcast_or_salted_join(keyed_requests_df, slots_df, ["slot"])
    sticky_workers_df = workers.selectExpr("position", "worker_id AS sticky_worker")
    return broadcast_or_salted_join(
        assigned_df, sticky_workers_df, ["position"], "left"
    ).drop("slot", "position")
