"""Worker health and timeouts derived from the heartbeat stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import hour_start, seconds_interval
from tallylake.operators.ordered import OrderedGroups, following
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.services.health import CHECK_ORDER, TIMEOUT_SECONDS, get_current_health
from tallylake.sources.versioned import id_range
from tallylake.storage import materialize
from tallylake.streaming.history import StreamHistory, get_min_timestamp
from tallylake.streaming.maintained import ReplayedTable, daily_partition

STATE_RETENTION_HOURS = 48


class WorkerHealth(ReplayedTable):
    """Each worker's health state.

    Each row also retains end-of-hour state snapshots for the worker's last ``STATE_RETENTION_HOURS`` active hours, so
    a late check is replayed from its own hour. A check older than that triggers a replay from the worker's first hour.
    """

    history_columns = (
        "check_id bigint, worker_id bigint, ts timestamp_ntz, passed boolean"
    )
    columns = """
        worker_id bigint, is_healthy boolean, failures bigint, last_check timestamp_ntz, times_unhealthy bigint,
        first_hour timestamp_ntz,
        hours array<struct<last_check: timestamp_ntz, is_healthy: boolean, failures: bigint, turns: bigint>>"""
    keys = ("worker_id",)
    partition = id_range("worker_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("passed IS NOT NULL")

    def compute(self, history: StreamHistory) -> DataFrame:
        return self._states(
            self._hourly(history.arrived, "0L"), "replayed", "turns", "replayed_from"
        )

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        earliest_new_df = history.arrived.groupBy("worker_id").agg(
            *named_columns(since=hour_start("min(ts)"))
        )
        retracted_transitions = "aggregate(stored.hours, 0L, (turns, hour) -> turns + if(hour.last_check < since, 0, hour.turns))"
        replay_cols = named_columns(
            kept="coalesce(filter(stored.hours, hour -> hour.last_check < since), array())",
            kept_turns=f"if(size(kept) = 0, 0, stored.times_unhealthy - {retracted_transitions})",
            replay_from="if(size(kept) = 0, least(since, stored.first_hour), since)",
        )
        workers_df = materialize(
            self.table.with_stored(earliest_new_df).select("*", *replay_cols)
        )
        replay_starts_df = workers_df.select(
            "worker_id",
            "replay_from",
            *named_columns(carried="coalesce(array_max(kept).failures, 0)"),
        )
        replayed_df = self._hourly(
            history.replay(replay_starts_df, ["worker_id"]), "carried"
        ).join(workers_df, "worker_id")
        states_df = self._states(
            replayed_df,
            "kept || replayed",
            "kept_turns + turns",
            "least(since, stored.first_hour)",
        )
        return workers_df.where("stored IS NOT NULL").select("stored.*"), states_df

    def result(self) -> DataFrame:
        return super().result().drop("first_hour", "hours")

    @staticmethod
    def _hourly(checks_df: DataFrame, initial_failures_expr: str) -> DataFrame:
        recency_rank = "row_number() OVER (PARTITION BY worker_id ORDER BY hour DESC)"
        hourly_df = get_current_health(
            checks_df, start=initial_failures_expr, hourly=True
        ).select("*", *named_columns(age=recency_rank))
        state_expr = (
            "struct(last_check, is_healthy, failures, times_unhealthy AS turns)"
        )
        return hourly_df.groupBy("worker_id").agg(
            *named_columns(
                replayed=f"sort_array(collect_list({state_expr}) FILTER (WHERE age <= {STATE_RETENTION_HOURS}))",
                turns="sum(times_unhealthy)",
                replayed_from="min(hour)",
            )
        )

    @staticmethod
    def _states(
        workers_df: DataFrame,
        snapshots_expr: str,
        times_unhealthy_expr: str,
        first_hour_expr: str,
    ) -> DataFrame:
        state_cols = named_columns(
            hours=f"reverse(slice(reverse({snapshots_expr}), 1, {STATE_RETENTION_HOURS}))",
            last="element_at(hours, -1)",
            times_unhealthy=times_unhealthy_expr,
            first_hour=first_hour_expr,
        )
        return workers_df.select("worker_id", *state_cols).select("*", "last.*")


class HeartbeatTimeouts(ReplayedTable):
    """Heartbeats after which a running worker timed out, based only on event time.

    The underlying table also stores each worker's latest heartbeat, which may time out as the stream's maximum event
    time advances. These open gaps have their own partition; closed gaps are partitioned by their end date.
    """

    history_columns = (
        "check_id bigint, worker_id bigint, ts timestamp_ntz, status string"
    )
    columns = """
        check_id bigint, worker_id bigint, last_seen timestamp_ntz, timed_out_at timestamp_ntz,
        resumed_at timestamp_ntz, is_running boolean, timed_out boolean"""
    keys = ("check_id",)
    partition = daily_partition("resumed_at")

    def compute(self, history: StreamHistory) -> DataFrame:
        return self._assessed(self._silences(history.arrived), history.clock)

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        earliest_new_df = materialize(
            history.arrived.groupBy("worker_id").agg(*named_columns(since="min(ts)"))
        )
        existing_df = self.stored_since(get_min_timestamp(earliest_new_df, "since"))
        # Only one earlier row per worker can change: the one whose gap contains the earliest new heartbeat.
        split_gaps_df = broadcast_or_salted_join(
            existing_df, earliest_new_df, ["worker_id"]
        ).where("last_seen < since AND coalesce(resumed_at >= since, true)")
        replay_starts_df = materialize(
            earliest_new_df.join(
                split_gaps_df.select("worker_id", "last_seen"), "worker_id", "left"
            ).select(
                "worker_id", *named_columns(replay_from="coalesce(last_seen, since)")
            )
        )
        replayed_df = self._silences(history.replay(replay_starts_df, ["worker_id"]))

        candidates_df = broadcast_or_salted_join(
            existing_df, replay_starts_df, ["worker_id"], "left"
        )
        is_replayed = "coalesce(last_seen >= replay_from, false)"
        is_pending = "is_running AND NOT timed_out"
        pending_df = candidates_df.where(f"{is_pending} AND NOT {is_replayed}").select(
            *replayed_df.columns
        )
        updated_df = self._assessed(replayed_df.unionByName(pending_df), history.clock)
        return candidates_df.where(f"{is_pending} OR {is_replayed}"), updated_df

    def result(self) -> DataFrame:
        return super().result().where("timed_out").drop("is_running", "timed_out")

    @staticmethod
    def _silences(heartbeats_df: DataFrame) -> DataFrame:
        """Return each worker's latest heartbeat, plus any followed by a gap exceeding the timeout while running."""
        with_next_ts = OrderedGroups.of(heartbeats_df, ["worker_id"], CHECK_ORDER).scan(
            resumed_at=following("ts")
        )
        return with_next_ts.rows.select(
            "check_id",
            "worker_id",
            "resumed_at",
            *named_columns(
                last_seen="ts",
                timed_out_at=f"ts + {seconds_interval(TIMEOUT_SECONDS)}",
                is_running="status NOT IN ('stopping', 'stopped')",
            ),
        ).where("resumed_at IS NULL OR is_running AND resumed_at > timed_out_at")

    @staticmethod
    def _assessed(gaps_df: DataFrame, max_event_time: datetime) -> DataFrame:
        is_timed_out = f"is_running AND coalesce(resumed_at, {literal(max_event_time)}) > timed_out_at"
        return gaps_df.select("*", *named_columns(timed_out=is_timed_out))
