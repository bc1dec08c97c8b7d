"""Message outcomes derived from the queue event stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import seconds_interval
from tallylake.services.queues import (
    DEFAULT_POLICY,
    EVENT_COLUMNS,
    get_message_milestones,
)
from tallylake.sources.versioned import id_range
from tallylake.storage import materialize
from tallylake.streaming.history import StreamHistory, subtract_seconds
from tallylake.streaming.maintained import ReplayedTable


class MessageOutcomes(ReplayedTable):
    """Completed, dead-lettered and expired messages.

    The underlying table also stores pending messages. A message is recomputed when it receives an event, and expires
    without one when the stream's maximum event time passes its ``expires_at``.
    """

    history_columns = EVENT_COLUMNS
    columns = """
        message_id bigint, queue_name string, created_at timestamp_ntz, outcome string, outcome_at timestamp_ntz,
        retry_count bigint, expires_at timestamp_ntz, first_event_at timestamp_ntz, last_event_at timestamp_ntz"""
    keys = ("message_id",)
    partition = id_range("message_id")

    def compute(self, history: StreamHistory) -> DataFrame:
        return self._expired(self._summaries(history.arrived), history.clock)

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        # Without a new event, a message expires only if its TTL ends between the previous and current max event time.
        ttl_seconds = DEFAULT_POLICY.ttl_seconds
        start = subtract_seconds(history.previous_clock, ttl_seconds)
        end = subtract_seconds(history.clock, ttl_seconds)
        expiry_candidates_df = (
            history.since(start)
            .where(f"event_type = 'sent' AND ts < {literal(end)}")
            .select("message_id")
        )
        affected_df = history.arrived.select("message_id", "ts").unionByName(
            expiry_candidates_df, allowMissingColumns=True
        )
        messages_df = materialize(
            self.table.with_stored(
                affected_df.groupBy("message_id").agg(*named_columns(since="min(ts)"))
            )
        )
        replay_starts_df = messages_df.where("since IS NOT NULL").select(
            "message_id",
            *named_columns(replay_from="least(since, stored.first_event_at)"),
        )
        recomputed_df = self._summaries(
            history.replay(replay_starts_df, ["message_id"])
        )
        current_df = recomputed_df.unionByName(
            messages_df.where("since IS NULL").select("stored.*")
        )
        return messages_df.where("stored IS NOT NULL").select(
            "stored.*"
        ), self._expired(current_df, history.clock)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .where("outcome IS NOT NULL")
            .drop("expires_at", "first_event_at", "last_event_at")
        )

    @staticmethod
    def _summaries(events_df: DataFrame) -> DataFrame:
        can_expire = "outcome IS NULL AND NOT in_process"
        outcome_expr = "if(completed_at IS NULL, 'dead_letter', 'completed')"
        return get_message_milestones(events_df).select(
            "message_id",
            "queue_name",
            "created_at",
            "retry_count",
            "first_event_at",
            "last_event_at",
            *named_columns(
                outcome_at="if(created_at IS NULL, NULL, coalesce(completed_at, dead_at))",
                outcome=f"if(outcome_at IS NULL, NULL, {outcome_expr})",
                expires_at=f"if({can_expire}, created_at + {seconds_interval(DEFAULT_POLICY.ttl_seconds)}, NULL)",
            ),
        )

    @staticmethod
    def _expired(messages_df: DataFrame, max_event_time: datetime) -> DataFrame:
        is_expired = f"expires_at < {literal(max_event_time)}"
        return messages_df.select(
            *(
                column
                for column in messages_df.columns
                if column not in ("outcome", "outcome_at")
            ),
            *named_columns(
                outcome=f"if({is_expired}, 'expired', outcome)",
                outcome_at=f"if({is_expired}, expires_at, outcome_at)",
            ),
        )
