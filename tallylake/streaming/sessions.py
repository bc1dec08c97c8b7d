"""Sessionization of the client request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns
from tallylake.functions.times import seconds_interval
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.services.sessions import IS_ROUTED, SESSION_SECONDS, summarize_sessions
from tallylake.storage import materialize
from tallylake.streaming.history import (
    StreamHistory,
    get_min_timestamp,
    subtract_seconds,
)
from tallylake.streaming.maintained import ReplayedTable, daily_partition


class ClientSessions(ReplayedTable):
    """One row per fixed-length session, including open sessions.

    A client's requests are replayed from the start of the session containing its earliest new request. Earlier
    sessions cannot change.
    """

    history_columns = "request_id bigint, client_id bigint, worker_id bigint, ts timestamp_ntz, status_code int"
    columns = """
        session_id bigint, client_id bigint, worker_id bigint, session_start timestamp_ntz,
        last_request_at timestamp_ntz, requests bigint, failures bigint"""
    keys = ("session_id",)
    partition = daily_partition("session_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(IS_ROUTED)

    def compute(self, history: StreamHistory) -> DataFrame:
        return summarize_sessions(history.arrived)

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        earliest_new_df = materialize(
            history.arrived.groupBy("client_id").agg(
                *named_columns(since="min(struct(ts, request_id))")
            )
        )
        existing_df = self.stored_since(
            subtract_seconds(
                get_min_timestamp(earliest_new_df, "since.ts"), SESSION_SECONDS
            )
        )
        candidates_df = materialize(
            broadcast_or_salted_join(existing_df, earliest_new_df, ["client_id"])
            .where(f"session_start >= since.ts - {seconds_interval(SESSION_SECONDS)}")
            .select(
                "*",
                *named_columns(
                    opener="struct(session_start AS ts, session_id AS request_id)"
                ),
            )
        )
        reopened_df = (
            candidates_df.where("opener < since")
            .groupBy("client_id")
            .agg(*named_columns(opener="max(opener)"))
        )
        replay_cols = named_columns(
            first="coalesce(opener, since)", replay_from="coalesce(opener, since).ts"
        )
        replay_starts_df = materialize(
            earliest_new_df.join(reopened_df, "client_id", "left").select(
                "client_id", *replay_cols
            )
        )
        requests_df = history.replay(replay_starts_df, ["client_id"]).where(
            "struct(ts, request_id) >= first"
        )
        return broadcast_or_salted_join(
            candidates_df, replay_starts_df, ["client_id"]
        ).where("opener >= first"), summarize_sessions(requests_df)
