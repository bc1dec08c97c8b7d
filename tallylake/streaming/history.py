"""Replayable stream history, stored in Parquet with one version per micro-batch.

Each version records the stream's high-water mark (``clock``), the maximum event time seen so far. A replay reads only
the versions whose high-water mark is at or after its start time, so its cost scales with how late the data is rather
than how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.sql import literal
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.sources.versioned import AppendLog
from tallylake.storage import materialize, read_json, write_json


def get_min_timestamp(df: DataFrame, timestamp_column: str) -> datetime:
    """Return the minimum timestamp in a column, or ``datetime.max`` if there is none."""
    return df.agg(F.min(timestamp_column)).first()[0] or datetime.max


def subtract_seconds(timestamp: datetime, seconds: float) -> datetime:
    """Subtract seconds from a timestamp, clamping the result at ``datetime.min``."""
    return timestamp - min(timedelta(seconds=seconds), timestamp - datetime.min)


@dataclass(frozen=True)
class StreamHistory:
    """The rows of a stream, with their event time ``ts``, up to and including the micro-batch ``batch_id``."""

    log: AppendLog
    batch_id: int

    @classmethod
    def extended(
        cls, log: AppendLog, batch_df: DataFrame, batch_id: int
    ) -> StreamHistory:
        log.write(batch_id, batch_df.select(*log.schema.names).distinct())
        history = cls(log, batch_id)
        max_event_time = history.arrived.agg(F.max("ts")).first()[0] or datetime.min
        write_json(
            log.spark,
            history._clock_path(batch_id),
            max(max_event_time, history.previous_clock),
        )
        return history

    @property
    def arrived(self) -> DataFrame:
        """The deduplicated rows of the latest micro-batch."""
        return self.log.read([self.batch_id])

    @property
    def clock(self) -> datetime:
        return self._clock_after(self.batch_id)

    @property
    def previous_clock(self) -> datetime:
        return self._clock_after(self.batch_id - 1)

    def since(self, start: datetime) -> DataFrame:
        """Return rows with an event time at or after ``start``, including duplicates across micro-batches."""
        versions = takewhile(
            lambda version: self._clock_after(version) >= start,
            range(self.batch_id, -1, -1),
        )
        return self.log.read(list(versions)).where(f"ts >= {literal(start)}")

    def replay(self, starts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Return each group's deduplicated rows from ``replay_from`` on, joined to the materialized ``starts_df``."""
        df = broadcast_or_salted_join(
            self.since(get_min_timestamp(starts_df, "replay_from")),
            starts_df,
            group_keys,
        )
        return materialize(df.where("ts >= replay_from").distinct())

    def _clock_path(self, version: int) -> str:
        return f"{self.log.path}/_clock/{version}.json"

    def _clock_after(self, version: int) -> datetime:
        if version < 0:
            return datetime.min
        return datetime.fromisoformat(
            read_json(self.log.spark, self._clock_path(version))
        )
