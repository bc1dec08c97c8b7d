"""Base classes for streaming jobs that incrementally maintain a result table.

A watermark would drop late rows, and executor state would grow unbounded without one. These jobs therefore persist
their input history in Parquet. Each micro-batch appends its rows to the history, recomputes only the affected part
of the result with the same code as the batch reports, and upserts the changes. Writes are versioned by batch ID, so
reprocessing a micro-batch after a restart is idempotent.

Results are partitioned by day or by ID range, so a micro-batch reads only the partitions that it can change.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.sql import literal
from tallylake.sources.versioned import (
    SNAPSHOT_INTERVAL,
    AppendLog,
    DerivedPartition,
    UpsertTable,
)
from tallylake.storage import scratch_space
from tallylake.streaming.history import StreamHistory


def daily_partition(timestamp_col: str) -> DerivedPartition:
    """Partition by the date of ``timestamp_col``. Open rows, with a null timestamp, go in the ``date.max`` partition."""
    return DerivedPartition(
        "day", "date", f"coalesce(DATE({timestamp_col}), {literal(date.max)})"
    )


class MaintainedTable(ABC):
    """A table updated by a stream. ``folder`` holds the result and the checkpoint, which are only valid together."""

    columns: str
    keys: Sequence[str]
    partition: DerivedPartition
    snapshot_every = SNAPSHOT_INTERVAL

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/result",
            self.columns,
            self.keys,
            (),
            self.snapshot_every,
            self.partition,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the result table."""

    def result(self) -> DataFrame:
        """Return the current result. Safe to call while the stream is running."""
        return self.table.read()

    def stored_since(self, start_time: datetime) -> DataFrame:
        """Read open rows and partitions on or after the date of ``start_time``. Requires daily partitioning."""
        return self.table.read(where=f"day >= {literal(start_time.date())}")

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.apply(batch_df, batch_id)

        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data added since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class ReplayedTable(MaintainedTable):
    """A result table whose affected rows are recomputed by replaying the persisted stream history."""

    history_columns: str

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            return
        history_log = AppendLog(
            self.spark, f"{self.folder}/history", self.history_columns
        )
        history = StreamHistory.extended(history_log, batch_df, batch_id)
        if batch_id == 0:
            self.table.write(batch_id, self.compute(history))
        else:
            self.table.replace(batch_id, *self.recompute(history))

    @abstractmethod
    def compute(self, history: StreamHistory) -> DataFrame:
        """Compute the result for the first micro-batch, which is often a backfill and needs no merge."""

    @abstractmethod
    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows that the micro-batch may affect, and their replacements."""
