"""Retention of stored metric points and traces. Age is measured from each table's newest row, not the wall clock."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, make_dt_interval

from tallylake.functions.sql import named_columns
from tallylake.observability.metrics import SERIES_KEY
from tallylake.operators.relational import latest
from tallylake.operators.skew import top_n_per_group, broadcast_or_salted_join
from tallylake.session import run_in_parallel, create_local_df
from tallylake.sources.tables import SCHEMAS
from tallylake.storage import (
    ManagedFolder,
    add_note,
    read_latest_metadata,
    glob_paths,
    materialize,
    write_text,
)

_COMMIT_MARKER = "_COMMITTED"
_REPORT_SCHEMA = "table_name string, event_date date, kept_rows bigint, expired_rows bigint, trimmed_rows bigint"


@dataclass(frozen=True)
class RetentionPolicy:
    days: int = 7
    points_per_series: int = 1000

    def cutoff(self, rows: DataFrame, ts: str) -> Column:
        return latest(rows, ts) - make_dt_interval(lit(self.days))


def judge_points(points: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Classify each point as kept, expired or trimmed. Return ``point_id``, ``ts``, ``copies`` and ``verdict``."""
    deduped = materialize(
        points.groupBy("point_id", *SERIES_KEY, "ts").agg(
            *named_columns(copies="count(*)")
        )
    )
    limit = policy.points_per_series + 1
    trim_boundaries = materialize(
        top_n_per_group(deduped, SERIES_KEY, [desc("ts"), desc("point_id")], limit)
        .where(f"position = {limit}")
        .select(*SERIES_KEY, *named_columns(surplus="struct(ts, point_id)"))
    )
    status_expr = "CASE WHEN ts < cutoff THEN 'expired' WHEN struct(ts, point_id) <= surplus THEN 'trimmed' ELSE 'kept' END"
    return (
        broadcast_or_salted_join(deduped, trim_boundaries, SERIES_KEY, "left")
        .withColumn("cutoff", policy.cutoff(deduped, "ts"))
        .select("point_id", "ts", "copies", *named_columns(verdict=status_expr))
    )


def judge_spans(spans: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Classify each span as kept or expired. Return ``span_id``, ``start_time``, ``copies`` and ``verdict``.

    The whole trace expires if any of its spans started before the cutoff.
    """
    deduped = materialize(
        spans.groupBy("span_id", "trace_id", "start_time").agg(
            *named_columns(copies="count(*)")
        )
    )
    expired_spans = deduped.where(
        col("start_time") < policy.cutoff(deduped, "start_time")
    )
    expired_traces = materialize(
        expired_spans.select("trace_id", *named_columns(verdict="'expired'")).distinct()
    )
    return (
        broadcast_or_salted_join(deduped, expired_traces, ["trace_id"], "left")
        .fillna({"verdict": "kept"})
        .drop("trace_id")
    )


@dataclass(frozen=True)
class _TableSpec:
    judge: Callable[[DataFrame, RetentionPolicy], DataFrame]
    key: str
    time: str


_TABLE_SPECS = {
    "metric_points": _TableSpec(judge_points, "point_id", "ts"),
    "trace_spans": _TableSpec(judge_spans, "span_id", "start_time"),
}


class TelemetryStore:
    """Storage for the ``metric_points`` and ``trace_spans`` tables in the ``telemetry`` folder under ``root``.

    Each append writes a new segment, partitioned by date. Retention classifies the rows of existing partitions by
    their key columns and rewrites only the dates that have rows to remove. A single metadata commit then activates the
    new partitions and retires the old ones, so retention is safe to interrupt and preserves concurrent appends.

    An instance deletes only the retired partitions that it wrote itself. ``retired`` lists the rest for external
    cleanup.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/telemetry"
        self._written: dict[str, ManagedFolder] = {}

    def read(self, table: str) -> DataFrame:
        return self._read(table, self._live(table))

    def append(self, table: str, rows: DataFrame) -> None:
        write_text(
            self.spark,
            f"{self.folder}/{table}/{self._write_segment(table, rows)}/{_COMMIT_MARKER}",
            "",
        )

    def retired(self, table: str) -> list[str]:
        """Return the paths of partitions that are no longer read but have not been deleted yet."""
        retired = set(self._note(table)["retired"])
        return [
            f"{self.folder}/{table}/{path}"
            for path in self._day_folders(table)
            if path in retired
        ]

    def apply_retention(self, policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
        """Apply ``policy`` to both tables, deduplicate them, and report kept, expired and trimmed rows per day."""
        reports = run_in_parallel(
            self.spark, lambda table: self._retain(table, policy), _TABLE_SPECS
        )
        return create_local_df(
            self.spark, [row for report in reports for row in report], _REPORT_SCHEMA
        )

    def _retain(self, table: str, policy: RetentionPolicy) -> list[tuple]:
        spec = _TABLE_SPECS[table]
        partitions = self._live(table)
        classified = spec.judge(self._read(table, partitions), policy).withColumn(
            "event_date", expr(f"DATE({spec.time})")
        )
        count_exprs = {
            status: f"count_if(verdict = '{status}')"
            for status in ("kept", "expired", "trimmed")
        }
        daily_counts = (
            classified.groupBy("event_date")
            .agg(*named_columns(**count_exprs, stored="sum(copies)"))
            .collect()
        )
        if dates_to_rewrite := [
            row.event_date.isoformat() for row in daily_counts if row.kept < row.stored
        ]:
            stale_partitions = [
                path
                for path in partitions
                if path.partition("=")[2] in dates_to_rewrite
            ]
            retained_keys = classified.where(
                (col("verdict") == "kept") & col("event_date").isin(dates_to_rewrite)
            )
            rows = (
                self._read(table, stale_partitions)
                .dropDuplicates([spec.key])
                .join(retained_keys, spec.key, "semi")
            )
            self._switch(table, stale_partitions, self._write_segment(table, rows))
        return [
            (table, row.event_date, row.kept, row.expired, row.trimmed)
            for row in daily_counts
        ]

    def _switch(
        self, table: str, stale_partitions: Sequence[str], segment: str
    ) -> None:
        metadata = self._note(table)
        existing_partitions = set(self._day_folders(table))
        adopted = {*metadata["adopted"], segment} & {
            path.partition("/")[0] for path in existing_partitions
        }
        retired = {*metadata["retired"], *stale_partitions} & existing_partitions
        add_note(
            self.spark,
            f"{self.folder}/notes/{table}",
            {"adopted": sorted(adopted), "retired": sorted(retired)},
        )
        for stale_segment, _, partition_dir in (
            path.partition("/") for path in stale_partitions
        ):
            if stale_segment in self._written:
                self._written[stale_segment].remove(partition_dir)

    def _write_segment(self, table: str, rows: DataFrame) -> str:
        segment = uuid.uuid4().hex
        folder = self._written[segment] = ManagedFolder(
            self.spark, f"{self.folder}/{table}/{segment}"
        )
        with_event_date = rows.withColumn(
            "event_date", expr(f"DATE({_TABLE_SPECS[table].time})")
        )
        with_event_date.write.mode("append").partitionBy("event_date").parquet(
            folder.path
        )
        return segment

    def _read(self, table: str, partitions: Sequence[str]) -> DataFrame:
        if not partitions:
            return create_local_df(self.spark, [], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            *(f"{self.folder}/{table}/{path}" for path in partitions)
        )

    def _note(self, table: str) -> dict[str, list[str]]:
        return read_latest_metadata(self.spark, f"{self.folder}/notes/{table}") or {
            "adopted": [],
            "retired": [],
        }

    def _in_segments(self, table: str, pattern: str) -> list[str]:
        paths = glob_paths(self.spark, f"{self.folder}/{table}/*/{pattern}")
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _day_folders(self, table: str) -> list[str]:
        return self._in_segments(table, "event_date=*")

    def _live(self, table: str) -> list[str]:
        metadata = self._note(table)
        segments = {
            *metadata["adopted"],
            *(
                marker.partition("/")[0]
                for marker in self._in_segments(table, _COMMIT_MARKER)
            ),
        }
        retired = set(metadata["retired"])
        return [
            path
            for path in self._day_folders(table)
            if path.partition("/")[0] in segments and path not in retired
        ]
