"""Streaming aggregations over one-minute tumbling windows and sliding windows."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame

from tallylake.functions.numbers import is_finite
from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import minute_start, seconds_interval
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.services.requests import REQUEST_TOTALS
from tallylake.storage import materialize
from tallylake.streaming.history import StreamHistory, get_min_timestamp
from tallylake.streaming.maintained import ReplayedTable, daily_partition

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.15%.
MEDIAN_SKETCH_SIZE = 2000


def _with_minute(df: DataFrame) -> DataFrame:
    return df.select("*", *named_columns(minute=minute_start("ts")))


def _explode_minute_range(before: int, after: int) -> str:
    return f"explode(array({', '.join(f'minute + {seconds_interval(60 * offset)}' for offset in range(-before, after + 1))}))"


class _MinuteWindows(ReplayedTable):
    """Aggregates keyed by a grouping column and a minute-aligned window. Only windows with new rows are recomputed."""

    minutes = 1

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate rows into windows. The input must be deduplicated and have a ``minute`` column."""

    def compute(self, history: StreamHistory) -> DataFrame:
        return self.summarize(_with_minute(history.arrived))

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        group_col, window_start_col = join_keys = list(self.keys)
        max_offset = self.minutes - 1
        batch_minutes_df = materialize(
            _with_minute(history.arrived).select(group_col, "minute").distinct()
        )
        affected_df = batch_minutes_df.select(
            group_col,
            *named_columns(**{window_start_col: _explode_minute_range(max_offset, 0)}),
        )
        required_minutes_df = batch_minutes_df.select(
            group_col,
            *named_columns(minute=_explode_minute_range(max_offset, max_offset)),
        ).distinct()
        start_time = get_min_timestamp(required_minutes_df, "minute")
        events_df = broadcast_or_salted_join(
            _with_minute(history.since(start_time)),
            required_minutes_df,
            [group_col, "minute"],
        ).distinct()
        existing_df = self.stored_since(start_time).where(
            f"{window_start_col} >= {literal(start_time)}"
        )
        return existing_df.join(affected_df, join_keys, "semi"), self.summarize(
            events_df
        ).join(affected_df, join_keys, "semi")


class MetricWindows(_MinuteWindows):
    """Statistics per metric across all workers, over five-minute windows that slide by one minute.

    Points are pre-aggregated by minute, and each window merges five partial aggregates. Only the median is approximate.
    """

    history_columns = (
        "point_id bigint, metric_name string, ts timestamp_ntz, value double"
    )
    columns = """
        metric_name string, window_start timestamp_ntz, point_count bigint, min_value double, max_value double,
        sum_value double, avg_value double, std_value double, median_value double"""
    keys = ("metric_name", "window_start")
    partition = daily_partition("window_start")
    minutes = 5

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_finite("value"))

    def summarize(self, df: DataFrame) -> DataFrame:
        per_minute_df = df.groupBy("metric_name", "minute").agg(
            *named_columns(
                points="count(*)",
                low="min(value)",
                high="max(value)",
                total="sum(value)",
                variance="var_pop(value)",
                sketch=f"kll_sketch_agg_double(value, {MEDIAN_SKETCH_SIZE})",
            )
        )
        sum_squared_deviations = """
            aggregate(
                collect_list(struct(points, total / points AS mean, variance)),
                0D,
                (squares, part) ->
                    squares + part.points * (part.variance + pow(part.mean - sum(total) / sum(points), 2)))"""
        return (
            per_minute_df.select(
                "*",
                *named_columns(window_start=_explode_minute_range(self.minutes - 1, 0)),
            )
            .groupBy(*self.keys)
            .agg(
                *named_columns(
                    point_count="sum(points)",
                    min_value="min(low)",
                    max_value="max(high)",
                    sum_value="sum(total)",
                    avg_value="sum_value / point_count",
                    std_value=f"if(min_value = max_value, 0, sqrt({sum_squared_deviations} / (point_count - 1)))",
                    median_value="kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), 0.5D)",
                )
            )
        )


class QueueThroughput(_MinuteWindows):
    """Counts of messages sent, received, failed and completed per queue and minute."""

    history_columns = (
        "event_id bigint, queue_name string, event_type string, ts timestamp_ntz"
    )
    columns = """
        queue_name string, minute_start timestamp_ntz, sent bigint, received bigint, failed bigint,
        completed bigint, last_completed_at timestamp_ntz"""
    keys = ("queue_name", "minute_start")
    partition = daily_partition("minute_start")

    def summarize(self, df: DataFrame) -> DataFrame:
        count_exprs = {
            event_type: f"count_if(event_type = '{event_type}')"
            for event_type in ("sent", "received", "failed", "completed")
        }
        return df.groupBy("queue_name", *named_columns(minute_start="minute")).agg(
            *named_columns(
                **count_exprs,
                last_completed_at="max(if(event_type = 'completed', ts, NULL))",
            )
        )


class RequestMetrics(_MinuteWindows):
    """Requests, failures and response times per worker and minute."""

    history_columns = "request_id bigint, worker_id bigint, ts timestamp_ntz, response_ms bigint, status_code int"
    columns = """
        worker_id bigint, minute_start timestamp_ntz, requests bigint, successes bigint, failures bigint,
        avg_response_ms double, max_response_ms bigint"""
    keys = ("worker_id", "minute_start")
    partition = daily_partition("minute_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("worker_id IS NOT NULL")

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.groupBy("worker_id", *named_columns(minute_start="minute")).agg(
            *named_columns(**REQUEST_TOTALS, max_response_ms="max(response_ms)")
        )
