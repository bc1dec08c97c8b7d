"""Metric time series. Each series is keyed by worker and metric name, and ordered by timestamp and then point id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.functions.numbers import is_finite, stable_dispersion
from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import seconds_interval
from tallylake.operators.ordered import OrderedGroups, running_sum
from tallylake.operators.quantiles import exact_quantiles
from tallylake.operators.relational import latest
from tallylake.operators.trailing import with_trailing_statistics
from tallylake.storage import materialize

SERIES_KEY = ("worker_id", "metric_name")
POINT_ORDER = ("ts", "point_id")
POINT_COLUMNS = "point_id bigint, worker_id bigint, metric_name string, ts timestamp_ntz, value double"
RECENT_SECONDS = 300


def filter_finite_points(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the points that have a finite value, without deduplicating."""
    return points.where(is_finite("value")).select(
        "point_id", *SERIES_KEY, "ts", "value", *extra_columns
    )


def build_dashboard(
    points: DataFrame, recent_seconds: int = RECENT_SECONDS
) -> DataFrame:
    """Return each series' latest value and its statistics over the last ``recent_seconds``.

    The window ends at the latest timestamp across all series.
    """
    finite_points = materialize(
        filter_finite_points(points, "metric_type", "unit").distinct()
    )
    with_recent = finite_points.withColumn("now", latest(finite_points, "ts")).select(
        "*",
        *named_columns(
            recent=f"if(ts >= now - {seconds_interval(recent_seconds)}, value, NULL)"
        ),
    )
    first_point = "min(struct(ts, point_id, metric_type, unit))"
    last_point = "max(struct(ts, point_id, value))"
    series_stats = with_recent.groupBy(*SERIES_KEY).agg(
        *named_columns(
            metric_type=f"{first_point}.metric_type",
            unit=f"{first_point}.unit",
            point_count="count(*)",
            latest_value=f"{last_point}.value",
            latest_ts=f"{last_point}.ts",
            recent_count="count(recent)",
            recent_min="min(recent)",
            recent_max="max(recent)",
            recent_avg="avg(recent)",
            recent_sum="sum(recent)",
            recent_std=stable_dispersion("stddev_samp", "recent"),
        )
    )
    medians = exact_quantiles(with_recent, SERIES_KEY, "recent", {"recent_median": 0.5})
    columns = [*series_stats.columns[:-2], "recent_median", "recent_sum", "recent_std"]
    return series_stats.join(medians, list(SERIES_KEY), "left").select(*columns)


def get_recent_history(
    points: DataFrame, hours: float = 1, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return points within ``hours`` of the latest one, with unit and tags, optionally filtered by ``metric_names``."""
    finite_points = points.where(is_finite("value"))
    # Collect the start time as a literal so predicate pushdown can skip older Parquet row groups.
    start = (
        finite_points.agg(
            *named_columns(start=f"max(ts) - {seconds_interval(3600 * hours)}")
        )
        .first()
        .start
    )
    selected = (
        finite_points.where(col("metric_name").isin(list(metric_names)))
        if metric_names
        else finite_points
    )
    return selected.where(f"ts >= {literal(start)}").dropDuplicates(["point_id"])


def compute_trailing_stats(
    points: DataFrame, window_seconds: int = RECENT_SECONDS
) -> DataFrame:
    """Compute per-series statistics over the trailing ``window_seconds`` at each point, with both bounds inclusive."""
    finite_points = materialize(filter_finite_points(points).distinct())
    return with_trailing_statistics(
        finite_points, SERIES_KEY, "ts", "value", window_seconds
    ).drop("value")


def compute_counter_values(points: DataFrame) -> DataFrame:
    """Compute each counter's running total after every increment."""
    increments = filter_finite_points(
        points.where("metric_type = 'counter'")
    ).withColumnRenamed("value", "increment")
    series = OrderedGroups.of(increments, SERIES_KEY, POINT_ORDER, distinct=True)
    return series.scan(counter_value=running_sum("increment")).rows
