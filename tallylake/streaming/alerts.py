"""Alert notifications from the metric stream."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.numbers import is_finite
from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import seconds_interval
from tallylake.observability.alerts import evaluate_rules
from tallylake.observability.metrics import POINT_COLUMNS, POINT_ORDER, SERIES_KEY
from tallylake.operators.ordered import OrderedGroups, following
from tallylake.operators.skew import broadcast_or_salted_join
from tallylake.sources.versioned import DELETED_COLUMN
from tallylake.storage import exists, materialize, write_text
from tallylake.streaming.history import StreamHistory, get_min_timestamp
from tallylake.streaming.maintained import ReplayedTable, daily_partition

logger = logging.getLogger(__name__)

AlertCallback = Callable[[DataFrame], None]

_NOTIFICATION_TYPE_EXPR = "if(firing, 'triggered', 'resolved')"
_CLOSED_AT_EXPR = "if(notification = 'triggered', next_at, ts)"


class AlertNotifications(ReplayedTable):
    """Emit one notification when a rule starts firing for a worker and another when it stops.

    Notifications are appended to the table and retracted if a late-arriving point invalidates them. Each callback
    receives a DataFrame of the newly triggered alerts in each micro-batch. Callback errors are logged and do not fail
    the job. Alerts are redelivered only if the job crashes while callbacks are running.

    Both notifications of an alert are partitioned by its close date; open alerts have a separate partition.
    """

    history_columns = POINT_COLUMNS
    columns = """
        rule_id string, point_id bigint, worker_id bigint, ts timestamp_ntz, value double, severity string,
        notification string, metric_name string, closed_at timestamp_ntz"""
    keys = ("rule_id", "point_id")
    partition = daily_partition("closed_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        callbacks: Sequence[AlertCallback] = (),
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.callbacks = callbacks

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_finite("value"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        delivery_marker = f"{self.folder}/delivered/{batch_id}"
        if self.callbacks and not exists(self.spark, delivery_marker):
            changes_df = self.table.changes.read([batch_id])
            # Exclude alerts that only moved partition: they were already in the table before this micro-batch.
            existing_df = self.table.read(
                batch_id,
                f"day >= {literal(get_min_timestamp(changes_df, 'ts').date())}",
            )
            triggered_df = changes_df.where(
                f"NOT {DELETED_COLUMN} AND notification = 'triggered'"
            ).select(*self.table.columns)
            self._deliver(
                triggered_df.join(existing_df, list(self.keys), "anti").drop(
                    "closed_at"
                )
            )
            write_text(self.spark, delivery_marker, "")

    def compute(self, history: StreamHistory) -> DataFrame:
        transitions_df = (
            evaluate_rules(history.arrived, self.rules)
            .where("firing != was_firing")
            .scan(next_at=following("ts"))
        )
        return transitions_df.rows.select(
            "*",
            *named_columns(
                notification=_NOTIFICATION_TYPE_EXPR, closed_at=_CLOSED_AT_EXPR
            ),
        )

    def recompute(self, history: StreamHistory) -> tuple[DataFrame, DataFrame]:
        """Replay each series from its earliest new point, with a lookback of the longest evaluation period."""
        since_df = materialize(
            history.arrived.groupBy(*SERIES_KEY).agg(*named_columns(since="min(ts)"))
        )
        columns = [name for name in self.table.columns if name != "closed_at"]
        existing_df = materialize(
            broadcast_or_salted_join(
                self.stored_since(get_min_timestamp(since_df, "since")),
                since_df,
                SERIES_KEY,
            ).where("coalesce(closed_at >= since, true)")
        )
        open_alerts_df = existing_df.where("ts < since")
        open_rules_df = open_alerts_df.groupBy(*SERIES_KEY).agg(
            *named_columns(open_rules="collect_list(rule_id)")
        )
        max_period = (
            self.rules.agg(*named_columns(period="greatest(max(evaluation_period), 0)"))
            .first()
            .period
        )
        starts_df = since_df.select(
            "*", *named_columns(replay_from=f"since - {seconds_interval(max_period)}")
        )
        points_df = history.replay(
            materialize(starts_df.join(open_rules_df, list(SERIES_KEY), "left")),
            SERIES_KEY,
        )
        was_open = "if(before.ts >= since, was_firing, coalesce(array_contains(open_rules, rule_id), false))"
        # The first replayed point may resolve an alert whose breaches occurred before the lookback window.
        is_first = "ts >= since AND coalesce(earlier.ts < since, true)"
        transitions_df = evaluate_rules(points_df, self.rules, is_first).rows.where(
            f"ts >= since AND firing != {was_open}"
        )
        replayed_df = transitions_df.select(
            "*", *named_columns(notification=_NOTIFICATION_TYPE_EXPR)
        ).select(*columns)
        current_df = materialize(
            replayed_df.unionByName(open_alerts_df.select(*columns))
        )
        with_next = OrderedGroups.of(
            current_df, ["worker_id", "rule_id"], POINT_ORDER
        ).scan(next_at=following("ts"))
        return existing_df, with_next.rows.select(
            "*", *named_columns(closed_at=_CLOSED_AT_EXPR)
        )

    def result(self) -> DataFrame:
        return super().result().drop("metric_name", "closed_at")

    def _deliver(self, triggered_df: DataFrame) -> None:
        if triggered_df.isEmpty():
            return
        for callback in self.callbacks:
            try:
                callback(triggered_df)
            except Exception:
                logger.exception("The alert callback %r failed", callback)
