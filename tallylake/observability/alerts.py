"""Threshold alerts.

A rule *fires* at a point if the last ``datapoints_to_alarm`` points of the series, ending with this one, all breach
its threshold and lie within its evaluation period. An *alert* is a sequence of consecutive firing points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallylake.functions.sql import literal, named_columns
from tallylake.functions.times import MICROSECOND, seconds_interval, seconds_between
from tallylake.observability.metrics import (
    POINT_ORDER,
    SERIES_KEY,
    filter_finite_points,
)
from tallylake.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    following,
    group_sum,
    previous,
    running_max,
)
from tallylake.operators.skew import top_n_per_group, broadcast_or_salted_join
from tallylake.storage import materialize

COMPARISONS = (">", "<", ">=", "<=", "==", "!=")
RECENT_RESOLUTIONS = 10
ALERT_KEY = ("rule_id", "trigger_point_id")
SYSTEM_USER = "system"


def _breach_condition(value_expr: str) -> str:
    branches = " ".join(
        f"WHEN {literal(op)} THEN {value_expr} {op} threshold" for op in COMPARISONS
    )
    return f"coalesce(CASE comparison {branches} END, false)"


def _find_candidate_points(
    points: DataFrame, rules: DataFrame, include_condition: str
) -> DataFrame:
    """Return, per enabled rule, the points that breach it, follow a breach or match ``include_condition``.

    Only a breach or the point directly after one can start or end an alert.
    """
    series = OrderedGroups.of(points, SERIES_KEY, POINT_ORDER, distinct=True).scan(
        position=ROW_NUMBER,
        series_points=group_sum("1"),
        earlier=previous("struct(ts, value)"),
    )
    return (
        broadcast_or_salted_join(
            series.rows, rules.where("enabled").drop("enabled"), ["metric_name"]
        )
        .select(
            "*",
            *named_columns(
                breach=_breach_condition("value"),
                after_breach=_breach_condition("earlier.value"),
            ),
        )
        .where(f"breach OR after_breach OR ({include_condition})")
        .drop("earlier", "comparison", "threshold")
    )


def evaluate_rules(
    points: DataFrame, rules: DataFrame, include_condition: str = "false"
) -> OrderedGroups:
    """Compute ``firing`` and ``was_firing`` per enabled rule at the stored finite points where either may be true.

    ``include_condition`` is a SQL predicate that selects additional points. It can reference the point's own columns
    and the previous point as ``earlier``.

    The evaluation period and point count vary by rule, but window frame bounds must be constant. Instead, each breach
    also emits an expiry event after its period, and a running maximum tracks the last position that no longer counts.
    """
    arrival_event = "struct(ts AS at, true AS arrives)"
    expiry_event = f"struct(ts + {seconds_interval('evaluation_period')} + {MICROSECOND} AS at, false AS arrives)"
    events = materialize(
        _find_candidate_points(points, rules, include_condition)
    ).selectExpr(
        "*",
        f"inline(if(breach, array({arrival_event}, {expiry_event}), array({arrival_event})))",
    )
    return (
        OrderedGroups.of(
            events, ["worker_id", "rule_id"], ["at", "arrives", "position"]
        )
        .scan(
            spent=running_max(
                "CASE WHEN NOT arrives THEN position WHEN NOT after_breach THEN position - 1 END"
            )
        )
        .where("arrives")
        .derive(
            firing="breach AND position - spent >= greatest(datapoints_to_alarm, 1)"
        )
        .scan(before=previous("struct(firing, ts)"))
        .derive(was_firing="coalesce(before.firing, false)")
    )


def build_alert_episodes(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per alert, from its first firing point to the next non-firing point.

    Missing data does not resolve an alert.
    """
    transitions = evaluate_rules(filter_finite_points(points), rules).where(
        "firing != was_firing"
    )
    triggers = transitions.scan(
        resolution=following("struct(position, ts)")
    ).rows.where("firing")
    return triggers.selectExpr(
        "rule_id",
        "point_id AS trigger_point_id",
        "worker_id",
        "severity",
        "ts AS triggered_at",
        "value AS trigger_value",
        "coalesce(resolution.position, series_points + 1) - position AS firing_points",
        "resolution.ts AS resolved_at",
        "if(resolution IS NULL, 'active', 'resolved') AS status",
    )


def with_acknowledgements(alerts: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Add the acknowledgement count, latest acknowledgement and time to first acknowledgement to each alert.

    Only acknowledgements sent for the alert's rule and worker while it was open are counted. An acknowledged alert
    that is still open has the status ``acknowledged``.

    Alerts and acknowledgements are unioned into one timeline per rule and worker to avoid a many-to-many range join.
    """
    alerts = materialize(
        alerts.select(
            *ALERT_KEY, "worker_id", "severity", "triggered_at", "resolved_at"
        )
    )
    trigger_cols = named_columns(
        at="triggered_at", is_ack="false", id="trigger_point_id"
    )
    alert_cols = named_columns(
        alert="struct(triggered_at, trigger_point_id, resolved_at)"
    )
    ack_cols = named_columns(
        at="acknowledged_at",
        is_ack="true",
        id="ack_id",
        name=f"coalesce(acknowledged_by, {literal(SYSTEM_USER)})",
    )
    timeline = alerts.select(
        "rule_id", "worker_id", *trigger_cols, *alert_cols
    ).unionByName(
        acknowledgements.select("rule_id", "worker_id", *ack_cols),
        allowMissingColumns=True,
    )
    ack_stats = (
        OrderedGroups.of(
            timeline, ["rule_id", "worker_id"], ["at", "is_ack", "id"], distinct=True
        )
        .scan(latest=running_max("alert"))
        .rows.where(
            "is_ack AND latest IS NOT NULL AND coalesce(at < latest.resolved_at, true)"
        )
        .groupBy("rule_id", "latest.trigger_point_id")
        .agg(
            *named_columns(
                count="count(*)", first_at="min(at)", last="max(struct(at, id, name))"
            )
        )
    )
    return alerts.join(ack_stats, list(ALERT_KEY), "left").select(
        *alerts.columns,
        *named_columns(
            acknowledgements="coalesce(count, 0)",
            acknowledged_at="last.at",
            acknowledged_by="last.name",
            seconds_to_acknowledge=seconds_between("triggered_at", "first_at"),
            status="if(resolved_at IS NOT NULL, 'resolved', if(count > 0, 'acknowledged', 'active'))",
        ),
    )


def summarize_by_severity(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count active and resolved alerts for every severity that has a rule, and list the latest resolution times."""
    alerts = materialize(
        alerts.select("severity", "worker_id", "triggered_at", "resolved_at")
    )
    count_exprs = {
        "active_alerts": "count_if(resolved_at IS NULL)",
        "resolved_alerts": "count(resolved_at)",
        "workers_alerting": "count(DISTINCT if(resolved_at IS NULL, worker_id, NULL))",
    }
    totals = alerts.groupBy("severity").agg(
        *named_columns(
            **count_exprs,
            avg_resolution_seconds=f"avg({seconds_between('triggered_at', 'resolved_at')})",
        )
    )
    resolved_alerts = alerts.where("resolved_at IS NOT NULL")
    recent_resolutions = (
        top_n_per_group(
            resolved_alerts, ["severity"], [desc("resolved_at")], RECENT_RESOLUTIONS
        )
        .groupBy("severity")
        .agg(
            *named_columns(
                recent_resolutions="sort_array(collect_list(resolved_at), false)"
            )
        )
    )
    return (
        rules.groupBy("severity")
        .agg(*named_columns(enabled_rules="count_if(enabled)"))
        .join(totals, "severity", "left")
        .join(recent_resolutions, "severity", "left")
        .fillna(0, list(count_exprs))
        .withColumn("recent_resolutions", expr("coalesce(recent_resolutions, array())"))
    )
