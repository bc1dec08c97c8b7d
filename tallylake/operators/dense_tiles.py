"""Rolling statistics for trailing windows that are too large for a single task.

A tile (time bucket) holds its own rows, which enter the window one by one, and the previous tile's rows, which leave
it. Each window is a prefix of the former plus a suffix of the latter, so forward and backward running aggregates give
every statistic but the median. The median uses radix selection on the values' dense ranks, one hex digit per pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sql import explode_structs, named_columns, quoted, named_struct
from tallylake.operators.ordered import (
    OrderedGroups,
    Scan,
    following,
    previous,
    running_max,
    running_sum,
)
from tallylake.operators.skew import (
    join_null_safe,
    broadcast_or_salted_join,
    salted_join,
)
from tallylake.storage import materialize

_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS
_MIN_LONG_LITERAL = f"{-(2**63)}L"


def compute_dense_tile_statistics(
    tiles: DataFrame, keys: Sequence[str], value_col: str, window_micros: int
) -> DataFrame:
    """Return each tile's own rows with their ``window_*`` statistics. Requires the ``_own`` and ``_micros`` columns."""
    events = materialize(
        tiles.groupBy(
            *keys,
            "_own",
            *named_columns(
                _at=f"_micros + if(_own, 0, {window_micros})", _value=quoted(value_col)
            ),
        ).agg(*named_columns(_copies="count(*)"))
    )
    windows = materialize(_compute_moments(events, keys))
    statistics = join_null_safe(
        windows, _compute_medians(events, windows, keys), [*keys, "_at"]
    )
    return salted_join(
        tiles.where("_own"),
        statistics.withColumnRenamed("_at", "_micros"),
        [*keys, "_micros"],
    )


def _compute_moments(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, sum, mean and standard deviation of each window.

    To avoid catastrophic cancellation, sums of squares are centred on the tile's first value, which is in all its windows.
    """

    def build_scans(prefix: str, condition: str) -> dict[str, Scan]:
        terms = {
            "count": (running_sum, "_copies"),
            "sum": (running_sum, "_copies * _value"),
            "offset": (running_sum, "_copies * (_value - _pivot)"),
            "squares": (running_sum, "_copies * pow(_value - _pivot, 2)"),
            "high": (running_max, "_value"),
            "low": (running_max, "-_value"),
        }
        return {
            f"{prefix}_{name}": scan(f"if({condition}, {term}, NULL)")
            for name, (scan, term) in terms.items()
        }

    def total_expr(name: str) -> str:
        return f"(entered_{name} + coalesce(staying_{name}, 0))"

    pivots = materialize(
        events.where("_own")
        .groupBy(*keys)
        .agg(*named_columns(_pivot="min(struct(_at, _value))._value"))
    )
    events_with_pivot = broadcast_or_salted_join(events, pivots, keys).select(
        "*", *named_columns(_back="-_at")
    )
    backward = OrderedGroups.of(
        events_with_pivot, keys, ["_back", "_own", "_value"]
    ).scan(**build_scans("staying", "NOT _own"))
    forward = OrderedGroups.of(
        materialize(backward.rows.where("_own")), keys, ["_at", "_value"]
    )
    variance = f"({total_expr('squares')} - pow({total_expr('offset')}, 2) / window_count) / (window_count - 1)"
    statistics = {
        "window_count": total_expr("count"),
        "window_min": "-greatest(entered_low, staying_low)",
        "window_max": "greatest(entered_high, staying_high)",
        "window_sum": total_expr("sum"),
        "window_avg": "window_sum / window_count",
        "window_std": f"if(window_min = window_max, 0, sqrt(greatest({variance}, 0)))",
    }
    # Keep the last event per timestamp, whose running aggregates include all events at that timestamp.
    last_events = forward.scan(
        **build_scans("entered", "true"), _next_at=following("_at")
    ).where("NOT _next_at <=> _at")
    return last_events.rows.select(*keys, "_at", *named_columns(**statistics))


def _compute_medians(
    events: DataFrame, windows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    by_value = OrderedGroups.of(events, keys, ["_value", "_at", "_own"]).scan(
        _smaller=previous("_value")
    )
    ranked_df = materialize(
        by_value.derive(_new="NOT _smaller <=> _value")
        .scan(_rank=running_sum("INT(_new)"))
        .rows
    )
    entry_event = named_struct(
        _at=f"if(_own, _at, {_MIN_LONG_LITERAL})", _change="_copies"
    )
    exit_event = named_struct(_at="if(_own, NULL, _at + 1)", _change="-_copies")
    deltas = materialize(
        ranked_df.selectExpr(*keys, "_rank", explode_structs([entry_event, exit_event]))
        .where("_at IS NOT NULL")
        .groupBy(*keys, "_rank", "_at")
        .agg(*named_columns(_change="sum(_change)"))
    )

    # Each query selects the value at zero-based sorted position `_skip` among those whose rank begins with `_prefix`.
    median_positions = "posexplode(array_distinct(array((window_count - 1) DIV 2, window_count DIV 2))) AS (_search, _skip)"
    queries = windows.selectExpr(*keys, "_at", "0L AS _prefix", median_positions)
    for shift in reversed(
        range(0, ranked_df.agg({"_rank": "max"}).first()[0].bit_length(), _DIGIT_BITS)
    ):
        digit_deltas = deltas.select(
            "*",
            *named_columns(
                _prefix=f"_rank >> {shift + _DIGIT_BITS}",
                _digit=f"(_rank >> {shift}) % {_RADIX}",
            ),
        )
        queries = materialize(
            _select_next_digit(queries, digit_deltas, [*keys, "_prefix"])
        )
    values_by_rank = ranked_df.where("_new").selectExpr(
        *keys, "_rank AS _prefix", "_value"
    )
    middle_values = broadcast_or_salted_join(
        queries, values_by_rank, [*keys, "_prefix"]
    )
    return middle_values.groupBy(*keys, "_at").agg(
        *named_columns(window_median="avg(_value)")
    )


def _select_next_digit(
    queries: DataFrame, deltas: DataFrame, prefix_keys: Sequence[str]
) -> DataFrame:
    """Run one radix selection pass: count each query's window values by digit and append the target digit to its prefix."""
    active_prefixes = materialize(queries.select(*prefix_keys).distinct())
    timeline = broadcast_or_salted_join(
        deltas, active_prefixes, prefix_keys
    ).unionByName(queries, allowMissingColumns=True)
    count_scans = {
        f"_through_{digit}": running_sum(f"if(_digit <= {digit}, _change, 0)")
        for digit in range(_RADIX - 1)
    }
    cumulative_counts = OrderedGroups.of(
        timeline, prefix_keys, ["_at", "_search", "_rank"]
    ).scan(**count_scans)
    query_counts = cumulative_counts.rows.where("_search IS NOT NULL").select(
        "*",
        *named_columns(
            _passed=f"filter(array({', '.join(count_scans)}), values -> values <= _skip)"
        ),
    )
    updated_cols = named_columns(
        _prefix=f"_prefix * {_RADIX} + size(_passed)",
        _skip="_skip - coalesce(array_max(_passed), 0)",
    )
    return query_counts.select(*prefix_keys[:-1], "_at", "_search", *updated_cols)
