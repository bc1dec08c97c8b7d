"""Arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and give incorrect
results around daylight saving transitions. These expressions are independent of the time zone.
"""

from datetime import UTC, datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def seconds_interval(seconds: str | float) -> str:
    return f"(INTERVAL '1' SECOND * {seconds})"


def _elapsed_seconds(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def seconds_between(start: str, end: str) -> str:
    return f"DOUBLE({_elapsed_seconds(start, end)})"


def epoch_micros(ts: str) -> str:
    return f"BIGINT({_elapsed_seconds(EPOCH, ts)} * 1000000)"


def minute_start(ts: str) -> str:
    return f"({ts} - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts})))"


def hour_start(ts: str) -> str:
    return f"({ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts})))"


def period_date(period_key: str) -> str:
    """Return the first day of a yyyymm period."""
    return f"make_date(INT({period_key} DIV 100), {period_key} % 100, 1)"
