"""Named expressions, identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**definitions: str) -> list[Column]:
    """Columns for ``select`` or ``agg`` from ``name="SQL expression"``; later ones may use earlier names."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in definitions.items()
    ]


def named_struct(**fields: object) -> str:
    """A struct from ``name="SQL expression"``."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_structs(records: Iterable[str]) -> str:
    """A generator that turns each input row into one row per ``record``."""
    return f"inline(array({', '.join(records)}))"


def quoted(name: str) -> str:
    """Any column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """A Python value as a SQL literal. Datetimes are wall-clock times, whatever the session's time zone."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"DOUBLE('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def lookup(key: str, values: dict, default: str = "NULL") -> str:
    """The value that a small mapping gives for ``key``."""
    branches = " ".join(
        f"WHEN {literal(known)} THEN {literal(value)}"
        for known, value in values.items()
    )
    return f"CASE {key} {branches} ELSE {default} END" if values else default


def lookup_by_substring(text: str, values: dict[str, str], default: str) -> str:
    """The value of the first key of a mapping that occurs in ``text``."""
    branches = " ".join(
        f"WHEN contains({text}, {literal(key)}) THEN {literal(values[key])}"
        for key in values
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def evaluate_once(expression: str) -> str:
    """Evaluate a costly expression a single time per row.

    Catalyst copies a plain projection into every later filter that uses it, but never a generator.
    """
    return f"explode(array({expression}))"
