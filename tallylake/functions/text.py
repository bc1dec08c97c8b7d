"""Text cleaning and safe casts that return null instead of raising an error."""

from tallylake.functions.numbers import is_finite
from tallylake.functions.sql import literal
from tallylake.functions.times import TIME_PATTERN, DATE_PATTERN

# Regex patterns for email addresses, material codes, integers, decimals and dates with an optional time.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
MATERIAL_PATTERN = r"(?i)MAT-[0-9]{1,9}"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DATE_TIME_PATTERN = f"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def material_id(code: str) -> str:
    """Extract the numeric ID from a code such as ``MAT-007``, ignoring padding and case; return null if invalid."""
    return f"if({matches(f'trim({code})', MATERIAL_PATTERN)}, try_cast(substr(trim({code}), 5) AS INT), NULL)"


def as_integer(text: str) -> str:
    return f"if({matches(text, INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def as_double(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    return (
        f"if({matches(text, DECIMAL_PATTERN)} AND {is_finite(number)}, {number}, NULL)"
    )


def as_boolean(text: str) -> str:
    return f"if({matches(text, '(?i)true|false')}, try_cast({text} AS BOOLEAN), NULL)"


def as_timestamp(text: str, pattern: str = DATE_TIME_PATTERN) -> str:
    return f"if({matches(text, pattern)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def surrogate_key(*parts: str) -> str:
    """Build a deterministic, collision-free string key from numeric and date expressions.

    The key is not hashed because digests do not compress and would make up two thirds of the stored fact table.
    """
    string_parts = ", ".join(f"coalesce(STRING({part}), '~')" for part in parts)
    return f"concat_ws('|', {string_parts})"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def file_suffix(path: str) -> str:
    """Return the lowercase file extension, or an empty string if there is none."""
    name = file_name(path)
    return f"if(contains({name}, '.'), lower(substring_index({name}, '.', -1)), '')"
