"""Strict JSON parsing on the VARIANT type. Values of the wrong JSON type return null instead of being coerced."""

from tallylake.functions.sql import literal

# Spark's parser rejects longer strings, and much larger values, in the same way it rejects invalid JSON.
SAFE_BYTES = 20_000_000

# Maximum element nesting depth at which an oversized array can still be split before parsing.
SPLIT_DEPTH = 32

_SPACE = literal(" \t\r\n")
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def parse_json_strict(text: str) -> str:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    ``try_parse_json`` stops after the first value and ignores trailing content. Wrapping the text in an array, with
    its own hash as a trailing sentinel, verifies that the parser consumed all of it.
    """
    pair = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_complete = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    return f"transform(array({pair}), pair -> if({is_complete}, try_variant_get(pair, '$[0]', 'variant'), NULL))[0]"


def parse_or_raise(text: str, source: str) -> str:
    """Like ``parse_json_strict``, but raise an error if an object or array may have failed only due to its size."""
    trimmed = f"btrim({text}, {_SPACE})"
    is_oversized = f"octet_length({text}) > {SAFE_BYTES} AND left({trimmed}, 1) || right({trimmed}, 1) IN ('{{}}', '[]')"
    message = f"{source} || ' holds a JSON value of ' || octet_length({text}) || ' bytes that is invalid or too large'"
    return f"coalesce({parse_json_strict(text)}, if({is_oversized}, raise_error({message}), NULL))"


def large_array_elements(text: str, source: str) -> str:
    """Split a valid JSON array that is too large to parse at once into element strings; return null otherwise."""
    nested = "(?!)"
    for _ in range(SPLIT_DEPTH):
        nested = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|{nested})*+[\]}}]'
    element_pattern = literal(
        rf'(?:\A\[|(?!\A)\G,)((?:[^\[\]{{}}",]++|{_STRING}|{nested})++)'
    )
    trimmed = f"btrim({text}, {_SPACE})"
    is_complete = f"{trimmed} = '[' || array_join(elements, ',') || ']'"
    is_valid = (
        f"forall(elements, element -> {parse_or_raise('element', source)} IS NOT NULL)"
    )
    validator = f"elements -> if({is_complete} AND {is_valid}, elements, NULL)"
    elements = f"transform(array(regexp_extract_all({trimmed}, {element_pattern}, 1)), {validator})[0]"
    return f"if(octet_length({text}) > {SAFE_BYTES}, {elements}, NULL)"


def parse_numbers_as_text(text: str) -> str:
    """Parse valid JSON as a variant with numbers as strings, preserving their original formatting."""
    return f"""try_parse_json(regexp_replace({text}, {literal(_STRING_OR_NUMBER)}, '"$1$2"'))"""


def json_type(value: str) -> str:
    """Return INTEGER (up to 64 bits), FLOAT, BOOLEAN, STRING, OBJECT or ARRAY, or null for a JSON null."""
    return f"""
        CASE left(schema_of_variant({value}), 3)
            WHEN 'STR' THEN 'STRING' WHEN 'BIG' THEN 'INTEGER' WHEN 'DEC' THEN 'FLOAT' WHEN 'BOO' THEN 'BOOLEAN'
            WHEN 'DOU' THEN 'FLOAT' WHEN 'OBJ' THEN 'OBJECT' WHEN 'ARR' THEN 'ARRAY'
        END"""


def _get_typed_value(value: str, path: str, type_predicate: str, sql_type: str) -> str:
    variant = f"try_variant_get({value}, '${path}', 'variant')"
    return f"if(schema_of_variant({variant}) {type_predicate}, try_variant_get({value}, '${path}', '{sql_type}'), NULL)"


def string_at(value: str, path: str = "") -> str:
    return _get_typed_value(value, path, "= 'STRING'", "string")


def integer_at(value: str, path: str = "") -> str:
    return _get_typed_value(value, path, "= 'BIGINT'", "bigint")


def number_at(value: str, path: str = "") -> str:
    return _get_typed_value(value, path, "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'", "double")


def boolean_at(value: str, path: str = "") -> str:
    return _get_typed_value(value, path, "= 'BOOLEAN'", "boolean")


def array_at(value: str, path: str = "") -> str:
    return f"try_variant_get({value}, '${path}', 'array<variant>')"


def object_at(value: str, path: str = "") -> str:
    return f"try_variant_get({value}, '${path}', 'map<string, variant>')"


def strings_at(value: str, path: str) -> str:
    """Return the distinct strings in the array at ``path``, or an empty array if there is none."""
    strings = f"array_compact(transform({array_at(value, path)}, item -> {string_at('item')}))"
    return f"coalesce(array_distinct({strings}), array())"
