"""Parse feed files into records and fields.

Spark's CSV reader applies one header to all files, and its JSON reader one schema. Feeds need a schema per file, so
they are read as rows of ``path`` and ``content`` and parsed with built-in functions in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallylake.functions.json_values import (
    array_at,
    json_type,
    large_array_elements,
    object_at,
    parse_numbers_as_text,
    parse_or_raise,
)
from tallylake.functions.sql import (
    explode_structs,
    literal,
    lookup,
    named_columns,
    evaluate_once,
    named_struct,
)
from tallylake.functions.text import file_suffix
from tallylake.session import task_count
from tallylake.sources.folders import IS_VISIBLE, read_folder
from tallylake.sources.formats import DEFAULT_FORMAT, FORMAT_BY_EXTENSION, FormatOptions

IS_DELIMITED = "file_format IN ('csv', 'tsv')"
RECORDS_PER_CHUNK = 1000

_LINE_END = r"\r?\n"
_TEXT_FORMATS = {
    suffix: name for suffix, name in FORMAT_BY_EXTENSION.items() if name != "parquet"
}
_COMPRESSION_SUFFIX = r"(?i)\.(gz|bz2|zst|lz4)\z"


def select_feed_files(
    files: DataFrame, prefix: str = "", options: FormatOptions = FormatOptions()
) -> DataFrame:
    """Select the non-hidden files under a path prefix and derive ``file_format`` from the file extension."""
    path_expr = (
        f"regexp_replace(path, {literal(_COMPRESSION_SUFFIX)}, '')"
        if options.compression
        else "path"
    )
    return files.where(f"startswith(path, {literal(prefix)}) AND {IS_VISIBLE}").select(
        "path",
        *named_columns(
            file_format=lookup(
                file_suffix(path_expr), _TEXT_FORMATS, literal(DEFAULT_FORMAT)
            )
        ),
        "content",
    )


def read_folder_records(
    spark: SparkSession, folder: str, options: FormatOptions = FormatOptions()
) -> DataFrame:
    """Read the feed files in a storage folder and parse them with ``read_records``."""
    return read_records(
        select_feed_files(read_folder(spark, folder, options), options=options), options
    )


class _Dialect:
    """Regex patterns for parsing delimited text. A field is treated as quoted only if it has a closing quote, so a
    record truncated inside quotes does not consume the following records."""

    def __init__(self, separator: str, quote: str):
        if len(separator) != 1 or len(quote) != 1:
            raise ValueError("The separator and the quote must be one character each")
        self.separator, self.quote = separator, quote
        s, q = (f"\\x{{{ord(character):x}}}" for character in (separator, quote))
        field = rf"(?>{q}(?:[^{q}]++|{q}{q})*+{q}(?={s}|\r?\n|\z)|(?:[^{s}\r\n]++|\r(?!\n))*+)"
        self._record = literal(rf"({field}(?:{s}{field})*+)(?:\r?\n|\z)")
        self._field = literal(f"{s}({field})")

    def records(self, content: str) -> str:
        return f"array_remove(regexp_extract_all({content}, {self._record}, 1), '')"

    def values(self, line: str) -> str:
        quote = literal(self.quote)
        is_quoted = f"startswith(field, {quote}) AND endswith(field, {quote}) AND length(field) > 1"
        unquoted = f"replace(substr(field, 2, length(field) - 2), {literal(self.quote * 2)}, {quote})"
        fields = (
            f"regexp_extract_all({literal(self.separator)} || {line}, {self._field}, 1)"
        )
        return f"transform({fields}, field -> nullif(if({is_quoted}, {unquoted}, field), ''))"


def read_records(
    feeds: DataFrame, options: FormatOptions = FormatOptions()
) -> DataFrame:
    """Parse feed files into rows of ``path``, ``file_format``, ``status``, ``raw_record`` and ``fields``.

    A record's ``status`` is ``good`` or ``bad``. Every file, even an empty one, also gets one ``header`` row whose
    fields are its header names. Each field is a struct of ``name``, ``json_type`` and ``text``; null values have
    null text. Only bad records keep their raw text, and they have no fields.
    """
    # Parsing costs far more than shuffling the text, so repartition first to spread large files across tasks.
    chunk_id = expr(f"position DIV {RECORDS_PER_CHUNK}")
    raw_records = _split_files(feeds, options).repartition(
        task_count(feeds.sparkSession), "path", chunk_id
    )
    parsed = named_struct(
        values=_case_by_dialect(options, lambda dialect: dialect.values("piece.text")),
        typed=f"if(is_json_text, {parse_or_raise('piece.text', 'path')}, piece.typed)",
        spelled=f"if(is_json_text, {parse_numbers_as_text('piece.text')}, piece.spelled)",
    )
    header_fields = (
        f"transform(array_compact(names), name -> {_field('name', 'STRING(NULL)')})"
    )
    delimited_fields = (
        f"zip_with(names, values, (name, value) -> {_field('name', 'value')})"
    )
    raw_value = f"if({json_type('member.value')} IN ('INTEGER', 'FLOAT'), spelling, member.value)"
    json_field = _field(
        "member.key", f"try_cast({raw_value} AS STRING)", json_type("member.value")
    )
    fields = f"""
        CASE
            WHEN position = 0 THEN {header_fields}
            WHEN NOT {IS_DELIMITED} THEN zip_with(
                map_entries({object_at("typed")}), map_values({object_at("spelled")}), (member, spelling) -> {json_field})
            WHEN size(values) = size(names) THEN filter({delimited_fields}, cell -> cell.name IS NOT NULL)
        END"""
    return (
        raw_records.selectExpr("*", explode_structs([parsed]))
        .select(
            "path",
            "file_format",
            "position",
            "piece",
            *named_columns(fields=evaluate_once(fields)),
        )
        .selectExpr(
            "path",
            "file_format",
            "CASE WHEN position = 0 THEN 'header' WHEN fields IS NULL THEN 'bad' ELSE 'good' END AS status",
            "if(fields IS NULL, coalesce(piece.text, to_json(piece.typed)), NULL) AS raw_record",
            "coalesce(fields, array()) AS fields",
        )
    )


def _field(name: str, text: str, type_expr: str = "STRING(NULL)") -> str:
    return named_struct(name=name, json_type=type_expr, text=text)


def _case_by_dialect(
    options: FormatOptions, build_expr: Callable[[_Dialect], str]
) -> str:
    csv, tsv = (
        build_expr(_Dialect(options.separator_for(name), options.quote))
        for name in ("csv", "tsv")
    )
    return f"CASE file_format WHEN 'csv' THEN {csv} WHEN 'tsv' THEN {tsv} END"


def _split_files(feeds: DataFrame, options: FormatOptions) -> DataFrame:
    """Explode each file into one row per record, with the file's header ``names``.

    Records start at ``position`` 1; position 0 is a placeholder row for the file. ``piece`` holds the record's raw
    text or, for a valid JSON array, one parsed element. Large arrays are split into unparsed element strings.
    """
    elements = (
        f"if(file_format = 'json', {large_array_elements('content', 'path')}, NULL)"
    )
    parse_whole_file = "file_format = 'json' AND elements IS NULL"
    split_content = named_struct(
        texts=f"""
            CASE file_format
                WHEN 'json' THEN coalesce(elements, array_remove(array(content), ''))
                WHEN 'jsonl' THEN array_remove(split(content, {literal(_LINE_END)}), '')
                ELSE {_case_by_dialect(options, lambda dialect: dialect.records("content"))}
            END""",
        typed=f"if({parse_whole_file}, {array_at(parse_or_raise('content', 'path'))}, NULL)",
        spelled=f"if({parse_whole_file}, {array_at(parse_numbers_as_text('content'))}, NULL)",
        is_json_text="file_format = 'jsonl' OR elements IS NOT NULL",
    )
    first_row = _case_by_dialect(
        options, lambda dialect: dialect.values("get(texts, 0)")
    )
    column_names = (
        first_row
        if options.header
        else f"transform({first_row}, (value, position) -> '_c' || position)"
    )
    data_rows = (
        f"if({IS_DELIMITED} AND {options.header}, slice(texts, 2, size(texts)), texts)"
    )
    records = f"""
        coalesce(
            zip_with(typed, spelled, (value, spelling) -> {named_struct(text="NULL", typed="value", spelled="spelling")}),
            transform({data_rows}, text -> {named_struct(text="text", typed="NULL", spelled="NULL")}))"""
    return (
        feeds.select("*", *named_columns(elements=evaluate_once(elements)))
        .selectExpr("path", "file_format", explode_structs([split_content]))
        .select("*", *named_columns(names=f"coalesce({column_names}, array())"))
        .selectExpr(
            "path",
            "file_format",
            "names",
            "is_json_text",
            f"posexplode(array(NULL) || {records}) AS (position, piece)",
        )
    )


def summarize_records_by_file(records: DataFrame) -> DataFrame:
    """Return the good and bad record counts and the distinct field names for each file."""
    return records.groupBy("path", "file_format").agg(
        *named_columns(
            good_records="count_if(status = 'good')",
            bad_records="count_if(status = 'bad')",
            field_names="array_sort(array_distinct(flatten(collect_set(fields.name))))",
        )
    )
