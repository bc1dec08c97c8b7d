"""Schema inference, validation and type coercion for feed records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.feeds.records import IS_DELIMITED
from tallylake.functions.sql import literal, lookup, named_columns, quoted, named_struct
from tallylake.functions.text import (
    DECIMAL_PATTERN,
    as_boolean,
    as_double,
    as_integer,
    as_timestamp,
    matches,
)
from tallylake.storage import write_table

ACCOUNT_SCHEMA = {
    "customer_id": "INTEGER",
    "customer_name": "STRING",
    "industry": "STRING",
    "country": "STRING",
    "annual_revenue": "FLOAT",
    "contract_start": "TIMESTAMP",
    "is_active": "BOOLEAN",
    "risk_score": "FLOAT",
}

_TYPE_PARSERS = {
    "INTEGER": as_integer,
    "FLOAT": as_double,
    "BOOLEAN": as_boolean,
    "TIMESTAMP": as_timestamp,
}

_VALUE_TYPE = f"""
    CASE
        WHEN NOT {IS_DELIMITED} THEN json_type
        WHEN {as_integer("trim(text)")} IS NOT NULL THEN 'INTEGER'
        WHEN {matches("trim(text)", DECIMAL_PATTERN)} THEN 'FLOAT'
        WHEN {as_boolean("trim(text)")} IS NOT NULL THEN 'BOOLEAN'
        WHEN text IS NOT NULL THEN 'STRING'
    END"""


def _field_statistics(records: DataFrame) -> DataFrame:
    """Compute ``data_type`` and the non-null count (``filled``) per file and field, weighting rows by ``copies``.

    Each file also gets a sentinel row with a null ``field_name``, where ``filled`` counts its good records and
    ``different`` counts their input rows. This avoids a second scan of the files.
    """
    sentinel = named_struct(
        name="STRING(NULL)",
        json_type="STRING(NULL)",
        text="if(status = 'good', '', NULL)",
    )
    return (
        records.selectExpr(
            "path", "file_format", "copies", f"inline(array_append(fields, {sentinel}))"
        )
        .select(
            "path",
            "copies",
            "text",
            *named_columns(field_name="name", value_type=_VALUE_TYPE),
        )
        .groupBy("path", "field_name", "value_type")
        .agg(
            *named_columns(
                filled="sum(if(text IS NULL, 0, copies))", different="count(text)"
            )
        )
        .groupBy("path", "field_name")
        .agg(
            *named_columns(
                filled="sum(filled)",
                different="sum(different)",
                types="array_sort(collect_set(value_type))",
            )
        )
        .select(
            "*",
            *named_columns(data_type="""
                    CASE
                        WHEN size(types) = 1 THEN types[0]
                        WHEN types = array('FLOAT', 'INTEGER') THEN 'FLOAT'
                        ELSE 'STRING'
                    END"""),
        )
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's schema: every field's nullability and the portable type that fits all its values."""
    good_record_count = (
        "max(if(field_name IS NULL, filled, 0)) OVER (PARTITION BY path)"
    )
    return (
        _field_statistics(records.select("*", *named_columns(copies="1L")))
        .select(
            "path",
            "field_name",
            "data_type",
            *named_columns(nullable=f"filled < {good_record_count}"),
        )
        .where("field_name IS NOT NULL")
    )


def validate(
    records: DataFrame, schema: Mapping[str, str] = ACCOUNT_SCHEMA
) -> DataFrame:
    """Validate each file against the declared schema.

    Reports missing fields, extra fields, numeric type mismatches, and null and duplicate counts. Only missing
    fields make a file invalid.
    """
    # Deduplicate on non-null fields so that missing and null values compare equal. Keep null fields for their names.
    null_fields = "array_distinct(flatten(collect_set(filter(fields, field -> field.text IS NULL))))"
    distinct_records = (
        records.select(
            "*",
            *named_columns(
                filled="sort_array(filter(fields, field -> field.text IS NOT NULL))"
            ),
        )
        .groupBy("path", "file_format", "status", "filled")
        .agg(*named_columns(copies="count(*)", fields=f"filled || {null_fields}"))
    )
    expected_names = f"array({', '.join(map(literal, sorted(schema)))})"
    expected_type = lookup("field_name", dict(schema))
    is_type_mismatch = f"{expected_type} IN ('INTEGER', 'FLOAT') AND data_type NOT IN ('INTEGER', {expected_type})"
    file_stats = (
        _field_statistics(distinct_records)
        .groupBy("path")
        .agg(
            *named_columns(
                found="sort_array(collect_list(field_name))",
                mistyped=f"sort_array(collect_list(if({is_type_mismatch}, field_name, NULL)))",
                records="sum(if(field_name IS NULL, filled, 0))",
                distinct_records="sum(if(field_name IS NULL, different, 0))",
                filled_cells="sum(if(field_name IS NULL, 0, filled))",
            )
        )
    )
    return file_stats.select(
        "path",
        *named_columns(
            is_valid=f"size(array_except({expected_names}, found)) = 0",
            missing_fields=f"array_except({expected_names}, found)",
            extra_fields=f"array_except(found, {expected_names})",
            wrong_type_fields="mistyped",
            null_cells="greatest(records * size(found) - filled_cells, 0)",
            duplicate_records="records - distinct_records",
        ),
    )


def coerce(records: DataFrame, schema: Mapping[str, str] = ACCOUNT_SCHEMA) -> DataFrame:
    """Cast records to one typed column per schema field. Missing, nested and unparseable values become null."""
    scalars = "filter(fields, field -> coalesce(field.json_type, '') NOT IN ('OBJECT', 'ARRAY'))"
    text_exprs = {
        name: f"get(filter(_scalars, field -> field.name = {literal(name)}), 0).text"
        for name in schema
    }
    cast_exprs = {
        name: (
            quoted(name)
            if data_type == "STRING"
            else _TYPE_PARSERS[data_type](f"trim({quoted(name)})")
        )
        for name, data_type in schema.items()
    }
    metadata_cols = ("path", "status", "raw_record")
    return (
        records.where("status != 'header'")
        .select(*metadata_cols, *named_columns(_scalars=scalars))
        .select(*metadata_cols, *named_columns(**text_exprs))
        .select(*metadata_cols, *named_columns(**cast_exprs))
    )


def convert_records(
    records: DataFrame,
    folder: str | None,
    environment: str,
    processed_at: datetime,
    schema: Mapping[str, str] = ACCOUNT_SCHEMA,
) -> DataFrame:
    """Write the ``accounts`` table in a single pass and return its good records.

    The ``status=good`` partition holds the coerced records with audit columns; ``status=bad`` holds the quarantined
    records with their path and raw text.
    """
    output_df = coerce(records, schema).select(
        "*",
        *named_columns(
            environment=literal(environment), processed_at=literal(processed_at)
        ),
    )
    written_df = write_table(
        output_df, folder, "accounts", partition_by=["status"], rebalance=False
    )
    return written_df.where("status = 'good'").drop("status", "raw_record")
