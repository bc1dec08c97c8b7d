"""Inspect a table's Parquet file layout using only footer metadata."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.sql import literal, named_columns
from tallylake.session import task_count
from tallylake.sources.listing import resolve_arrow_path, below, list_files
from tallylake.storage import qualify_path, materialize

_FOOTER_SCHEMA = """
    path string, size_bytes bigint, format_version string, row_groups bigint, row_count bigint,
    columns array<struct<column_name: string, data_type: string>>, error string"""

# Matches marker, checksum and temporary files, but not partition folders whose column name starts with an underscore.
_NON_DATA_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*(?:/|\z))"

_PORTABLE_TYPES = {
    "INTEGER": pa.types.is_integer,
    "FLOAT": pa.types.is_floating,
    "BOOLEAN": pa.types.is_boolean,
    "TIMESTAMP": pa.types.is_timestamp,
}


def _parse_footer(footer: pq.FileMetaData) -> dict:
    def to_portable_type(arrow_type: pa.DataType) -> str:
        return next(
            (
                name
                for name, predicate in _PORTABLE_TYPES.items()
                if predicate(arrow_type)
            ),
            "STRING",
        )

    return {
        "format_version": footer.format_version,
        "row_groups": footer.num_row_groups,
        "row_count": footer.num_rows,
        "columns": [
            (field.name, to_portable_type(field.type))
            for field in footer.schema.to_arrow_schema()
        ],
    }


def read_parquet_footers(spark: SparkSession, location: str) -> DataFrame:
    """Read the size, format version, row group and row counts, and schema of a Parquet file or each data file in a folder.

    Raises ``FileNotFoundError`` if the location does not exist and ``ValueError`` if a file is not valid Parquet.
    """
    listing = (
        list_files(spark, location)
        .where(f"path NOT RLIKE {literal(_NON_DATA_PATH_PATTERN)}")
        .select("path", "size_bytes")
    )
    qualified_path = qualify_path(spark, location)
    schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(qualified_path)
        for batch in batches:
            entries = batch.to_pylist()
            for entry in entries:
                try:
                    entry.update(
                        _parse_footer(
                            pq.read_metadata(
                                below(root, entry["path"]), filesystem=filesystem
                            )
                        )
                    )
                except (OSError, pa.ArrowException) as error:
                    entry["error"] = (
                        f"{below(location, entry['path'])} cannot be read as Parquet: {error}"
                    )
            yield pa.RecordBatch.from_pylist(entries, schema)

    footers = materialize(
        listing.repartition(task_count(spark), "path").mapInArrow(
            read_footers, _FOOTER_SCHEMA
        )
    )
    file_count, error = footers.selectExpr("count(*)", "min(error)").first()
    if error or not file_count:
        raise ValueError(error or f"{location} holds no Parquet file")
    return footers.drop("error")


def summarize_file_layout(spark: SparkSession, location: str) -> DataFrame:
    """Summarize a dataset's file count, file sizes, row groups and rows by Parquet format version."""
    agg_exprs = {
        name: f"sum({name})" for name in ("size_bytes", "row_groups", "row_count")
    }
    by_version = read_parquet_footers(spark, location).groupBy("format_version")
    return by_version.agg(
        *named_columns(files="count(*)", largest_bytes="max(size_bytes)", **agg_exprs)
    )


def summarize_column_layout(spark: SparkSession, location: str) -> DataFrame:
    """List the first file's columns and their portable types, with dataset-wide row, file and row group counts."""
    agg_exprs = {
        "row_count": "sum(row_count)",
        "files": "count(*)",
        "row_groups": "sum(row_groups)",
        "format_versions": "sort_array(collect_set(format_version))",
    }
    return (
        read_parquet_footers(spark, location)
        .agg(*named_columns(columns="min_by(columns, path)", **agg_exprs))
        .selectExpr("posexplode(columns) AS (position, described)", *agg_exprs)
        .selectExpr(
            "described.column_name",
            "position + 1 AS ordinal",
            "described.data_type",
            *agg_exprs,
        )
    )
