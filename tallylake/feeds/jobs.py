"""Jobs that process the feeds in the ``stored_files`` table. To read a folder directly, use ``read_folder_records``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.feeds import schemas
from tallylake.feeds.records import (
    summarize_records_by_file,
    select_feed_files,
    read_records,
)
from tallylake.sources.formats import FormatOptions
from tallylake.sources.tables import read_table


def _read_stored_records(
    spark: SparkSession, data_dir: str, options: FormatOptions = FormatOptions()
) -> DataFrame:
    return read_records(
        select_feed_files(read_table(spark, data_dir, "stored_files"), "feeds/"),
        options,
    )


def read_feed_files(
    spark: SparkSession, data_dir: str, options: FormatOptions = FormatOptions()
) -> DataFrame:
    """Parse each feed based on its file extension and count its valid and malformed records."""
    return summarize_records_by_file(_read_stored_records(spark, data_dir, options))


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema: field names, portable types and nullability."""
    return schemas.infer_schemas(_read_stored_records(spark, data_dir))


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed against the declared schema: missing or extra fields, wrong types, nulls and duplicates."""
    return schemas.validate(_read_stored_records(spark, data_dir))


def convert_feed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = "production",
    processed_at: datetime = datetime(2025, 3, 9),
) -> DataFrame:
    """Coerce all feeds to the declared schema, add audit columns and write them as one clean dataset."""
    return schemas.convert_records(
        _read_stored_records(spark, data_dir), output, environment, processed_at
    )
