"""Jobs for file inventory, format round trips and Parquet layout reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.operators.relational import union_with_table_name, union_all
from tallylake.session import run_in_parallel
from tallylake.sources.folders import inventory
from tallylake.sources.footers import summarize_column_layout
from tallylake.sources.formats import FormatOptions, read_data, write_data
from tallylake.sources.tables import CUSTOMERS, RAW_TABLES, read_table, table_path
from tallylake.storage import new_folder_path

# Formats used to export tables to other systems.
EXCHANGE_FORMATS = {
    "csv": FormatOptions(),
    "tsv": FormatOptions(compression="gzip"),
    "json": FormatOptions(),
    "jsonl": FormatOptions(),
    "parquet": FormatOptions(compression="snappy"),
}


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each non-hidden stored file with its size, modification time, media type and detected format."""
    return inventory(read_table(spark, data_dir, "stored_files"))


def format_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = CUSTOMERS,
) -> DataFrame:
    """Write a table in each exchange format and return the rows read back, to show the round trip is lossless."""
    output = output or new_folder_path(spark, "formats")
    source_df = read_table(spark, data_dir, table)

    def write_and_read_back(file_format: str) -> DataFrame:
        options = EXCHANGE_FORMATS[file_format]
        path = write_data(source_df, output, f"{table}.{file_format}", options)
        return read_data(spark, path, source_df.schema, options).select(
            lit(file_format).alias("file_format"), "*"
        )

    return union_all(run_in_parallel(spark, write_and_read_back, EXCHANGE_FORMATS))


def parquet_layout_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*RAW_TABLES, "metric_points", "trace_spans"),
) -> DataFrame:
    """Report portable column types, format versions and row, file and row group counts for Parquet tables."""
    layouts = run_in_parallel(
        spark,
        lambda table: summarize_column_layout(spark, table_path(data_dir, table)),
        tables,
    )
    return union_with_table_name(dict(zip(tables, layouts)))
