"""Jobs that apply the relational operators to the raw sales and free-of-charge (FOC) tables."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import named_columns
from tallylake.operators.relational import (
    aggregate_by,
    deduplicate_with_counts,
    map_chunks,
    merge,
)
from tallylake.sources.tables import DECLARED_GRAIN, FOC, SALES, read_table
from tallylake.storage import materialize, new_folder_path, write_json, write_table

_ASCII_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def sales_foc_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the raw sales rows with free-of-charge totals by customer, month and material."""
    sales = read_table(spark, data_dir, SALES).select(
        *DECLARED_GRAIN, "transaction_id", "quantity"
    )
    foc_totals = (
        read_table(spark, data_dir, FOC)
        .groupBy(*DECLARED_GRAIN)
        .agg(*named_columns(foc_rows="count(*)", foc_quantity="sum(quantity_foc)"))
    )
    return merge(sales, foc_totals, DECLARED_GRAIN, "outer")


def grouped_sales_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw sales quantity statistics and distinct material counts per customer and year."""
    aggregates = {
        "quantity": ["count", "sum", "min", "max", "mean", "median", "std"],
        "material_code": ["nunique"],
    }
    aggregated_df = aggregate_by(
        read_table(spark, data_dir, SALES), ["customer_id", "year"], aggregates
    )
    return aggregated_df.withColumnRenamed("material_code_nunique", "material_codes")


def deduplicate_table(
    spark: SparkSession, data_dir: str, output: str | None = None, table: str = SALES
) -> DataFrame:
    """Write a deduplicated table and a row count report; return the distinct rows with their occurrence counts."""
    output = output or new_folder_path(spark, "deduplicated")
    distinct_df = materialize(
        deduplicate_with_counts(read_table(spark, data_dir, table))
    )
    write_table(distinct_df.drop("copies"), output, f"{table}_distinct")
    report = distinct_df.agg(
        *named_columns(
            rows_before="coalesce(sum(copies), 0)",
            rows_after="count(*)",
            rows_removed="rows_before - rows_after",
        )
    )
    write_json(spark, f"{output}/{table}_deduplication.json", report.first().asDict())
    return distinct_df


def _clean_free_goods(chunk: pd.DataFrame) -> pd.DataFrame:
    positive_rows = chunk[(chunk["quantity_foc"] > 0).fillna(False)]
    normalized_codes = (
        positive_rows["material_code"].str.strip(" ").str.translate(_ASCII_UPPER)
    )
    return positive_rows.assign(material_code=normalized_codes, chunk_rows=len(chunk))


def apply_chunked_user_function(
    spark: SparkSession, data_dir: str, chunk_rows: int = 10_000
) -> DataFrame:
    """Clean the free-of-charge rows with a user-defined pandas function, in chunks of at most ``chunk_rows`` rows."""
    schema = "foc_id bigint, customer_id bigint, material_code string, quantity_foc bigint, chunk_rows int"
    free_goods = read_table(spark, data_dir, FOC).select(
        "foc_id", "customer_id", "material_code", "quantity_foc"
    )
    return map_chunks(free_goods, _clean_free_goods, schema, chunk_rows)
