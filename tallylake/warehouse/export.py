"""Export the fact table for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns
from tallylake.operators.relational import uniform_sample, union_all
from tallylake.session import run_in_parallel
from tallylake.sources.formats import read_data, write_data
from tallylake.warehouse.marts import FACT_GRAIN
from tallylake.warehouse.store import Warehouse

SAMPLE_ROWS = 1000

_CONTROL_TOTALS = {
    "first_date": "min(transaction_date)",
    "last_date": "max(transaction_date)",
    "customers": "count(DISTINCT customer_id)",
    "materials": "count(DISTINCT material_id)",
    "sold_quantity": "sum(sold_quantity)",
}


def export_facts(
    warehouse: Warehouse,
    output_dir: str,
    sample_size: int = SAMPLE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Write the fact table as CSV and Parquet and a random sample as CSV; return control totals of the files."""
    facts_df = warehouse.table("fct_transactions")
    exports = {
        "csv": ("fct_transactions.csv", facts_df),
        "parquet": ("fct_transactions.parquet", facts_df),
        "sample": (
            "fct_transactions_sample.csv",
            uniform_sample(facts_df, FACT_GRAIN, sample_size, seed),
        ),
    }

    def run_export(export_name: str) -> DataFrame:
        file_name, df = exports[export_name]
        exported_df = read_data(
            warehouse.spark, write_data(df, output_dir, file_name), df.schema
        )
        total_exprs = (
            dict.fromkeys(_CONTROL_TOTALS, "NULL")
            if export_name == "sample"
            else _CONTROL_TOTALS
        )
        return exported_df.agg(
            *named_columns(
                export_name=literal(export_name), row_count="count(*)", **total_exprs
            )
        )

    return union_all(run_in_parallel(warehouse.spark, run_export, exports))
