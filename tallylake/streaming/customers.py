"""Customer totals maintained incrementally from the transaction streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import named_columns
from tallylake.sources.versioned import id_range
from tallylake.streaming.maintained import MaintainedTable
from tallylake.warehouse.incremental import (
    MEASURE_SCHEMA,
    TransactionLedger,
    apply_measure_deltas,
)
from tallylake.warehouse.marts import FOC_RATIO


class CustomerTotals(MaintainedTable):
    """Maintain sold and free-of-charge totals per customer from a stream of staged transaction records.

    A correction updates its transaction and may reassign it to another customer. Late-arriving older versions of a
    transaction are ignored.
    """

    columns = f"customer_id bigint, {MEASURE_SCHEMA}"
    keys = ("customer_id",)
    partition = id_range("customer_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = TransactionLedger(spark, f"{folder}/transactions")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch_id,
            apply_measure_deltas(
                self.table, batch_id, self.ledger.apply(batch_id, batch_df)
            ),
        )

    def result(self) -> DataFrame:
        measures = (
            "sold_quantity",
            "foc_quantity",
            "sold_transactions",
            "foc_transactions",
        )
        totals = {f"total_{measure}": measure for measure in measures}
        return (
            super()
            .result()
            .select("customer_id", *named_columns(**totals, foc_ratio=FOC_RATIO))
        )
