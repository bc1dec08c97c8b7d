"""Incremental aggregation of new, corrected and cancelled transactions, without reprocessing history.

A ledger stores the latest version of each transaction. A newer version retracts the previous version's measures
and adds its own, and the resulting signed deltas are applied to the stored aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import (
    explode_structs,
    literal,
    named_columns,
    named_struct,
)
from tallylake.operators.relational import union_all
from tallylake.sources.versioned import (
    DELETED_COLUMN,
    IDS_PER_RANGE,
    UpsertTable,
    id_range,
)
from tallylake.storage import add_note, read_latest_metadata
from tallylake.warehouse.marts import FACT_GRAIN, MEASURES, aggregate_measures
from tallylake.warehouse.views import (
    DEFAULT_RULES,
    TRANSACTION_SOURCES,
    BusinessRules,
    stage_deliveries,
)

MEASURE_SCHEMA = ", ".join(f"{measure} bigint" for measure in MEASURES)

_TRANSACTION_TYPES = [
    source.transaction_type for source in TRANSACTION_SOURCES.values()
]
_GRAIN_SCHEMA = "customer_id bigint, period_key int, material_id int"
_BOOKING_STRUCT = f"struct<{_GRAIN_SCHEMA}, quantity bigint>"


class TransactionLedger:
    """Stores the latest version of each transaction: its booking (null if invalid) and the booking it replaced.

    Partitioned by ID range, so a load reads and rewrites only the partitions it inserts into or updates.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ):
        schema = f"""
            transaction_type string, transaction_id bigint, loaded_at timestamp_ntz,
            booking {_BOOKING_STRUCT}, replaced {_BOOKING_STRUCT}"""
        keys = ["transaction_id", "transaction_type"]
        self.table = UpsertTable(
            spark, path, schema, keys, derived=id_range("transaction_id", ids_per_range)
        )

    def apply(self, version: int, staged_df: DataFrame) -> DataFrame:
        """Upsert staged records and return the signed measure deltas. Stale records are ignored."""
        fields = (*FACT_GRAIN, "quantity")
        booking_sql = ", ".join(
            f"max_by({field}, loaded_at) AS {field}" for field in fields
        )
        incoming_df = staged_df.groupBy(*self.table.keys).agg(
            *named_columns(
                booking=f"if(max_by(is_valid, loaded_at), struct({booking_sql}), NULL)",
                loaded_at="max(loaded_at)",
            )
        )
        upserts_df = self.table.with_stored(incoming_df, before=version).where(
            "stored IS NULL OR loaded_at > stored.loaded_at"
        )
        self.table.write(
            version, upserts_df.select("*", *named_columns(replaced="stored.booking"))
        )

        signed_bookings = explode_structs(
            [
                named_struct(sign=1, side="booking"),
                named_struct(sign=-1, side="replaced"),
            ]
        )
        return (
            self.table.changes.read([version])
            .selectExpr("transaction_type", signed_bookings)
            .where("side IS NOT NULL")
            .select("transaction_type", "sign", "side.*")
            .select(
                *FACT_GRAIN,
                *named_columns(
                    **{name: f"sign * {expr}" for name, expr in MEASURES.items()}
                ),
            )
        )


def apply_measure_deltas(
    totals_table: UpsertTable, version: int, deltas_df: DataFrame
) -> DataFrame:
    """Return the changed rows of ``totals_table`` with deltas applied. Rows with no transactions are marked deleted."""
    net_deltas_df = aggregate_measures(deltas_df, *totals_table.keys).where(
        " OR ".join(f"{name} != 0" for name in MEASURES)
    )
    return (
        totals_table.with_stored(net_deltas_df, before=version)
        .select(
            *totals_table.keys,
            *named_columns(
                **{name: f"{name} + coalesce(stored.{name}, 0)" for name in MEASURES}
            ),
        )
        .select(
            "*",
            *named_columns(
                **{DELETED_COLUMN: "sold_transactions + foc_transactions = 0"}
            ),
        )
    )


class IncrementalFacts:
    """An incremental fact table, partitioned by period, that matches a full rebuild after each numbered increment."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: BusinessRules = DEFAULT_RULES,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.spark = spark
        self.rules = rules
        self.ledger = TransactionLedger(spark, f"{folder}/transactions", ids_per_range)
        schema = f"{_GRAIN_SCHEMA}, {MEASURE_SCHEMA}, last_increment int"
        self.facts = UpsertTable(
            spark, f"{folder}/facts", schema, FACT_GRAIN, partition_by=["period_key"]
        )
        self._loads = f"{folder}/loads"

    def last_increment(self) -> int:
        return max(self.facts.changes.versions(), default=0)

    def merge(
        self,
        sales_df: DataFrame,
        foc_df: DataFrame,
        increment: int | None = None,
        before: datetime | None = None,
    ) -> None:
        """Merge the records loaded after each source table's watermark, up to but excluding ``before``.

        ``increment`` defaults to the next number. Rerunning a completed increment is a no-op; an interrupted one
        resumes with its original watermarks.
        """
        last_applied = self.last_increment()
        increment = increment or last_applied + 1
        if increment <= last_applied:
            return
        if increment > last_applied + 1:
            raise ValueError(
                f"Increment {last_applied + 1} has to be applied before increment {increment}"
            )

        low_watermarks = self._last_loads(last_applied)
        pending_df = union_all(
            stage_deliveries(sales_df, foc_df, self.rules).values()
        ).where(_watermark_predicate(">", low_watermarks, "true"))
        if not self._last_loads(increment):
            batch_df = (
                pending_df.where(f"loaded_at < {literal(before)}")
                if before
                else pending_df
            )
            max_loaded_at = dict(
                batch_df.groupBy("transaction_type")
                .agg(*named_columns(newest="max(loaded_at)"))
                .collect()
            )
            high_watermarks = (
                dict.fromkeys(_TRANSACTION_TYPES) | low_watermarks | max_loaded_at
            )
            add_note(
                self.spark,
                f"{self._loads}/{increment}",
                {"last_loaded_at": high_watermarks},
            )

        deltas_df = self.ledger.apply(
            increment,
            pending_df.where(
                _watermark_predicate("<=", self._last_loads(increment), "false")
            ),
        )
        changed_df = apply_measure_deltas(self.facts, increment, deltas_df)
        self.facts.write(
            increment,
            changed_df.select("*", *named_columns(last_increment=str(increment))),
        )

    def _last_loads(self, increment: int) -> dict[str, datetime | None]:
        """Return the increment's watermarks, one per transaction type because the two tables land separately."""
        watermarks = read_latest_metadata(self.spark, f"{self._loads}/{increment}").get(
            "last_loaded_at", {}
        )
        return {
            txn_type: watermark and datetime.fromisoformat(watermark)
            for txn_type, watermark in watermarks.items()
        }


def _watermark_predicate(
    operator: str, watermarks: dict[str, datetime | None], default_predicate: str
) -> str:
    """Build a SQL predicate that compares ``loaded_at`` with the watermark for the row's transaction type."""
    predicates = {
        txn_type: f"loaded_at {operator} {literal(watermark)}"
        for txn_type, watermark in watermarks.items()
        if watermark
    }
    return " OR ".join(
        f"transaction_type = {literal(txn_type)} AND {predicates.get(txn_type, default_predicate)}"
        for txn_type in _TRANSACTION_TYPES
    )
