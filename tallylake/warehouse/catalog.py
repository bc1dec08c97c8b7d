"""The warehouse catalog: each model's layer, purpose, grain, keys and dependencies."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.session import create_local_df
from tallylake.sources.tables import CUSTOMERS, FOC, SALES

LAYERS = RAW, STAGING, INTERMEDIATE, MARTS = "Raw", "Staging", "Intermediate", "Marts"

# This view shuffles all raw transaction records. A full build reads it for the fact table, the tests and the catalog.
TRANSACTIONS_VIEW = "int_transactions_unified"

# Data owner and load type of each source table.
BUSINESS_METADATA = {
    CUSTOMERS: {"data_owner": "CRM Team", "load_type": "Full Refresh"},
    SALES: {"data_owner": "Sales Team", "load_type": "Incremental"},
    FOC: {"data_owner": "Marketing Team", "load_type": "Incremental"},
}


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    purpose: str
    grain: str
    keys: tuple[str, ...]
    depends_on: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def materialization(self) -> str:
        return "view" if self.layer in (STAGING, INTERMEDIATE) else "table"


_MODELS_IN_DEPENDENCY_ORDER = (
    Model(
        CUSTOMERS,
        RAW,
        "Customers as the CRM delivers them; personal data",
        "customer",
        ("customer_id",),
    ),
    Model(
        SALES,
        RAW,
        "Every delivery of a sales transaction",
        "delivery",
        ("transaction_id", "loaded_at"),
    ),
    Model(
        FOC,
        RAW,
        "Every delivery of a free-of-charge transaction",
        "delivery",
        ("foc_id", "loaded_at"),
    ),
    Model(
        "stg_customers",
        STAGING,
        "Customers with clean names, emails and countries",
        grain="customer",
        keys=("customer_id",),
        depends_on=(CUSTOMERS,),
    ),
    Model(
        "stg_sales_transactions",
        STAGING,
        "Sales deliveries, typed, dated and flagged as valid or not",
        grain="delivery",
        keys=("transaction_id", "loaded_at"),
        depends_on=(SALES,),
    ),
    Model(
        "stg_foc_transactions",
        STAGING,
        "Free-of-charge deliveries, typed, dated and flagged as valid or not",
        grain="delivery",
        keys=("transaction_id", "loaded_at"),
        depends_on=(FOC,),
    ),
    Model(
        "int_transactions_unified",
        INTERMEDIATE,
        "The current, valid version of every sold and free transaction",
        grain="transaction",
        keys=("transaction_type", "transaction_id"),
        depends_on=("stg_sales_transactions", "stg_foc_transactions"),
    ),
    Model(
        "int_customer_analytics",
        INTERMEDIATE,
        "Volume, frequency, order size and dependence on free goods",
        grain="customer",
        keys=("customer_id",),
        depends_on=("stg_customers", "int_transactions_unified"),
    ),
    Model(
        "fct_transactions",
        MARTS,
        "Sold and free quantities, with the persona in force",
        grain="customer, month and material",
        keys=("customer_id", "transaction_date", "material_id"),
        depends_on=("stg_customers", "int_transactions_unified"),
        partition_by=("period_key",),
    ),
    Model(
        "dim_customers",
        MARTS,
        "Customer key, current segment and volume score",
        grain="customer",
        keys=("customer_key",),
        depends_on=("stg_customers", "fct_transactions"),
    ),
    Model(
        "dim_material",
        MARTS,
        "Volume, reach and share of each material",
        grain="material",
        keys=("material_id",),
        depends_on=("fct_transactions",),
    ),
    Model(
        "marts_customer_summary",
        MARTS,
        "Columns per material for dashboards and segmentation",
        grain="customer",
        keys=("customer_id", "transaction_date"),
        depends_on=("stg_customers", "fct_transactions"),
    ),
    Model(
        "marts_persona_status_change",
        MARTS,
        "Each change of a customer's persona",
        grain="customer and period",
        keys=("customer_id", "period_key"),
    ),
)
MODELS = {model.name: model for model in _MODELS_IN_DEPENDENCY_ORDER}
DERIVED_MODELS = tuple(
    model.name for model in _MODELS_IN_DEPENDENCY_ORDER if model.layer != RAW
)


def select_models(
    selectors: Iterable[str] = (), with_upstream: bool = True
) -> list[str]:
    """Resolve model or layer names to derived models, in dependency order. Select all if no names are given."""
    selected: set[str] = set()
    for selector in list(selectors) or DERIVED_MODELS:
        matches = {
            name
            for name in DERIVED_MODELS
            if selector.lower() in (name, MODELS[name].layer.lower())
        }
        if not matches:
            raise ValueError(
                f"{selector!r} is neither a derived model nor a derived layer"
            )
        selected |= matches
    if with_upstream:
        for name in reversed(DERIVED_MODELS):
            if name in selected:
                selected.update(MODELS[name].depends_on)
    return [name for name in DERIVED_MODELS if name in selected]


def catalog_entry(table: str) -> Model:
    """Return a table's catalog entry. Unlisted tables come from ingestion, so they default to the raw layer."""
    return MODELS.get(table) or Model(
        table, RAW, "Landed from a further source", "source row", ()
    )


def describe_models(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    rows = [
        (
            model.name,
            model.layer,
            model.materialization,
            model.purpose,
            model.grain,
            model.keys,
            model.depends_on,
        )
        for model in map(catalog_entry, tables)
    ]
    schema = """
        table_name string, layer string, materialization string, purpose string, grain string,
        keys array<string>, depends_on array<string>"""
    return create_local_df(spark, rows, schema)
