"""Staging and intermediate models.

Each model is a single Spark SQL statement in ``models/``. The same SQL is published as a catalog view and run
against DataFrames by the functions in this module.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cache
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from tallylake.functions.sql import literal
from tallylake.functions.text import EMAIL_PATTERN, matches, material_id
from tallylake.functions.times import period_date
from tallylake.sources.tables import FOC, SALES

MONTH_IS_VALID = "month BETWEEN 1 AND 12"


@dataclass(frozen=True)
class BusinessRules:
    """Valid booking years and the free-of-charge (FOC) ratio threshold for flagging a customer as FOC-dependent."""

    first_year: int = 2020
    last_year: int = 2024
    foc_threshold: float = 0.1

    @property
    def year_is_valid(self) -> str:
        return f"year BETWEEN {self.first_year} AND {self.last_year}"

    @property
    def first_period(self) -> int:
        return self.first_year * 100 + 1

    @property
    def last_period(self) -> int:
        return self.last_year * 100 + 12

    @property
    def last_month(self) -> date:
        return date(self.last_year, 12, 1)


@dataclass(frozen=True)
class TransactionSource:
    """Transaction type and source-specific column names of a raw quantity table (sales or FOC)."""

    transaction_type: str
    id_column: str
    quantity_column: str


DEFAULT_RULES = BusinessRules()
TRANSACTION_SOURCES = {
    SALES: TransactionSource("sold", "transaction_id", "quantity"),
    FOC: TransactionSource("foc", "foc_id", "quantity_foc"),
}
RAW_TABLE_BY_STAGING_MODEL = {
    "stg_sales_transactions": SALES,
    "stg_foc_transactions": FOC,
}


@cache
def _load_template(name: str) -> Template:
    return Template(
        (files(__package__) / "models" / f"{name}.sql").read_text(encoding="utf-8")
    )


def render_model_sql(model: str, rules: BusinessRules = DEFAULT_RULES) -> str:
    """Render a model's SQL, leaving ``$<name>`` placeholders for its upstream tables and models."""
    substitutions = {
        "email_is_valid": matches("trim(email)", EMAIL_PATTERN),
        "year_is_valid": rules.year_is_valid,
        "month_is_valid": MONTH_IS_VALID,
        "material_id": material_id("material_code"),
        "period_date": period_date("period_key"),
        "foc_threshold": literal(rules.foc_threshold),
    }
    if raw_table := RAW_TABLE_BY_STAGING_MODEL.get(model):
        return _load_template("stg_transactions").substitute(
            substitutions,
            deliveries=f"${raw_table}",
            **vars(TRANSACTION_SOURCES[raw_table]),
        )
    return _load_template(model).safe_substitute(substitutions)


def _run_model(model: str, rules: BusinessRules, **inputs: DataFrame) -> DataFrame:
    escaped_sql = render_model_sql(model, rules).replace("{", "{{").replace("}", "}}")
    statement = Template(escaped_sql).substitute(
        {name: f"{{{name}}}" for name in inputs}
    )
    return next(iter(inputs.values())).sparkSession.sql(statement, **inputs)


def stage_customers(raw_customer: DataFrame) -> DataFrame:
    """Clean customer names, validate emails and standardize countries, returning one row per raw row."""
    return _run_model("stg_customers", DEFAULT_RULES, raw_customer=raw_customer)


def stage_deliveries(
    sales: DataFrame, foc: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the sales and FOC staging models, keyed by model name.

    Every raw row is retained, with typed columns, a period date and a validity flag.
    """
    raw_tables = {SALES: sales, FOC: foc}
    return {
        model: _run_model(model, rules, **{table: raw_tables[table]})
        for model, table in RAW_TABLE_BY_STAGING_MODEL.items()
    }


def get_current_transactions(
    sales: DataFrame, foc: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest record per sales or FOC transaction, excluding transactions whose latest record is invalid."""
    return _run_model(
        "int_transactions_unified", rules, **stage_deliveries(sales, foc, rules)
    )


def compute_customer_analytics(
    customers: DataFrame, transactions: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute volume, order frequency, median order sizes and FOC dependency for each customer."""
    return _run_model(
        "int_customer_analytics",
        rules,
        stg_customers=customers,
        int_transactions_unified=transactions,
    )
