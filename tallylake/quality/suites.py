"""Data quality suites for the raw tables and downstream models."""

from tallylake.functions.text import EMAIL_PATTERN
from tallylake.quality.checks import Check
from tallylake.sources.tables import CUSTOMERS, DECLARED_GRAIN, FOC, SALES
from tallylake.warehouse.views import DEFAULT_RULES, TRANSACTION_SOURCES

# Data contract with the source systems: expected row counts and required columns.
EXPECTED_ROWS = {CUSTOMERS: 59, SALES: 500_000, FOC: 500_000}
REQUIRED_COLUMNS = {
    CUSTOMERS: ("customer_id", "first_name", "last_name", "email"),
    SALES: (*DECLARED_GRAIN, "quantity"),
    FOC: (*DECLARED_GRAIN, "quantity_foc"),
}

RAW_EXPECTATIONS = {
    CUSTOMERS: [
        Check("row_count", minimum=50, maximum=70),
        *(
            Check("not_null", column)
            for column in ("customer_id", "first_name", "last_name", "phone")
        ),
        Check("unique", "customer_id"),
        Check("unique", "email"),
        Check("regex", "email", pattern=EMAIL_PATTERN),
    ],
    **{
        table: [
            Check("row_count", minimum=450_000, maximum=550_000),
            *(Check("not_null", column) for column in DECLARED_GRAIN),
            Check(
                "between",
                "year",
                minimum=DEFAULT_RULES.first_year,
                maximum=DEFAULT_RULES.last_year,
            ),
            Check("in_set", "month", values=range(1, 13)),
            Check("numeric_type", source.quantity_column),
        ]
        for table, source in TRANSACTION_SOURCES.items()
    },
}

_STAGED_TRANSACTION_TESTS = [
    Check("not_null", "customer_id"),
    Check("unique", "transaction_id"),
    Check("relationships", "customer_id", parent="stg_customers"),
    Check("positive_values", "quantity"),
]

# Tests for the staging, intermediate and fact models.
MODEL_TESTS = {
    "stg_customers": [
        Check("not_null", "first_name"),
        Check("not_null", "last_name"),
        Check("unique", "customer_id"),
        Check("accepted_values", "email_missing_flag", values=(0, 1)),
    ],
    "stg_sales_transactions": _STAGED_TRANSACTION_TESTS,
    "stg_foc_transactions": _STAGED_TRANSACTION_TESTS,
    "int_customer_analytics": [
        Check("accepted_range", "foc_ratio", minimum=0, maximum=1)
    ],
    "fct_transactions": [
        Check("unique", "surrogate_id"),
        Check("relationships", "customer_id", parent="stg_customers"),
        Check(
            "expression_is_true",
            "total_transactions",
            expression="sold_transactions + foc_transactions > 0",
        ),
    ],
}

# Tests for the dimension tables and reporting marts.
DIMENSION_TESTS = {
    "dim_customers": [
        Check("unique", "customer_key"),
        Check("accepted_range", "score", minimum=0, maximum=1),
    ],
    "dim_material": [
        Check("unique", "material_id"),
        Check("accepted_range", "sold_pct", minimum=0, maximum=100),
    ],
    "marts_customer_summary": [
        Check("not_null", "customer_id"),
        Check("unique", "surrogate_id"),
    ],
    "marts_persona_status_change": [
        Check("not_null", "new_persona"),
        Check(
            "expression_is_true",
            "persona_changes",
            expression="old_persona IS DISTINCT FROM new_persona",
        ),
    ],
}
