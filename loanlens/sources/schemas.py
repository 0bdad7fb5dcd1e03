"""Explicit schemas of the raw inputs and the staged outputs.

Reading with a declared schema keeps types stable across files and fails
early on a file that does not conform, instead of inferring per file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


# The 21 columns of the loan extract, in source file order.
LOAN_COLUMNS = (
    ("loan_id", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("city", StringType()),
    ("product_type", StringType()),
    ("loan_amount", DoubleType()),
    ("interest_rate", DoubleType()),
    ("tenure_months", IntegerType()),
    ("disbursement_date", DateType()),
    ("due_date", DateType()),
    ("payment_date", DateType()),
    ("emi_amount", DoubleType()),
    ("amount_paid", DoubleType()),
    ("dpd", IntegerType()),
    ("branch_id", StringType()),
    ("branch_name", StringType()),
    ("agent_id", StringType()),
    ("agent_name", StringType()),
    ("loan_status", StringType()),
)
LOAN_CSV = _schema(*LOAN_COLUMNS)
LOAN_FIELDS = tuple(name for name, _ in LOAN_COLUMNS)

LOAN_BOOK = _schema(*LOAN_COLUMNS, ("extract_ts", TimestampNTZType()))

LOAN_MONTHS = _schema(
    ("loan_id", StringType()),
    ("customer_id", StringType()),
    ("product_type", StringType()),
    ("branch_id", StringType()),
    ("agent_id", StringType()),
    ("agent_name", StringType()),
    ("disbursement_date", DateType()),
    ("due_date", DateType()),
    ("loan_amount", DoubleType()),
    ("emi_amount", DoubleType()),
    ("amount_paid", DoubleType()),
    ("payment_date", DateType()),
    ("dpd", IntegerType()),
    ("loan_status", StringType()),
    ("loaded_at", TimestampNTZType()),
)

BRANCH_MASTER = _schema(
    ("branch_id", StringType()),
    ("branch_name", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("opened_date", DateType()),
)

PRODUCT_MASTER = _schema(
    ("product_id", IntegerType()),
    ("product_type", StringType()),
    ("risk_category", StringType()),
    ("min_amount", DoubleType()),
    ("max_amount", DoubleType()),
)

# The loan-by-month history, one row per loan and due month.
HISTORY_COLUMNS = (
    "loan_id", "year_month", "customer_id", "product_type", "branch_id", "agent_id",
    "agent_name", "disbursement_date", "due_date", "loan_amount", "emi_amount",
    "amount_paid", "payment_date", "dpd", "loan_status", "loaded_at",
)

# Longest allowed value per string column of the book and the star.
MAX_LENGTH = {
    "loan_id": 20,
    "customer_id": 20,
    "agent_id": 20,
    "branch_id": 10,
    "gender": 10,
    "city": 50,
    "product_type": 50,
    "loan_status": 20,
    "risk_category": 20,
    "region": 20,
    "month_name": 20,
    "customer_name": 100,
    "branch_name": 100,
    "agent_name": 100,
}
