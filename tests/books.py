"""Small loan books built inside the tests.

All rows here are made up for the tests: twelve loans that sit on every DPD
bucket edge, and a four-loan monthly history with known movements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import schemas

# loan_id, customer_id, product_type, loan_amount, due_date, emi_amount, amount_paid, dpd, branch_id, agent_id, loan_status
BOUNDARY = [
    ("LN-00001", "CUST-1001", "Personal Loan", 100000, "2022-01-31", 10000, 10000, 0, "BR-01", "AGT-001", "Active"),
    ("LN-00002", "CUST-1001", "Home Loan", 1000000, "2022-01-31", 20000, 20000, 0, "BR-02", "AGT-002", "Closed"),
    ("LN-00003", "CUST-1002", "Gold Loan", 50000, "2022-01-31", 5000, 0, 1, "BR-01", "AGT-001", "Active"),
    ("LN-00004", "CUST-1003", "Auto Loan", 200000, "2022-02-15", 10000, 0, 30, "BR-02", "AGT-002", "Active"),
    ("LN-00005", "CUST-1004", "Business Loan", 300000, "2022-02-15", 15000, 0, 31, "BR-03", "AGT-003", "Active"),
    ("LN-00006", "CUST-1005", "Personal Loan", 500000, "2022-02-15", 25000, 0, 60, "BR-01", "AGT-002", "Active"),
    ("LN-00007", "CUST-1006", "Gold Loan", 300000, "2022-04-10", 15000, 0, 61, "BR-03", "AGT-003", "Active"),
    ("LN-00008", "CUST-1007", "Auto Loan", 400000, "2022-04-10", 20000, 0, 84, "BR-02", "AGT-001", "Active"),
    ("LN-00009", "CUST-1008", "Home Loan", 500000, "2022-04-10", 10000, 0, 90, "BR-01", "AGT-001", "Active"),
    ("LN-00010", "CUST-1009", "Business Loan", 600000, "2022-04-10", 30000, 0, 91, "BR-03", "AGT-003", "NPA"),
    ("LN-00011", "CUST-1010", "Personal Loan", 50000, "2022-05-01", 5000, 0, 180, "BR-02", "AGT-002", "Written-Off"),
    ("LN-00012", "CUST-1011", "Home Loan", 1000000, "2022-04-10", 35000, 35000, 0, "BR-03", "AGT-003", "Active"),
]
BRANCH_NAMES = {"BR-01": "Velmora Central", "BR-02": "Kestrapur North", "BR-03": "Ardhanni East"}


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def boundary_rows(changes: dict[str, dict] | None = None, extra: list[dict] | None = None) -> list[dict]:
    """The twelve boundary loans as full extract rows, with optional per-loan changes."""
    rows = []
    for i, (lid, cid, prod, amt, due, emi, paid, dpd, br, agent, status) in enumerate(BOUNDARY):
        d = _date(due)
        row = {
            "loan_id": lid, "customer_id": cid, "customer_name": f"Customer {cid[-4:]}", "age": 40, "gender": "Female",
            "city": "Velmora" if lid != "LN-00002" else "Kestrapur", "product_type": prod, "loan_amount": float(amt),
            "interest_rate": 12.0, "tenure_months": 24, "disbursement_date": d - dt.timedelta(days=30), "due_date": d,
            "payment_date": d if paid > 0 else None, "emi_amount": float(emi), "amount_paid": float(paid), "dpd": dpd,
            "branch_id": br, "branch_name": BRANCH_NAMES[br], "agent_id": agent, "agent_name": f"Agent {agent[-2:]}",
            "loan_status": status, "extract_ts": dt.datetime(2025, 1, 6, 2, 0, i),
        }
        row.update((changes or {}).get(lid, {}))
        rows.append(row)
    return rows + list(extra or [])


def loan_book(spark: SparkSession, rows: list[dict]) -> DataFrame:
    fields = [f.name for f in schemas.LOAN_BOOK.fields]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schemas.LOAN_BOOK)


# DPD per loan and month of 2022 (month number -> dpd): the expected movements are in the tests.
HISTORY = {
    "A": {1: 0, 2: 15, 3: 45, 4: 75, 5: 105, 6: 135},
    "B": {1: 70, 2: 20, 4: 0},
    "C": {1: 0, 2: 0, 3: 95, 4: 10},
    "D": {1: 30},
}


def history(spark: SparkSession) -> DataFrame:
    """A staged-history-shaped table for the four loans above."""
    from loanlens.operators.history import HISTORY_COLUMNS

    rows = []
    for loan, months in HISTORY.items():
        for m, dpd in months.items():
            due = dt.date(2022, m, 10)
            rows.append((
                f"LN-{loan}", f"2022-{m:02d}", "CUST-1", "Gold Loan", "BR-01", "AGT-001", "Agent 01",
                dt.date(2021, 12, 10), due, 100000.0, 5000.0, 0.0 if dpd else 5000.0, None if dpd else due,
                dpd, "Active", dt.datetime(2022, m, 28),
            ))
    schema = (
        "loan_id string, year_month string, customer_id string, product_type string, branch_id string, "
        "agent_id string, agent_name string, disbursement_date date, due_date date, loan_amount double, "
        "emi_amount double, amount_paid double, payment_date date, dpd int, loan_status string, loaded_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema).select(*HISTORY_COLUMNS)
