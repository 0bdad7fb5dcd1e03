"""Hand-worked results of reports that follow single loans and customers through time. All loans are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.operators import customer_history, staging
from loanlens.plans import concentration, npa_entry, waterfall
from loanlens.sources.tables import LoanTables

from . import books
from .conftest import data_dir


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_payments_settle_the_oldest_instalments(spark):
    schema = "loan_id string, year_month string, due_date date, dpd int, emi_amount double, amount_paid double"
    paid = {"2022-01": 250.0, "2022-02": 0.0, "2022-03": -100.0, "2022-05": None}  # overpaid, then a reversal and a missing month
    history = spark.createDataFrame([("A", m, dt.date.fromisoformat(f"{m}-10"), 5, 100.0, p) for m, p in paid.items()], schema)
    february = dt.date(2022, 2, 10)
    assert sorted(rows(waterfall.payment_waterfall(history))) == [
        ("A", "2022-01", 0.0, None, 0, 5, -5),
        ("A", "2022-02", 0.0, None, 0, 5, -5),
        ("A", "2022-03", 150.0, february, 49, 5, 44),
        ("A", "2022-05", 250.0, february, 110, 5, 105),
    ]


def test_paths_to_npa(spark):
    # C was current again in February, so its route starts there
    assert sorted(rows(npa_entry.paths_to_npa(books.history(spark)))) == [
        ("Current > NPA", 1, 50.0, 1.0), ("Current > SMA-0 > SMA-1 > SMA-2 > NPA", 1, 50.0, 4.0)]


def test_survival_counts_loans_that_leave(spark):
    # D leaves after month 0, C turns in month 2, B leaves after month 3, A turns in month 4
    found = rows(npa_entry.npa_survival_curve(books.history(spark)))
    assert [r[:4] for r in found] == [("2021-12", 0, 4, 0), ("2021-12", 1, 3, 0), ("2021-12", 2, 3, 1), ("2021-12", 3, 2, 0), ("2021-12", 4, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([100, 100, 200 / 3, 200 / 3, 0])


def test_survival_on_the_whole_history(spark):
    from loanlens import jobs

    curve = jobs.npa_survival_curve(spark, data_dir("sf0.01")).toPandas()
    assert curve["npa_entries"].sum() == jobs.first_npa_month(spark, data_dir("sf0.01")).count()
    for _, vintage in curve.groupby("vintage", dropna=False):
        assert vintage["months_observed"].tolist() == list(range(len(vintage)))
        assert vintage["at_risk"].is_monotonic_decreasing and vintage["survival_pct"].is_monotonic_decreasing


def test_npa_stock_and_flows(spark):
    found = {}
    for month, line, loans, exposure in rows(npa_entry.npa_movement_statement(books.history(spark))):
        assert exposure == 100000.0 * loans
        if loans:
            found.setdefault(month, {})[line] = loans
    assert found == {"2022-03": {"new": 1, "closing": 1}, "2022-04": {"opening": 1, "upgraded": 1}, "2022-05": {"new": 1, "closing": 1},
                     "2022-06": {"opening": 1, "closing": 1}}


def test_exposure_of_the_largest_customers(spark):
    t = LoanTables(spark, data_dir("sf0.01"))
    book = staging.stage_book(books.loan_book(spark, books.boundary_rows()), t.products, t.branches).accepted
    found = rows(concentration.exposure_concentration(book))
    assert len(found) == 100
    assert (found[0], found[9], found[99]) == (
        (1, 1, 1100000.0, 1100000.0, 22.0), (10, 2, 2100000.0, 1000000.0, 42.0), (100, 11, 5000000.0, 50000.0, 100.0))
    assert rows(concentration.exposure_concentration(book.limit(0))) == []


@pytest.mark.parametrize("shares", [1, 64])
def test_customer_attributes_over_time(spark, monkeypatch, shares):
    monkeypatch.setattr(customer_history, "SHARES", shares)
    t = LoanTables(spark, data_dir("sf0.01"))
    day = lambda d: dt.datetime(2025, 2, d)
    first = books.boundary_rows()[0]
    later = [{**first, "extract_ts": day(1), "city": "Torengaon"}, {**first, "extract_ts": day(2), "loan_status": "Lost"},
             {**first, "extract_ts": day(3), "city": "Torengaon"}, {**first, "extract_ts": day(4), "city": "Torengaon", "dpd": 3}]
    book = books.loan_book(spark, books.boundary_rows(extra=later + later[:1]))
    found = customer_history.dim_customer_history(book, t.products, t.branches).filter("customer_id = 'CUST-1001'")
    # while the first loan has an unknown status, the customer has the attributes of the second one
    assert sorted((r.valid_from, r.valid_to, r.city) for r in found.collect()) == [
        (first["extract_ts"], day(1), "Velmora"), (day(1), day(2), "Torengaon"), (day(2), day(3), "Kestrapur"), (day(3), None, "Torengaon")]
