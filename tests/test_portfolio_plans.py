"""Episodes, cures, provisions, schedules and reconciliation worked out by hand on small made-up books."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanlens import jobs, workspace
from loanlens.operators import star
from loanlens.plans import provision, report_pack, rollrates, schedule, snapshots
from loanlens.sources.tables import LoanTables

from . import books
from .compare import assert_same_rows
from .conftest import data_dir


def test_episodes(spark):
    got = sorted(tuple(r) for r in snapshots.delinquency_episodes(books.history(spark)).collect())
    assert got == [
        ("LN-A", "2022-02", "2022-06", 5, 135, True, "Open"),
        ("LN-B", "2022-01", "2022-02", 2, 70, False, "Cured"),
        ("LN-C", "2022-03", "2022-04", 2, 95, True, "Open"),
        ("LN-D", "2022-01", "2022-01", 1, 30, False, "Open"),
    ]


def test_agent_cure_rate(spark):
    assert [tuple(r) for r in rollrates.agent_cure_rate(books.history(spark)).collect()] == [("AGT-001", "Agent 01", 7, 3, 42.86)]


def test_quarter_pools_months(spark):
    got = {(r.year_quarter, r.from_bucket, r.to_bucket): (r.loan_count, r.transition_pct)
           for r in rollrates.roll_rate_matrix_by_quarter(books.history(spark)).collect()}
    assert got[("2022-Q1", "Current", "NPA")] == (1, 33.3)
    assert got[("2022-Q2", "NPA", "SMA-0")] == (1, 50.0)
    assert sum(n for n, _ in got.values()) == 10


def test_npa_is_never_left(spark):
    assert provision.npa_probabilities(books.history(spark), 2) == pytest.approx([4 / 9, 1 / 6, 1 / 2, 1 / 2, 1])


def test_expected_loss_of_loans_at_risk(spark):
    rows = provision.expected_loss(spark, books.history(spark), books.loan_book(spark, books.boundary_rows()), months=2).collect()
    home = {r.dpd_bucket: (r.loans, r.exposure, r.expected_loss) for r in rows if r.product_type == "Home Loan"}
    assert home == {"Current": (1, 1e6, pytest.approx(0.6 * 4 / 9 * 1e6)), "SMA-2": (1, 5e5, pytest.approx(0.6 * 0.5 * 5e5))}
    assert sum(r.loans for r in rows) == 10


def test_schedule_clears_the_loan(spark):
    due = dt.date(2022, 1, 31)
    book = spark.createDataFrame(
        [("rate", due, 3, 1000.0, 12.0), ("free", due, 3, 100.0, 0.0), ("single", due, 1, 100.0, 12.0), ("unknown", due, None, 100.0, 12.0)],
        "loan_id string, due_date date, tenure_months int, loan_amount double, interest_rate double")
    rows = sorted(schedule.repayment_schedule(book).collect())
    money = {loan: [tuple(map(float, r[3:])) for r in rows if r.loan_id == loan] for loan in ("rate", "free", "single", "unknown")}
    assert money == {
        "rate": [(1000.0, 10.0, 340.02, 330.02, 669.98), (669.98, 6.7, 340.02, 333.32, 336.66), (336.66, 3.37, 340.03, 336.66, 0.0)],
        "free": [(100.0, 0.0, 33.33, 33.33, 66.67), (66.67, 0.0, 33.33, 33.33, 33.34), (33.34, 0.0, 33.34, 33.34, 0.0)],
        "single": [(100.0, 1.0, 101.0, 100.0, 0.0)],
        "unknown": [],
    }
    assert [r.due_month for r in rows if r.loan_id == "rate"] == ["2022-01", "2022-02", "2022-03"]


def test_interest_on_half_a_cent_rounds_away_from_zero(spark):
    from pyspark.sql import functions as F

    # 0.50 at 12% is exactly half a cent
    row = spark.range(1).select(*[schedule.monthly_interest(F.lit(Decimal(b)).cast("decimal(18,2)"), F.lit(12).cast("decimal(18,15)"))
                                  for b in ("0.50", "0.49", "-0.50")]).first()
    assert tuple(row) == (Decimal("0.01"), Decimal("0.00"), Decimal("-0.01"))


def test_reconciliation(spark):
    day = dt.date(2021, 12, 10)
    book = spark.createDataFrame(
        [("LN-A", "CUST-1", "Gold Loan", "BR-01", day, 100000.0, 5000.0),
         ("LN-B", "CUST-2", "Gold Loan", "BR-01", day, 100000.0, float("nan")),
         ("LN-X", "CUST-1", "Gold Loan", "BR-01", day, 100000.0, 5000.0)],
        "loan_id string, customer_id string, product_type string, branch_id string, disbursement_date date, loan_amount double, emi_amount double")
    assert sorted(map(tuple, snapshots.reconcile(book, books.history(spark)).collect())) == [
        ("LN-B", "customer_id", "CUST-2", "CUST-1"),
        ("LN-B", "emi_amount", None, "5000.00"),
        ("LN-C", "missing_in_book", None, None),
        ("LN-D", "missing_in_book", None, None),
        ("LN-X", "missing_in_history", None, None),
    ]


def test_a_stopped_report_run_leaves_the_last_one_readable(spark, tmp_path, monkeypatch):
    star_, history = report_star(spark)
    report_pack.publish(star_, history, str(tmp_path))
    before = report_pack.published_report(spark, str(tmp_path), "dpd_bucket_summary").collect()

    def stop(movements):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rollrates, "summary_of", stop)
    with pytest.raises(RuntimeError):
        report_pack.publish(star_, history.limit(0), str(tmp_path))
    assert report_pack.published_report(spark, str(tmp_path), "dpd_bucket_summary").collect() == before
    assert report_pack.published_report(spark, str(tmp_path), "roll_rate_movements").count() > 0


def report_star(spark):
    tables = LoanTables(spark, data_dir("sf0.001"))
    return star.build_star(spark, tables.book, tables.products, tables.branches), tables.history


def test_report_pack_replaces_equal_tables(spark):
    folder = data_dir("sf0.001")
    first = {r.report_name: r.row_count for r in jobs.publish_report_pack(spark, folder).collect()}
    assert len(first) == 20
    assert {r.report_name: r.row_count for r in jobs.publish_report_pack(spark, folder).collect()} == first
    for name in first:
        table = report_pack.published_report(spark, workspace.table_path(spark, folder, "reports"), name).collect()
        assert len(table) == first[name]
        assert_same_rows(table, getattr(jobs, name)(spark, folder).collect(), name)
