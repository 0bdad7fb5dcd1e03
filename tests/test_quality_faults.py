"""Each planted fault in the boundary book is found by exactly the rule meant for it."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.operators import quality, staging
from loanlens.plans import buckets
from loanlens.sources.tables import LoanTables

from . import books
from .conftest import data_dir

FAULTS = {
    "null_city": ({"LN-00001": {"city": None}, "LN-00004": {"city": None}}, None, "V1", "city", 2),
    "status_npa_early": ({"LN-00009": {"loan_status": "NPA"}}, None, "V3", "npa_dpd_below_91", 1),
    "written_off_early": ({"LN-00009": {"loan_status": " written-off "}}, None, "V3", "written_off_dpd_below_91", 1),
    "closed_overdue": ({"LN-00003": {"loan_status": "CLOSED"}}, None, "V3", "closed_dpd_above_0", 1),
    "unpaid_with_amount": ({"LN-00003": {"amount_paid": 1.0}}, None, "V4", "unpaid_with_amount", 1),
    "paid_without_amount": ({"LN-00001": {"amount_paid": 0.0}}, None, "V4", "paid_without_amount", 1),
    "disbursed_early": ({"LN-00001": {"disbursement_date": dt.date(2021, 12, 31)}}, None, "V5", "disbursement_in_range", 1),
    "disbursed_late": ({"LN-00001": {"disbursement_date": dt.date(2024, 1, 1)}}, None, "V5", "disbursement_in_range", 1),
    "dpd_negative": ({"LN-00003": {"dpd": -1}}, None, "V6", "dpd_negative", 1),
    "dpd_too_high": ({"LN-00003": {"dpd": 366}}, None, "V6", "dpd_above_365", 1),
    "amount_above_bound": ({"LN-00007": {"loan_amount": 301000.0}}, None, "V8", "Gold Loan", 1),
}


@pytest.fixture(scope="module")
def products(spark):
    return LoanTables(spark, data_dir("sf0.01")).products.cache()


@pytest.mark.parametrize("fault", sorted(FAULTS))
def test_planted_fault_is_the_only_issue(spark, products, fault):
    changes, extra, check_id, rule, violations = FAULTS[fault]
    raw = books.loan_book(spark, books.boundary_rows(changes, extra))
    failed = [(r.check_id, r.rule, r.violations) for r in quality.validate_loan_book(raw, products).filter("NOT passed").collect()]
    assert failed == [(check_id, rule, violations)]


def test_repeated_loan_counts_each_extra_copy(spark, products):
    rows = books.boundary_rows()
    copies = [dict(r) for r in rows if r["loan_id"] == "LN-00003"] * 2
    raw = books.loan_book(spark, rows + copies)
    failed = [(r.check_id, r.rule, r.violations) for r in quality.validate_loan_book(raw, products).filter("NOT passed").collect()]
    assert failed == [("V2", "duplicate_loan_id", 2)]
    ids = {r.loan_id: r.occurrences for r in quality.duplicate_loan_ids(raw).collect()}
    assert ids == {"LN-00003": 3}


def test_unknown_product_passes_checks_but_is_not_staged(spark, products):
    raw = books.loan_book(spark, books.boundary_rows({"LN-00001": {"product_type": "Boat Loan"}}))
    assert quality.validate_loan_book(raw, products).filter("NOT passed").count() == 0
    branches = LoanTables(spark, data_dir("sf0.01")).branches
    staged = staging.stage_book(raw, products, branches)
    assert staged.accepted.count() == 11
    assert [r.reason for r in staged.rejected.collect()] == ["unknown_product"]
    assert [r.product_type for r in quality.unknown_product_rows(raw, products).collect()] == ["Boat Loan"]


def test_negative_dpd_is_unknown_bucket(spark, products):
    raw = books.loan_book(spark, books.boundary_rows({"LN-00003": {"dpd": -1}}))
    branches = LoanTables(spark, data_dir("sf0.01")).branches
    book = staging.stage_book(raw, products, branches).accepted
    got = {r.dpd_bucket: r.loan_count for r in buckets.dpd_bucket_summary(book).collect()}
    assert got["Unknown"] == 1 and got["SMA-0"] == 1


def test_latest_version_wins_and_ties_are_quarantined(spark, products):
    branches = LoanTables(spark, data_dir("sf0.01")).branches
    rows = books.boundary_rows()
    newer = dict(rows[2], dpd=5, extract_ts=dt.datetime(2025, 2, 1))
    tie_a = dict(rows[3], dpd=31, extract_ts=dt.datetime(2025, 2, 1))
    tie_b = dict(rows[3], dpd=32, extract_ts=dt.datetime(2025, 2, 1))
    copy = dict(rows[4])
    staged = staging.stage_book(books.loan_book(spark, rows + [newer, tie_a, tie_b, copy]), products, branches)
    accepted = {r.loan_id: r.dpd for r in staged.accepted.collect()}
    assert accepted["LN-00003"] == 5 and "LN-00004" not in accepted and accepted["LN-00005"] == 31
    assert sorted((r.loan_id, r.reason) for r in staged.rejected.collect()) == [
        ("LN-00004", "conflicting_latest_versions"), ("LN-00004", "conflicting_latest_versions")
    ]


def test_quarantine_summary_counts_reasons(spark, products):
    branches = LoanTables(spark, data_dir("sf0.01")).branches
    rows = books.boundary_rows({"LN-00001": {"product_type": "Boat Loan"}, "LN-00002": {"branch_id": "BR-99"},
                                "LN-00003": {"city": None}})
    staged = staging.stage_book(books.loan_book(spark, rows), products, branches)
    got = {r.reason: (r.rejected_rows, r.loans) for r in staging.quarantine_summary(staged).collect()}
    assert got == {"unknown_product": (1, 1), "unknown_branch": (1, 1), "null_city": (1, 1)}
