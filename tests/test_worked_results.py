"""Whole results worked out by hand on the twelve boundary loans and the four-loan history."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.operators import staging
from loanlens.plans import agents, buckets, collections, delinquency, rollrates
from loanlens.sources.tables import LoanTables

from . import books
from .conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return LoanTables(spark, data_dir("sf0.01"))


def staged(spark, tables, changes=None):
    return staging.stage_book(books.loan_book(spark, books.boundary_rows(changes)), tables.products, tables.branches).accepted


@pytest.fixture(scope="module")
def book(spark, tables):
    return staged(spark, tables).cache()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_agent_quartiles(book, tables):
    # five agent-branch pairs: the first quartile has two, the others one each
    assert rows(agents.agent_quartiles(book, tables.branches)) == [
        ("AGT-002", "Agent 02", "Kestrapur North", "North", 3, 2, 1, 20000.0, 35000.0, 57.14, 33.33, 66.67, 105.0, 1, 1, "Q1 - Top Performer"),
        ("AGT-001", "Agent 01", "Velmora Central", "West", 3, 2, 0, 10000.0, 25000.0, 40.0, 0.0, 66.67, 45.5, 1, 2, "Q1 - Top Performer"),
        ("AGT-003", "Agent 03", "Ardhanni East", "South", 4, 3, 1, 35000.0, 95000.0, 36.84, 25.0, 75.0, 61.0, 2, 3, "Q2 - Above Average"),
        ("AGT-001", "Agent 01", "Kestrapur North", "North", 1, 1, 0, 0.0, 20000.0, 0.0, 0.0, 100.0, 84.0, 3, 4, "Q3 - Below Average"),
        ("AGT-002", "Agent 02", "Velmora Central", "West", 1, 1, 0, 0.0, 25000.0, 0.0, 0.0, 100.0, 60.0, 4, 4, "Q4 - Needs Coaching"),
    ]


def test_agent_within_branch(book, tables):
    assert rows(agents.agent_within_branch(book, tables.branches)) == [
        ("Ardhanni East", "Agent 03", 4, 35000.0, 1, 36.84, 1, 1),
        ("Kestrapur North", "Agent 02", 3, 20000.0, 1, 57.14, 1, 1),
        ("Kestrapur North", "Agent 01", 1, 0.0, 0, 0.0, 2, 2),
        ("Velmora Central", "Agent 01", 3, 10000.0, 0, 40.0, 1, 1),
        ("Velmora Central", "Agent 02", 1, 0.0, 0, 0.0, 2, 2),
    ]


def test_top_and_bottom_agents(book, tables):
    best = [("Agent 02", "Kestrapur North", 3, 20000.0, 57.14), ("Agent 01", "Velmora Central", 3, 10000.0, 40.0), ("Agent 03", "Ardhanni East", 4, 35000.0, 36.84)]
    idle = [("Agent 01", "Kestrapur North", 1, 0.0, 0.0), ("Agent 02", "Velmora Central", 1, 0.0, 0.0)]
    assert rows(agents.top_agents(book, tables.branches)) == [("Top 5", rank, *r) for rank, r in zip((1, 2, 3, 4, 4), best + idle)]
    assert rows(agents.bottom_agents(book, tables.branches)) == [("Bottom 5", rank, *r) for rank, r in zip((1, 1, 3, 4, 5), idle + best[::-1])]
    assert rows(agents.top_agents(book, tables.branches, k=2)) == [("Top 2", 1, *best[0]), ("Top 2", 2, *best[1])]


def test_branch_product_efficiency(book, tables):
    assert rows(collections.branch_product_efficiency(book, tables.branches)) == [
        ("Ardhanni East", "South", "Home Loan", 1, 1, 100.0, 0.0, 0),
        ("Ardhanni East", "South", "Business Loan", 2, 0, 0.0, 100.0, 1),
        ("Ardhanni East", "South", "Gold Loan", 1, 0, 0.0, 100.0, 0),
        ("Kestrapur North", "North", "Home Loan", 1, 1, 100.0, 0.0, 0),
        ("Kestrapur North", "North", "Auto Loan", 2, 0, 0.0, 100.0, 0),
        ("Kestrapur North", "North", "Personal Loan", 1, 0, 0.0, 100.0, 1),
        ("Velmora Central", "West", "Personal Loan", 2, 1, 50.0, 50.0, 0),
        ("Velmora Central", "West", "Gold Loan", 1, 0, 0.0, 100.0, 0),
        ("Velmora Central", "West", "Home Loan", 1, 0, 0.0, 100.0, 0),
    ]


def test_region_rollup(spark, tables):
    # a second western branch, and LN-00003 paid up: the west collects on two of five loans
    changes = {"LN-00003": {"dpd": 0, "amount_paid": 5000.0, "payment_date": dt.date(2022, 1, 31)}, "LN-00004": {"branch_id": "BR-06"}}
    assert rows(collections.region_rollup(staged(spark, tables, changes), tables.branches)) == [
        ("West", 2, 5, 2, 3, 1350000.0, 15000.0, 40.0, 60.0, 1),
        ("North", 1, 3, 1, 2, 1450000.0, 20000.0, 33.33, 66.67, 2),
        ("South", 1, 4, 1, 3, 2200000.0, 35000.0, 25.0, 75.0, 3),
    ]


def test_quarterly_delinquency(book):
    assert rows(delinquency.quarterly_delinquency(book)) == [
        ("2022-Q1", 6, 4, 0, 66.67, 0.0, 48.84, None),
        ("2022-Q2", 6, 5, 2, 83.33, 33.33, 64.91, 66.67),
    ]


def test_dpd_by_product(book):
    assert rows(buckets.dpd_by_product(book)) == [
        ("Auto Loan", "SMA-0", 1, 200000.0), ("Auto Loan", "SMA-2", 1, 400000.0),
        ("Business Loan", "SMA-1", 1, 300000.0), ("Business Loan", "NPA", 1, 600000.0),
        ("Gold Loan", "SMA-0", 1, 50000.0), ("Gold Loan", "SMA-2", 1, 300000.0),
        ("Home Loan", "Current", 2, 2000000.0), ("Home Loan", "SMA-2", 1, 500000.0),
        ("Personal Loan", "Current", 1, 100000.0), ("Personal Loan", "SMA-1", 1, 500000.0), ("Personal Loan", "NPA", 1, 50000.0),
    ]


def test_npa_by_branch_product(book, tables):
    assert rows(buckets.npa_by_branch_product(book, tables.branches)) == [
        ("Ardhanni East", "South", "Business Loan", 1, 600000.0, 91.0),
        ("Kestrapur North", "North", "Personal Loan", 1, 50000.0, 180.0),
    ]


def test_book_profile(book):
    # DPD adds up to 628 over twelve loans, nine of them overdue
    assert rows(buckets.book_profile(book)) == [(12, 5000000.0, 2, 52.3, 69.8, 3, 2, 2, 3)]


def test_period_keys(book):
    found = {r[0]: r[1:] for r in rows(buckets.period_keys(book))}
    assert len(found) == 12
    assert found["LN-00002"] == (dt.date(2022, 1, 31), "2022-01", "2022-Q1", 202201, 20220131)
    assert found["LN-00009"] == (dt.date(2022, 4, 10), "2022-04", "2022-Q2", 202204, 20220410)


def test_roll_rate_summary(spark):
    assert rows(rollrates.roll_rate_summary(books.history(spark))) == [
        ("2022-02", "Cured", 1, 100000.0), ("2022-02", "Rolled", 1, 100000.0), ("2022-02", "Stable", 1, 100000.0),
        ("2022-03", "New NPA", 1, 100000.0), ("2022-03", "Rolled", 1, 100000.0),
        ("2022-04", "Cured", 2, 200000.0), ("2022-04", "Rolled", 1, 100000.0),
        ("2022-05", "New NPA", 1, 100000.0), ("2022-06", "Stable", 1, 100000.0),
    ]


def test_star_wide(spark, book, tables):
    from loanlens.operators import star

    wide = rows(star.star_wide(star.build_star(spark, book, tables.products, tables.branches), limit=2))
    assert wide == [
        ("LN-00001", "Customer 1001", "Velmora", "Personal Loan", "High", "Velmora Central", "West", "January", 2022, 100000.0, 0, "Active"),
        ("LN-00002", "Customer 1001", "Velmora", "Home Loan", "Low", "Kestrapur North", "North", "January", 2022, 1000000.0, 0, "Closed"),
    ]
