"""Hand-checked results on the twelve-loan boundary book."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.functions import ladder
from loanlens.functions.instalment import annuity_emi
from loanlens.operators import quality, staging
from loanlens.plans import agents, buckets, collections, delinquency, early_warning, kpis, rollrates
from loanlens.sources.tables import LoanTables

from . import books
from .conftest import data_dir


@pytest.fixture(scope="module")
def ref(spark):
    t = LoanTables(spark, data_dir("sf0.01"))
    return t.products.cache(), t.branches.cache()


@pytest.fixture(scope="module")
def book(spark, ref):
    products, branches = ref
    raw = books.loan_book(spark, books.boundary_rows())
    return staging.stage_book(raw, products, branches).accepted.cache()


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_every_loan_is_accepted(book):
    assert book.count() == 12


def test_bucket_summary(book):
    got = _rows(buckets.dpd_bucket_summary(book), "dpd_bucket", "loan_count", "total_exposure", "avg_dpd",
                "portfolio_share_pct", "exposure_share_pct", "min_dpd", "max_dpd")
    assert got == [
        ("Current", 3, 2100000.0, 0.0, 25.0, 42.0, 0, 0),
        ("SMA-0", 2, 250000.0, 15.5, 16.7, 5.0, 1, 30),
        ("SMA-1", 2, 800000.0, 45.5, 16.7, 16.0, 31, 60),
        ("SMA-2", 3, 1200000.0, 78.3, 25.0, 24.0, 61, 90),
        ("NPA", 2, 650000.0, 135.5, 16.7, 13.0, 91, 180),
    ]


def test_monthly_delinquency_skips_missing_month(book):
    got = _rows(delinquency.monthly_delinquency(book), "year_month", "total_loans", "delinquent_loans",
                "delinquency_rate_pct", "par_pct", "prev_month_rate", "mom_change_pct", "trend_direction")
    assert got == [
        ("2022-01", 3, 1, 33.33, 4.35, None, 0.0, "Baseline"),
        ("2022-02", 3, 3, 100.0, 100.0, 33.33, 66.67, "Worsening"),
        ("2022-04", 5, 4, 80.0, 64.29, 100.0, -20.0, "Improving"),
        ("2022-05", 1, 1, 100.0, 100.0, 80.0, 20.0, "Worsening"),
    ]


def test_worst_months_share_ranks(book):
    got = dict(_rows(delinquency.worst_months(book), "year_month", "worst_month_rank"))
    assert got == {"2022-02": 1, "2022-05": 1, "2022-04": 3, "2022-01": 4}


def test_branch_scorecard(book, ref):
    _, branches = ref
    got = {r.branch_name: r for r in collections.branch_efficiency(book, branches).collect()}
    assert {r.collection_efficiency_pct for r in got.values()} == {25.0}
    assert {r.par_pct for r in got.values()} == {75.0}
    assert {r.efficiency_rank for r in got.values()} == {1}
    assert {r.performance_label for r in got.values()} == {"Top Performer"}
    assert got["Velmora Central"].exposure_at_risk_pct == 91.30
    assert got["Kestrapur North"].exposure_at_risk_pct == 39.39
    assert got["Ardhanni East"].exposure_at_risk_pct == 54.55


def test_watchlist_urgency_and_loss(spark, book, ref):
    from loanlens.operators.star import dim_customer

    products, branches = ref
    got = _rows(early_warning.npa_watchlist(book, dim_customer(book), products, branches),
                "loan_id", "days_to_npa", "urgency_tier", "potential_loss_if_npa")
    assert got == [("LN-00009", 0, "CRITICAL", 300000.0), ("LN-00008", 6, "HIGH", 240000.0), ("LN-00007", 29, "WATCH", 180000.0)]


@pytest.mark.parametrize("dpd,tier", [(61, "WATCH"), (64, "WATCH"), (65, "MEDIUM"), (74, "MEDIUM"), (75, "HIGH"), (84, "HIGH"), (85, "CRITICAL"), (90, "CRITICAL")])
def test_urgency_edges(spark, dpd, tier):
    df = spark.createDataFrame([(dpd,)], "dpd int")
    assert df.select(ladder.urgency_tier(ladder.days_to_npa("dpd"))).first()[0] == tier


def test_kpis(book):
    r = kpis.portfolio_kpis(book).first()
    assert (r.par_pct, r.npa_rate_pct, r.npa_value, r.collection_rate_pct, r.recovery_rate_pct,
            r.delinquency_rate_pct, r.sma2_exposure, r.avg_dpd) == (58.0, 16.67, 650000.0, 32.5, 2.24, 75.0, 1200000.0, 69.8)


def test_customer_dimension_keeps_lowest_loan(book):
    from loanlens.operators.star import dim_customer

    dim = {r.customer_id: r for r in dim_customer(book).collect()}
    assert len(dim) == 11
    assert dim["CUST-1001"].city == "Velmora"


def test_quality_run_is_clean(spark, ref):
    products, _ = ref
    raw = books.loan_book(spark, books.boundary_rows())
    summary = quality.dq_summary(quality.validate_loan_book(raw, products)).first()
    assert (summary.rows_validated, summary.checks_run, summary.issues, summary.verdict) == (12, 8, 0, "PASSED")


def test_single_month_book_has_no_transitions(spark, book):
    from loanlens.functions.periods import year_month

    snapshot = book.withColumn("year_month", year_month("due_date"))
    assert rollrates.roll_rate_movements(snapshot).count() == 0


def test_agents_rank_all_pairs(book, ref):
    _, branches = ref
    top = agents.top_agents(book, branches).collect()
    bottom = agents.bottom_agents(book, branches).collect()
    assert len(top) == 5 and len(bottom) == 5
    assert [r.agent_rank for r in top] == sorted(r.agent_rank for r in top)
    assert top[0].category == "Top 5" and bottom[0].category == "Bottom 5"


@pytest.mark.parametrize("p,rate,n,emi", [(100000, 12, 12, 8884.88), (500000, 8, 60, 10138.20), (120000, 0, 12, 10000.00)])
def test_annuity_emi(spark, p, rate, n, emi):
    df = spark.createDataFrame([(float(p), float(rate), n)], "p double, r double, n int")
    assert df.select(annuity_emi("p", "r", "n")).first()[0] == emi


def test_emi_is_null_without_rate_or_tenure(spark):
    df = spark.createDataFrame([(1000.0, None, 12), (1000.0, 10.0, None), (1000.0, 10.0, 0)], "p double, r double, n int")
    assert [r[0] for r in df.select(annuity_emi("p", "r", "n")).collect()] == [None, None, None]


def test_exact_rounding_on_boundaries(spark):
    from loanlens.functions.exact import mean, pct

    df = spark.createDataFrame([(201, 20000), (23, 160), (1, 8), (-1, 8), (5, 0)], "n long, d long")
    got = [tuple(r) for r in df.select(pct("n", "d", 2), mean("n", "d", 2)).collect()]
    assert got == [(1.01, 0.01), (14.38, 0.14), (12.5, 0.13), (-12.5, -0.13), (None, None)]


def test_ladder_is_monotone(spark):
    df = spark.range(-5, 400).select(F.col("id").cast("int").alias("dpd"))
    ranks = [r[0] for r in df.orderBy("dpd").select(ladder.bucket_rank("dpd")).collect()]
    known = [r for r in ranks if r is not None]
    assert ranks[:5] == [None] * 5 and known == sorted(known)
