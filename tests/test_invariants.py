"""Cross-report invariants and output order on the sf0.01 tables."""

from __future__ import annotations

import pytest

from loanlens import jobs

from .conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


def test_bucket_counts_add_up_to_the_book(spark, folder):
    book = jobs.ingest_loan_extract(spark, folder).count()
    summary = jobs.dpd_bucket_summary(spark, folder).collect()
    assert sum(r.loan_count for r in summary) == book
    tiers = jobs.portfolio_risk_summary(spark, folder).collect()
    assert sum(r.loan_count for r in tiers) == book
    by_bucket = {r.dpd_bucket: r.loan_count for r in summary}
    by_tier = {r.risk_tier: r.loan_count for r in tiers}
    assert by_bucket["NPA"] == by_tier["5 - NPA Loss Asset"] and by_bucket["Current"] == by_tier["1 - Current"]


def test_watchlist_matches_sma2_summaries(spark, folder):
    watch = jobs.npa_watchlist(spark, folder).count()
    assert sum(r.sma2_loan_count for r in jobs.sma2_by_branch(spark, folder).collect()) == watch
    assert sum(r.sma2_loan_count for r in jobs.sma2_by_product(spark, folder).collect()) == watch
    assert jobs.npa_urgency(spark, folder).count() == watch


def test_matrix_rows_add_to_one_hundred(spark, folder):
    totals = {}
    for r in jobs.roll_rate_matrix(spark, folder).collect():
        totals[r.from_bucket] = totals.get(r.from_bucket, 0) + r.transition_pct
    assert all(abs(t - 100) <= 0.5 for t in totals.values())


def test_transitions_are_history_rows_less_loans(spark, folder):
    history = jobs.publish_loan_history(spark, folder)
    transitions = jobs.bucket_transitions(spark, folder).count()
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from loanlens.functions.ladder import dpd_bucket

    with_prior = history.withColumn("_prior", F.lag("dpd").over(Window.partitionBy("loan_id").orderBy("year_month")))
    null_prior = with_prior.filter(F.col("_prior").isNotNull() & dpd_bucket("_prior").isNull()).count()
    assert transitions == history.count() - history.select("loan_id").distinct().count() - null_prior


def test_kpis_by_product_cover_the_book(spark, folder):
    assert jobs.portfolio_kpis_by_product(spark, folder).count() == jobs.ingest_loan_extract(spark, folder).select("product_type").distinct().count()


def _is_sorted(values, reverse=False):
    return values == sorted(values, reverse=reverse)


def test_report_order(spark, folder):
    rank = {"Current": 1, "SMA-0": 2, "SMA-1": 3, "SMA-2": 4, "NPA": 5, "Unknown": 6}
    assert _is_sorted([rank[r.dpd_bucket] for r in jobs.dpd_bucket_summary(spark, folder).collect()])
    assert _is_sorted([r.year_month for r in jobs.monthly_delinquency(spark, folder).collect()])
    assert _is_sorted([r.year_quarter for r in jobs.quarterly_delinquency(spark, folder).collect()])
    assert _is_sorted([r.worst_month_rank for r in jobs.worst_months(spark, folder).collect()])
    assert _is_sorted([r.efficiency_rank for r in jobs.branch_efficiency(spark, folder).collect()])
    assert _is_sorted([r.region_rank for r in jobs.region_rollup(spark, folder).collect()])
    assert _is_sorted([r.overall_rank for r in jobs.agent_quartiles(spark, folder).collect()])
    assert _is_sorted([r.days_to_npa for r in jobs.npa_watchlist(spark, folder).collect()])
    assert _is_sorted([r.sma2_exposure for r in jobs.sma2_by_branch(spark, folder).collect()], reverse=True)
    assert _is_sorted([r.npa_exposure for r in jobs.npa_by_branch_product(spark, folder).collect()], reverse=True)
    assert _is_sorted([r.agent_rank for r in jobs.top_agents(spark, folder).collect()])
    assert _is_sorted([r.agent_rank for r in jobs.bottom_agents(spark, folder).collect()])
    prod = [(r.product_type, rank.get(r.dpd_bucket, 9)) for r in jobs.dpd_by_product(spark, folder).collect()]
    assert _is_sorted(prod)
    within = [(r.branch_name, r.rank_within_branch) for r in jobs.agent_within_branch(spark, folder).collect()]
    assert _is_sorted(within)
