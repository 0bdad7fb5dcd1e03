"""Every report runs on empty feeds and reports zero or nothing, never an error."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlens import jobs
from loanlens.sources import schemas
from loanlens.sources.tables import LoanTables

from .conftest import data_dir

REPORTS = [
    "dpd_bucket_summary", "dpd_by_product", "npa_by_branch_product", "monthly_delinquency", "quarterly_delinquency",
    "worst_months", "branch_efficiency", "region_rollup", "agent_quartiles", "top_agents", "npa_watchlist",
    "sma2_by_branch", "portfolio_risk_summary", "portfolio_kpis", "book_profile", "roll_rate_matrix",
    "cure_rate_by_branch", "first_npa_month", "portfolio_kpis_by_month", "vintage_curve", "loan_state_as_of",
    "validate_loan_book", "dq_summary", "dq_bucket_mix", "history_integrity", "late_snapshot_arrivals",
    "star_integrity", "table_row_counts", "bucket_mix_projection", "approx_dpd_quantiles_by_product",
    "npa_entry_model", "provision_backtest", "delinquency_as_reported",
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], schemas.LOAN_BOOK).write.parquet(os.path.join(folder, "loan_book.parquet"))
    spark.createDataFrame([], schemas.LOAN_MONTHS).write.parquet(os.path.join(folder, "loan_months.parquet"))
    src = LoanTables(spark, data_dir("sf0.01"))
    src.branches.write.parquet(os.path.join(folder, "branch_master.parquet"))
    src.products.write.parquet(os.path.join(folder, "product_master.parquet"))
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_feeds(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "portfolio_kpis":
        r = rows[0]
        assert (r.npa_value, r.sma2_exposure, r.par_pct, r.avg_dpd) == (0.0, 0.0, None, None)
    if name == "dq_summary":
        assert (rows[0].rows_validated, rows[0].issues, rows[0].verdict) == (0, 0, "PASSED")
    if name == "dq_bucket_mix":
        assert [r.share_pct for r in rows] == [None] * 5
    if name == "book_profile":
        assert (rows[0].total_loans, rows[0].portfolio_value, rows[0].avg_dpd) == (0, 0.0, None)
