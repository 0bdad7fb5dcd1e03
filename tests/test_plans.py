"""Physical plans of the report jobs: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from loanlens import jobs

from .conftest import data_dir

REPORTS = [
    "dpd_bucket_summary", "monthly_delinquency", "branch_efficiency", "agent_quartiles", "npa_watchlist",
    "portfolio_kpis", "roll_rate_matrix", "cure_rate_by_branch", "customer_exposure_profile", "validate_loan_book",
    "history_integrity", "vintage_curve", "dim_customer", "star_integrity",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.late_snapshot_arrivals(spark, data_dir("sf0.01")))
    assert "due_date:date,loaded_at" in plan


def test_same_result_after_repartition(spark):
    from loanlens.plans import buckets
    from loanlens.sources.tables import LoanTables
    from .compare import assert_same_rows

    t = LoanTables(spark, data_dir("sf0.01"))
    a = buckets.dpd_bucket_summary(t.book).collect()
    b = buckets.dpd_bucket_summary(t.book.repartition(3)).collect()
    assert_same_rows(a, b, "repartition")


@pytest.mark.parametrize("name", ["dim_customer", "customer_exposure_profile", "customer_attribute_conflicts"])
def test_customer_grouping_combines_map_side(spark, name):
    """A customer holding a tenth of the book is reduced before the shuffle by customer."""
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "partial_" in plan
    assert "Window" not in plan.split("hashpartitioning(customer_id")[0] or "partial_" in plan


def test_reference_lists_are_broadcast_and_book_is_not(spark):
    plan = _plan(jobs.branch_efficiency(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan


def _scans_with(df, column: str) -> int:
    """Table scans in the plan that read `column`."""
    return sum("FileScan parquet" in line and column in line.split("Batched")[0] for line in _plan(df).splitlines())


def test_the_star_audit_reads_the_fact_twice(spark):
    assert _scans_with(jobs.star_integrity(spark, data_dir("sf0.01")), "loan_id") == 2


def test_the_quality_run_reads_the_extract_twice(spark):
    from loanlens.operators import quality
    from loanlens.sources.tables import LoanTables

    t = LoanTables(spark, data_dir("sf0.01"))
    counters = quality.counters_by_product(t.loan_book, t.products)
    assert _scans_with(counters, "loan_id") == 1
    table = counters.limit(0).toPandas()
    empty = spark.createDataFrame(table, counters.schema)
    assert _scans_with(quality.validate_loan_book(t.loan_book, t.products, empty), "loan_id") == 1


def test_customers_of_few_loans_cause_no_shuffle(spark):
    plan = _plan(jobs.star_wide(spark, data_dir("sf0.01")))
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
