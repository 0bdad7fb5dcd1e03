"""History queries without reference SQL, checked against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators import merge
from loanlens.operators.star import fact_loan_payments
from loanlens.plans import snapshots
from loanlens.sources.tables import LoanTables

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return LoanTables(spark, data_dir("sf0.01"))


def test_distinct_customer_estimates_within_five_percent(tables):
    h = tables.history
    exact = {r.branch_id: r.n for r in h.groupBy("branch_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.branch_id: r.estimated_customers for r in snapshots.approx_distinct_customers_by_branch(h).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_dpd_quantiles_within_one_percent_of_rank(tables):
    h = tables.history
    got = {r.product_type: r for r in snapshots.approx_dpd_quantiles_by_product(h).collect()}
    by_product = {}
    for r in h.select("product_type", "dpd").collect():
        by_product.setdefault(r.product_type, []).append(r.dpd)
    assert got.keys() == by_product.keys()
    for product, values in by_product.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "dpd_p50"), (0.9, "dpd_p90"), (0.99, "dpd_p99")):
            v = getattr(got[product], col)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_merge_does_not_depend_on_batch_size(spark):
    t = LoanTables(spark, data_dir("odd"))
    once = merge.latest_per_loan(merge.accepted_rows(t.loan_book, t.products, t.branches))
    expected = fact_loan_payments(once.filter(~F.col("conflict")).drop("conflict"), t.products).collect()
    import tempfile

    for days, stop_after in ((10_000, None), (14, 1)):
        root = tempfile.mkdtemp(prefix="run-")
        merge.merge_in_batches(spark, t.loan_book, t.products, t.branches, root, batch_days=days, max_batches=stop_after)
        if stop_after:
            merge.merge_in_batches(spark, t.loan_book, t.products, t.branches, root, batch_days=days)
        assert_same_rows(merge.merged_fact(spark, root, t.products).collect(), expected, f"batch_days={days}")


def test_repayment_fields_follow_the_rules(spark, tables):
    from loanlens.plans import buckets

    book = tables.book
    derived = buckets.repayment_fields(book).join(book.select("loan_id", "disbursement_date", "dpd", "emi_amount"), "loan_id")
    bad = derived.filter(
        (F.col("derived_due_date") != F.date_add("disbursement_date", 30))
        | ((F.col("dpd") == 0) & ~(
            F.col("derived_payment_date").between(F.date_sub("derived_due_date", 2), F.col("derived_due_date"))
            & F.col("derived_amount_paid").eqNullSafe(F.col("emi_amount"))
        ))
        | ((F.col("dpd") != 0) & (F.col("derived_payment_date").isNotNull() | (F.col("derived_amount_paid") != 0)))
    )
    assert derived.count() == book.count() and bad.count() == 0
    assert derived.filter("dpd = 0").select("derived_payment_date", "derived_due_date").distinct().count() > 1


def test_npa_entry_model_ranks_and_scores(spark, tables):
    from pyspark.sql import Window

    from loanlens.plans.model import npa_entry_model

    history = tables.history
    fitted = npa_entry_model(history)
    q = fitted.quality.first()
    assert q.auc >= q.prior_dpd_auc - 0.01
    assert abs(q.mean_score - q.entry_rate) < 0.02
    scores = fitted.scores
    bounds = scores.agg(F.min("npa_probability"), F.max("npa_probability")).first()
    assert 0 <= bounds[0] and bounds[1] <= 1
    latest = history.withColumn("_r", F.row_number().over(Window.partitionBy("loan_id").orderBy(F.col("year_month").desc())))
    performing = latest.filter((F.col("_r") == 1) & F.col("dpd").between(0, 90)).select("loan_id", "year_month")
    assert_same_rows(scores.select("loan_id", "year_month").collect(), performing.collect(), "scored loans")
