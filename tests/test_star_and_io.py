"""Star audit and publication, the CSV round trip and the synthetic book."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.operators import quality, staging, star
from loanlens.operators.synthetic import synthetic_loans
from loanlens.sources import loan_csv
from loanlens.sources.tables import LoanTables

from . import books
from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def ref(spark):
    t = LoanTables(spark, data_dir("sf0.01"))
    return t.products.cache(), t.branches.cache()


def test_audit_is_clean_on_staged_book(spark, ref):
    products, branches = ref
    book = staging.stage_book(books.loan_book(spark, books.boundary_rows()), products, branches).accepted
    audit = star.star_integrity(star.build_star(spark, book, products, branches))
    assert audit.filter("violations > 0").count() == 0
    rules = {(r.table_name, r.rule) for r in audit.collect()}
    assert ("fact_loan_payments", "fk_due_date") in rules and ("dim_date", "length_month_name") in rules


def test_audit_finds_planted_violations(spark, ref):
    products, branches = ref
    rows = books.boundary_rows({"LN-00001": {"branch_id": "BR-99"}, "LN-00002": {"due_date": dt.date(2025, 1, 1)}})
    unstaged = books.loan_book(spark, rows).drop("extract_ts").withColumn("extract_ts", F.lit(None).cast("timestamp_ntz"))
    audit = {(r.table_name, r.rule): r.violations for r in star.star_integrity(star.build_star(spark, unstaged, products, branches)).collect()}
    bad = {k: v for k, v in audit.items() if v}
    assert bad == {("fact_loan_payments", "fk_branch"): 1, ("fact_loan_payments", "fk_due_date"): 1}


def test_calendar(spark):
    cal = star.dim_date(spark)
    assert cal.count() == 1096
    assert cal.filter("is_weekend").count() == 314
    first = cal.orderBy("date_id").first()
    assert (first.date_id, first.month_name, first.quarter) == (20220101, "January", 1)


def test_publish_twice_gives_identical_tables(spark, ref):
    products, branches = ref
    book = staging.stage_book(books.loan_book(spark, books.boundary_rows()), products, branches).accepted
    root = tempfile.mkdtemp(prefix="run-")
    s = star.build_star(spark, book, products, branches)
    star.publish_star(spark, s, root)
    first = {n: df.collect() for n, df in star.published_star(spark, root).tables().items()}
    star.publish_star(spark, s, root)
    second = star.published_star(spark, root).tables()
    for name, rows in first.items():
        assert_same_rows(second[name].collect(), rows, name)
    counts = {r.table_name: r.row_count for r in star.table_row_counts(star.published_star(spark, root)).collect()}
    assert counts == {"dim_customer": 11, "dim_product": 5, "dim_branch": 11, "dim_date": 1096, "fact_loan_payments": 12}


def test_publish_refuses_a_dirty_star(spark, ref):
    products, branches = ref
    rows = books.boundary_rows({"LN-00001": {"branch_id": "BR-99"}})
    s = star.build_star(spark, books.loan_book(spark, rows), products, branches)
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(star.StarAuditFailed):
        star.publish_star(spark, s, root)
    assert not os.path.exists(os.path.join(root, "_versions"))


def test_csv_round_trip_keeps_every_value(spark):
    # names made up for the test, with separators, quotes, line breaks, blanks and decomposed accents
    odd = {
        "LN-00001": {"customer_name": 'Smith, "Jo"'},
        "LN-00002": {"customer_name": "Line\nbreak", "branch_name": None},
        "LN-00003": {"customer_name": "  padded  ", "city": ""},
        "LN-00004": {"customer_name": "Rénée", "interest_rate": None, "emi_amount": 1234.5678901234},
        "LN-00005": {"customer_name": "Tab\there", "amount_paid": 0.1 + 0.2},
    }
    book = books.loan_book(spark, books.boundary_rows(odd)).drop("extract_ts")
    path = tempfile.mkdtemp(prefix="run-") + "/csv"
    loan_csv.write_loans_csv(book, path)
    loan_csv.write_loans_csv(book, path)
    back = loan_csv.read_loans_csv(spark, path)
    assert back.columns == book.columns
    assert_same_rows(back.collect(), book.collect(), "csv")


def test_synthetic_book_is_valid_and_stable(spark, ref):
    products, branches = ref
    keys = spark.range(20000).select(F.format_string("LN-%010d", "id").alias("loan_id"))
    book = synthetic_loans(keys, products, branches, seed="s1")
    again = synthetic_loans(keys.repartition(7), products, branches, seed="s1")
    assert_same_rows(again.collect(), book.collect(), "repartitioned")
    raw = book.withColumn("extract_ts", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    failed = quality.validate_loan_book(raw, products).filter("NOT passed").collect()
    assert failed == []
    mix = {r.dpd_bucket: r.share_pct for r in quality.dq_bucket_mix(quality.check_counters(raw)).collect()}
    for bucket, target in zip(["Current", "SMA-0", "SMA-1", "SMA-2", "NPA"], [55, 20, 12, 8, 5]):
        assert abs(mix[bucket] - target) <= 2
    assert staging.stage_book(raw, products, branches).accepted.count() == 20000


@pytest.mark.parametrize("name", ["ingest_loan_extract", "publish_loan_history", "export_loan_csv", "validate_loan_book"])
def test_rerun_replaces_and_never_appends(spark, name):
    from loanlens import jobs

    folder = data_dir("odd")
    first = getattr(jobs, name)(spark, folder).collect()
    second = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(second, first, name)
