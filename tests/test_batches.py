"""Incremental tables lose nothing when a write stops, and pick up late and changed rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanlens import batches, jobs, workspace
from loanlens.operators import merge, published
from loanlens.sources.tables import LoanTables

from .conftest import data_dir

SCHEMA = StructType([StructField("k", LongType()), StructField("v", LongType())])


def test_stopped_and_replayed_batches(spark):
    path, rows = workspace.scratch_path(spark, "batches"), lambda *v: spark.createDataFrame([(n, n) for n in v], SCHEMA)
    read = lambda: sorted((r.batch, r.v) for r in batches.read_batches(spark, path, SCHEMA).collect())
    assert read() == []
    batches.write_batch(rows(1, 2), path, 0)
    batches.write_batch(rows(10), path, 1)
    failing = rows(1).select("k", F.raise_error(F.lit("stopped")).cast("long").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        batches.write_batch(failing, path, 1)
    assert read() == [(0, 1), (0, 2), (1, 10)]
    batches.write_batch(rows(11, 12), path, 1)
    batches.write_batch(rows(3), path, 0)
    assert read() == [(0, 3), (1, 11), (1, 12)]


def test_merge_applies_corrections_and_new_loans_of_an_applied_period(spark):
    t = LoanTables(spark, data_dir("sf0.001"))
    root = workspace.scratch_path(spark, "merge")
    good = merge.accepted_rows(t.loan_book, t.products, t.branches).dropDuplicates(["loan_id"]).orderBy("loan_id").limit(3)
    rows = workspace.written(good.withColumn("extract_ts", F.lit("2024-05-06 01:00:00").cast("timestamp_ntz")), "book")
    first = rows.orderBy("loan_id").limit(2)
    later = rows.withColumns({"extract_ts": F.lit("2024-05-07 01:00:00").cast("timestamp_ntz"), "dpd": F.lit(77)})
    assert merge.merge_in_batches(spark, first, t.products, t.branches, root) == 1
    assert merge.merge_in_batches(spark, first, t.products, t.branches, root) == 0
    assert merge.merge_in_batches(spark, first.unionByName(later), t.products, t.branches, root) == 1
    assert [r.dpd for r in merge.merged_fact(spark, root, t.products).collect()] == [77] * 3


def test_a_corrected_row_reaches_the_fact_after_any_number_of_batches(spark):
    t = LoanTables(spark, data_dir("sf0.001"))
    root, fresh = workspace.scratch_path(spark, "merge"), workspace.scratch_path(spark, "merge")
    day = F.crc32(F.col("loan_id").cast("binary")) % 90
    few = workspace.written(t.loan_book.withColumn("extract_ts", F.col("extract_ts") + F.make_dt_interval(day.cast("int"))).filter(day % 4 == 0), "few_loans")
    assert merge.merge_in_batches(spark, few, t.products, t.branches, root, batch_days=7) > 3
    facts = lambda at: sorted(tuple(r) for r in merge.merged_fact(spark, at, t.products).collect())
    before = facts(root)
    loan = before[0][0]
    gone = few.groupBy(merge.batch_of("extract_ts", 7).alias("b")).count().orderBy("count").first().b
    corrected = few.withColumn("dpd", F.when((F.col("loan_id") == loan) & (F.col("dpd") >= 0), F.col("dpd") + 1).otherwise(F.col("dpd")))
    corrected = workspace.written(corrected.filter(merge.batch_of("extract_ts", 7) != gone), "corrected_loans")
    merge.merge_in_batches(spark, corrected, t.products, t.branches, root, batch_days=7)
    merge.merge_in_batches(spark, corrected, t.products, t.branches, fresh, batch_days=31)
    assert facts(root) == facts(fresh) != before


def test_reports_read_the_published_book_until_an_input_changes(spark):
    folder = workspace.scratch_path(spark, "inputs")
    for name in ("loan_book", "product_master", "branch_master"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    before = published.staged_book(LoanTables(spark, folder)).accepted
    report = jobs.dpd_bucket_summary(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("struct<loan_amount:double,dpd:int>" in line for line in scans)
    assert "loan_id" not in plan
    n = before.count()
    spark.read.parquet(f"{folder}/loan_book.parquet").withColumn("loan_id", F.concat("loan_id", F.lit("x"))).write.mode("append").parquet(f"{folder}/loan_book.parquet")
    assert jobs.dpd_bucket_summary(spark, folder).agg(F.sum("loan_count")).first()[0] > n
