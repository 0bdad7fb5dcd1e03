"""Memory and shuffles of a task stay bounded however large the loan tables are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens import batches, workspace
from loanlens.operators import history, spread
from loanlens.operators.latest import latest_versions
from loanlens.operators.transitions import bucket_transitions
from loanlens.plans import model, provision
from loanlens.sources import schemas
from loanlens.streaming.history import snapshot_stream, start_batches


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def snapshots(spark, loans: int = 60):
    """Two months of every loan, the second one 70 days late."""
    rows = spark.range(loans * 2).select(
        F.format_string("LN-%04d", F.expr("id div 2")).alias("loan_id"),
        F.when(F.expr("id % 2 = 0"), F.lit(dt.date(2023, 1, 5))).otherwise(F.lit(dt.date(2023, 2, 5))).alias("due_date"),
        (F.expr("id % 2") * 70).cast("int").alias("dpd"), F.lit("Active").alias("loan_status"),
        F.lit(dt.datetime(2023, 3, 1)).cast("timestamp_ntz").alias("loaded_at"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LOAN_MONTHS.fields])


def test_staging_and_features_get_more_tasks_with_more_rows(spark, small_tasks):
    products = spark.createDataFrame([], schemas.PRODUCT_MASTER)
    path = workspace.scratch_path(spark, "history")
    history.write_history(snapshots(spark), products, path)
    staged = history.read_history(spark, path).accepted
    assert staged.count() == 120
    assert staged.select(F.input_file_name()).distinct().count() >= 12
    assert "hashpartitioning(loan_id" in plan_of(model.loan_month_features(staged)) and ", 12), REPARTITION_BY_NUM" in plan_of(model.loan_month_features(staged))


def test_transitions_get_more_tasks_with_more_rows(spark, small_tasks):
    moves = bucket_transitions(snapshots(spark).withColumn("year_month", F.date_format("due_date", "yyyy-MM")))
    assert moves.count() == 60
    assert ", 12), REPARTITION_BY_NUM" in plan_of(moves)


def test_latest_versions_need_one_exchange_and_no_hash_table(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 1, None), ("b", 1, None), ("b", 1, "z"), ("c", None, "n")], "k string, t int, v string")
    latest = latest_versions(rows, ["k"], "t").latest
    assert sorted(map(tuple, latest.collect()), key=str) == [("a", 2, "y", False), ("b", 1, "z", True), ("b", 1, None, True)]
    plan = plan_of(latest).partition("Initial Plan")[2] or plan_of(latest)
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_backtest_windows_get_more_tasks_with_more_rows(spark, small_tasks):
    months = snapshots(spark).withColumn("year_month", F.date_format("due_date", "yyyy-MM"))
    assert ", 12), REPARTITION_BY_NUM" in plan_of(provision.backtest(spark, months))


def test_batches_are_not_gathered_by_number(spark):
    path = workspace.scratch_path(spark, "batches")
    schema = spark.range(0).schema
    for k in range(2):
        batches.write_batch(spark.range(5), path, k)
    rows = batches.read_batches(spark, path, schema)
    assert rows.count() == 10
    assert "BroadcastHashJoin" in plan_of(rows) and "SortMergeJoin" not in plan_of(rows)


def test_many_small_files_share_a_micro_batch(spark):
    source, root = workspace.scratch_path(spark, "arrivals"), workspace.scratch_path(spark, "stream")
    snapshots(spark).repartition(7).write.parquet(source)
    seen = []
    start_batches(snapshot_stream(spark, source), root, True, lambda batch, number: seen.append(batch.count())).awaitTermination()
    assert seen == [120]
