"""The nightly report pack: every portfolio report, written as a table of its own."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reference import bounded
from ..operators.star import Star
from . import agents, buckets, collections, delinquency, early_warning, rollrates

RUNS = "folder string, at long"


def book_of(star: Star) -> DataFrame:
    """The fact with each loan's product name and due date, as the book reports read it."""
    products = bounded(star.dim_product.select("product_id", "product_type"))
    days = bounded(star.dim_date.select(F.col("date_id").alias("due_date_id"), F.col("full_date").alias("due_date")))
    return star.fact_loan_payments.join(products, "product_id").join(days, "due_date_id")


def book_reports(star: Star) -> dict[str, DataFrame]:
    book, branches = book_of(star), star.dim_branch
    return {
        "dpd_bucket_summary": buckets.dpd_bucket_summary(book),
        "dpd_by_product": buckets.dpd_by_product(book),
        "npa_by_branch_product": buckets.npa_by_branch_product(book, branches),
        "monthly_delinquency": delinquency.monthly_delinquency(book),
        "quarterly_delinquency": delinquency.quarterly_delinquency(book),
        "worst_months": delinquency.worst_months(book),
        "branch_efficiency": collections.branch_efficiency(book, branches),
        "branch_product_efficiency": collections.branch_product_efficiency(book, branches),
        "region_rollup": collections.region_rollup(book, branches),
        "agent_quartiles": agents.agent_quartiles(book, branches),
        "agent_within_branch": agents.agent_within_branch(book, branches),
        "top_agents": agents.top_agents(book, branches),
        "bottom_agents": agents.bottom_agents(book, branches),
        "npa_watchlist": early_warning.npa_watchlist(book, star.dim_customer, star.dim_product, branches),
        "sma2_by_branch": early_warning.sma2_by_branch(book, branches),
        "sma2_by_product": early_warning.sma2_by_product(book, star.dim_product),
        "portfolio_risk_summary": buckets.portfolio_risk_summary(book),
    }


def publish(star: Star, history: DataFrame, root: str) -> DataFrame:
    """Write each report as a table of a new run; one row per report with its row count.

    A run's reports are published together once all are written, so readers
    never see reports of two runs, whenever a run stops. `published_report`
    reads them. The history is shuffled once: the roll-rate summary and matrix are
    aggregated from the written movements.
    """
    spark, counts, folder = history.sparkSession, [], os.path.join(root, uuid.uuid4().hex)

    def write(name: str, report: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        report.write.parquet(path)
        table = spark.read.schema(report.schema).parquet(path)
        counts.append((name, table.count()))
        return table

    for name, report in book_reports(star).items():
        write(name, report)
    movements = write("roll_rate_movements", rollrates.roll_rate_movements(history))
    write("roll_rate_summary", rollrates.summary_of(movements))
    write("roll_rate_matrix", rollrates.matrix_of(movements))
    spark.createDataFrame([(folder, time.time_ns())], RUNS).coalesce(1).write.mode("append").parquet(os.path.join(root, "runs"))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A report of the last complete run under `root`."""
    last = spark.read.schema(RUNS).parquet(os.path.join(root, "runs")).orderBy(F.desc("at")).first()
    return spark.read.parquet(os.path.join(last.folder, name))
