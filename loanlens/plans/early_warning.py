"""Early warning: loans one step (SMA-2, DPD 61-90) from non-performing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import mean, money, money_sum, round_money
from ..operators.reference import bounded, with_branch

LOSS_RATE = Decimal(ladder.NPA_LOSS_RATE)


def _sma2(book: DataFrame) -> DataFrame:
    days = ladder.days_to_npa("dpd")
    return book.filter(ladder.is_sma2("dpd")).withColumn("days_to_npa", days).withColumn(
        "urgency_tier", ladder.urgency_tier("days_to_npa")
    )


def npa_urgency(book: DataFrame) -> DataFrame:
    """Days left before NPA, urgency tier and potential loss of each SMA-2 loan."""
    return _sma2(book).select(
        "loan_id", "dpd", "days_to_npa", "urgency_tier",
        (money("loan_amount") * F.lit(LOSS_RATE)).cast("double").alias("potential_loss_if_npa"),
    )


def npa_watchlist(book: DataFrame, customers: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """Every SMA-2 loan with customer, product, branch, agent, urgency and potential loss.

    `customers` is the customer dimension; only SMA-2 loans meet it, and the
    join is a shuffle join because the dimension grows with the book.
    """
    p = bounded(products.select("product_type", "risk_category"))
    c = customers.select("customer_id", "customer_name", "city")
    sma2 = _sma2(book).drop("customer_name", "city")
    w = with_branch(sma2.join(c, "customer_id").join(p, "product_type"), branches, "branch_name", "region")
    return w.select(
        "loan_id", "customer_name", "city", "product_type", "risk_category", "branch_name", "region", "agent_name",
        round_money(money("loan_amount"), 0).alias("loan_amount"),
        round_money(money("emi_amount"), 0).alias("emi_amount"),
        "dpd", "days_to_npa", "urgency_tier",
        round_money(money("loan_amount") * F.lit(LOSS_RATE), 0).alias("potential_loss_if_npa"),
        "loan_status",
    ).orderBy("days_to_npa", "loan_id")


def _sma2_aggs():
    return [
        F.count(F.lit(1)).cast("bigint").alias("sma2_loan_count"),
        money_sum("loan_amount").alias("_exposure"),
        F.sum("dpd").alias("_dpd"),
        F.sum("days_to_npa").alias("_days"),
        F.min("days_to_npa").alias("min_days_to_npa"),
        F.max("days_to_npa").alias("max_days_to_npa"),
        F.count_if(F.col("days_to_npa") <= ladder.URGENCY[0][1]).cast("bigint").alias("critical_count"),
    ]


def sma2_by_branch(book: DataFrame, branches: DataFrame) -> DataFrame:
    """SMA-2 exposure, days left, critical count and potential loss per branch."""
    g = with_branch(_sma2(book), branches, "branch_name", "region").groupBy("branch_name", "region").agg(*_sma2_aggs())
    return g.orderBy(F.col("_exposure").desc(), "branch_name").select(
        "branch_name", "region", "sma2_loan_count",
        round_money("_exposure", 0).alias("sma2_exposure"),
        mean("_dpd", "sma2_loan_count", 1).alias("avg_dpd"),
        F.col("min_days_to_npa").cast("int"), F.col("max_days_to_npa").cast("int"), "critical_count",
        round_money(F.col("_exposure") * F.lit(LOSS_RATE), 0).alias("potential_loss_exposure"),
    )


def sma2_by_product(book: DataFrame, products: DataFrame) -> DataFrame:
    """The same SMA-2 view per product and risk category."""
    p = bounded(products.select("product_type", "risk_category"))
    g = _sma2(book).join(p, "product_type").groupBy("product_type", "risk_category").agg(*_sma2_aggs())
    return g.orderBy(F.col("_exposure").desc(), "product_type").select(
        "product_type", "risk_category", "sma2_loan_count",
        round_money("_exposure", 0).alias("sma2_exposure"),
        mean("_dpd", "sma2_loan_count", 1).alias("avg_dpd"),
        mean("_days", "sma2_loan_count", 1).alias("avg_days_to_npa"),
        "critical_count",
        round_money(F.col("_exposure") * F.lit(LOSS_RATE), 0).alias("potential_loss_exposure"),
    )
