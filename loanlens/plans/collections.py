"""Branch and regional collection performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import mean, money_sum, money_sum_or_zero, pct, pct_decimal, ratio_double, round_money
from ..operators.reference import with_branch

# Labels by efficiency rank: top ranks and the rank from which a branch needs attention.
TOP_PERFORMER_MAX_RANK = 3
NEEDS_ATTENTION_MIN_RANK = 8


def _collection_aggs():
    d = F.col("dpd")
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_loans"),
        F.count_if(F.col("amount_paid") > 0).cast("bigint").alias("collected_loans"),
        F.count_if(d > 0).cast("bigint").alias("delinquent_loans"),
        F.count_if(ladder.is_npa(d)).cast("bigint").alias("npa_loans"),
        money_sum("loan_amount").alias("_exposure"),
        money_sum("amount_paid").alias("_collected"),
        money_sum("emi_amount").alias("_emi"),
        money_sum_or_zero(F.when(d > 0, F.col("loan_amount"))).alias("_at_risk"),
        F.sum(F.when(d > 0, d)).alias("_overdue_dpd"),
    ]


def branch_efficiency(
    book: DataFrame,
    branches: DataFrame,
    top_max_rank: int = TOP_PERFORMER_MAX_RANK,
    attention_min_rank: int = NEEDS_ATTENTION_MIN_RANK,
) -> DataFrame:
    """Branch scorecard: volumes, five rates, two ranks and a label."""
    b = (
        with_branch(book, branches, "branch_name", "region")
        .groupBy("branch_id", "branch_name", "region")
        .agg(*_collection_aggs())
        .withColumn("_eff", pct_decimal("collected_loans", "total_loans", 2))
        .withColumn("_par", pct_decimal("delinquent_loans", "total_loans", 2))
    )
    eff_rank = F.rank().over(Window.orderBy(F.col("_eff").desc_nulls_last())).cast("int")
    par_rank = F.rank().over(Window.orderBy(F.col("_par").asc_nulls_last())).cast("int")
    b = b.withColumn("efficiency_rank", eff_rank).withColumn("par_rank", par_rank)
    label = (
        F.when(F.col("efficiency_rank") <= top_max_rank, F.lit("Top Performer"))
        .when(F.col("efficiency_rank") >= attention_min_rank, F.lit("Needs Attention"))
        .otherwise(F.lit("Average"))
    )
    return b.select(
        "branch_name",
        "region",
        "total_loans",
        "collected_loans",
        "delinquent_loans",
        "npa_loans",
        round_money("_exposure", 0).alias("total_exposure"),
        round_money("_collected", 0).alias("total_collected"),
        F.col("_eff").cast("double").alias("collection_efficiency_pct"),
        pct("_collected", "_emi", 2).alias("emi_collection_rate_pct"),
        F.col("_par").cast("double").alias("par_pct"),
        pct("npa_loans", "total_loans", 2).alias("npa_rate_pct"),
        pct("_at_risk", "_exposure", 2).alias("exposure_at_risk_pct"),
        mean("_overdue_dpd", "delinquent_loans", 1).alias("avg_dpd_delinquent"),
        "efficiency_rank",
        "par_rank",
        label.alias("performance_label"),
    ).orderBy("efficiency_rank", "branch_name")


def branch_product_efficiency(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Collection efficiency and count-based PAR per branch and product."""
    return (
        with_branch(book, branches, "branch_name", "region")
        .groupBy("branch_name", "region", "product_type")
        .agg(*_collection_aggs())
        .select(
            "branch_name", "region", "product_type", "total_loans", "collected_loans",
            pct("collected_loans", "total_loans", 2).alias("collection_efficiency_pct"),
            pct("delinquent_loans", "total_loans", 2).alias("par_pct"),
            F.col("npa_loans").alias("npa_count"),
        )
        .orderBy("branch_name", F.col("collection_efficiency_pct").desc(), "product_type")
    )


def region_rollup(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch totals rolled up to region; ratios of sums and a rank of the unrounded efficiency."""
    per_branch = with_branch(book, branches, "region").groupBy("region", "branch_id").agg(*_collection_aggs())
    r = per_branch.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("branch_count"),
        F.sum("total_loans").cast("bigint").alias("total_loans"),
        F.sum("collected_loans").cast("bigint").alias("collected_loans"),
        F.sum("delinquent_loans").cast("bigint").alias("delinquent_loans"),
        F.sum("_exposure").alias("_exposure"),
        F.sum("_collected").alias("_collected"),
    )
    rank = F.rank().over(Window.orderBy(ratio_double("collected_loans", "total_loans").desc_nulls_last())).cast("int")
    return r.select(
        "region", "branch_count", "total_loans", "collected_loans", "delinquent_loans",
        round_money("_exposure", 0).alias("total_exposure"),
        round_money("_collected", 0).alias("total_collected"),
        pct("collected_loans", "total_loans", 2).alias("region_collection_efficiency_pct"),
        pct("delinquent_loans", "total_loans", 2).alias("region_par_pct"),
        rank.alias("region_rank"),
    ).orderBy("region_rank", "region")


def monthly_collection_trend(history: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch and month: EMIs due, amounts collected and the collection rate."""
    return (
        with_branch(history, branches, "branch_name")
        .groupBy("branch_id", "branch_name", "year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_months"),
            F.count_if(F.col("amount_paid") > 0).cast("bigint").alias("paying_loan_months"),
            money_sum("emi_amount").alias("_due"),
            money_sum("amount_paid").alias("_paid"),
        )
        .select(
            "branch_id", "branch_name", "year_month", "loan_months", "paying_loan_months",
            F.col("_due").cast("double").alias("emi_due"),
            F.col("_paid").cast("double").alias("collected"),
            pct("_paid", "_due", 2).alias("collection_rate_pct"),
        )
        .orderBy("branch_id", "year_month")
    )


def agent_monthly_collections(history: DataFrame) -> DataFrame:
    """Per agent and history month: loan-months worked, EMIs due, amounts collected and rate.

    Unassigned loan-months (NULL agent) form their own group.
    """
    return (
        history.groupBy("agent_id", "year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_months"),
            F.count_if(F.col("amount_paid") > 0).cast("bigint").alias("paying_loan_months"),
            money_sum("emi_amount").alias("_due"),
            money_sum("amount_paid").alias("_paid"),
        )
        .select(
            "agent_id", "year_month", "loan_months", "paying_loan_months",
            F.col("_due").cast("double").alias("emi_due"),
            F.col("_paid").cast("double").alias("collected"),
            pct("_paid", "_due", 2).alias("collection_rate_pct"),
        )
        .orderBy(F.col("agent_id").asc_nulls_last(), "year_month")
    )
