"""Collections agent scorecards.

Agents are scored per agent and branch (an agent may work several branches).
Loans are aggregated to that grain first, so the global rank and quartile
windows run over a number of rows bounded by staff, not by loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import mean, money_sum, pct, pct_decimal, ratio_double, round_money
from ..operators.reference import with_branch

QUARTILE_LABELS = ("Q1 - Top Performer", "Q2 - Above Average", "Q3 - Below Average", "Q4 - Needs Coaching")


def agent_groups(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Per agent and branch: loans, arrears counts and exact money sums."""
    d = F.col("dpd")
    return (
        with_branch(book, branches, "branch_name", "region")
        .groupBy("agent_id", "agent_name", "branch_name", "region")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("assigned_loans"),
            F.count_if(d > 0).cast("bigint").alias("delinquent_loans"),
            F.count_if(ladder.is_npa(d)).cast("bigint").alias("npa_loans"),
            money_sum("amount_paid").alias("_paid"),
            money_sum("emi_amount").alias("_emi"),
            F.sum(F.when(d > 0, d)).alias("_overdue_dpd"),
        )
        .withColumn("_rate", ratio_double("_paid", "_emi"))
    )


def agent_quartiles(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Scorecard per agent and branch with overall quartile, rank and label."""
    g = agent_groups(book, branches).withColumn("_rounded", pct_decimal("_paid", "_emi", 2))
    order = Window.orderBy(F.col("_rounded").desc_nulls_last(), "agent_id", "branch_name")
    by_rate = Window.orderBy(F.col("_rounded").desc_nulls_last())
    quartile = F.ntile(4).over(order).cast("int")
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), quartile)
    return g.select(
        "agent_id", "agent_name", "branch_name", "region", "assigned_loans", "delinquent_loans", "npa_loans",
        round_money("_paid", 0).alias("recovered_amount"),
        round_money("_emi", 0).alias("total_emi_due"),
        F.col("_rounded").cast("double").alias("recovery_rate_pct"),
        pct("npa_loans", "assigned_loans", 2).alias("agent_npa_rate_pct"),
        pct("delinquent_loans", "assigned_loans", 2).alias("agent_delinquency_rate_pct"),
        mean("_overdue_dpd", "delinquent_loans", 1).alias("avg_dpd_on_delinquent"),
        quartile.alias("performance_quartile"),
        F.rank().over(by_rate).cast("int").alias("overall_rank"),
        label.alias("performance_label"),
    ).orderBy("overall_rank", "agent_id", "branch_name")


def agent_within_branch(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Agent rank and quartile inside each branch, by the unrounded recovery rate."""
    g = agent_groups(book, branches)
    rank_w = Window.partitionBy("branch_name").orderBy(F.col("_rate").desc_nulls_last())
    tile_w = Window.partitionBy("branch_name").orderBy(F.col("_rate").desc_nulls_last(), "agent_id")
    return g.select(
        "branch_name", "agent_name", "assigned_loans",
        round_money("_paid", 0).alias("recovered_amount"),
        "npa_loans",
        pct("_paid", "_emi", 2).alias("recovery_rate_pct"),
        F.rank().over(rank_w).cast("int").alias("rank_within_branch"),
        F.ntile(4).over(tile_w).cast("int").alias("branch_quartile"),
    ).orderBy("branch_name", "rank_within_branch", "agent_name")


def _ranked_agents(book: DataFrame, branches: DataFrame, best_first: bool, k: int, category: str) -> DataFrame:
    g = (
        with_branch(book, branches, "branch_name")
        .groupBy("agent_id", "agent_name", "branch_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("assigned_loans"),
            money_sum("amount_paid").alias("_paid"),
            money_sum("emi_amount").alias("_emi"),
        )
        .withColumn("_rate", ratio_double("_paid", "_emi"))
    )
    rate = F.col("_rate").desc_nulls_last() if best_first else F.col("_rate").asc_nulls_last()
    ranked = g.withColumn("agent_rank", F.rank().over(Window.orderBy(rate)).cast("int"))
    top = ranked.orderBy(rate, "agent_id", "branch_name").limit(k)
    return top.select(
        F.lit(category).alias("category"), "agent_rank", "agent_name", "branch_name", "assigned_loans",
        round_money("_paid", 0).alias("recovered_amount"),
        pct("_paid", "_emi", 2).alias("recovery_rate_pct"),
        "agent_id",
    ).orderBy("agent_rank", "agent_id", "branch_name").drop("agent_id")


def top_agents(book: DataFrame, branches: DataFrame, k: int = 5) -> DataFrame:
    """The k agent-branch pairs with the best recovery rate."""
    return _ranked_agents(book, branches, True, k, f"Top {k}")


def bottom_agents(book: DataFrame, branches: DataFrame, k: int = 5) -> DataFrame:
    """The k agent-branch pairs with the worst recovery rate; rank 1 is the worst."""
    return _ranked_agents(book, branches, False, k, f"Bottom {k}")
