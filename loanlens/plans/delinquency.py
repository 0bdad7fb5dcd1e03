"""Delinquency by due-date cohort: monthly, quarterly and the worst months.

Loans are grouped by the period of their due date and judged by today's DPD,
so each row describes a cohort. The book is aggregated to one row per period
first; the trend windows then run over those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import money_sum, money_sum_or_zero, pct, pct_decimal
from ..functions.periods import month_name, year_month, year_quarter


def _cohorts(book: DataFrame, *period) -> DataFrame:
    return book.groupBy(*period).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_loans"),
        F.count_if(ladder.is_delinquent("dpd")).cast("bigint").alias("delinquent_loans"),
        F.count_if(ladder.is_npa("dpd")).cast("bigint").alias("npa_loans"),
        money_sum("loan_amount").alias("_exposure"),
        money_sum_or_zero(F.when(ladder.is_delinquent("dpd"), F.col("loan_amount"))).alias("_at_risk"),
    )


def monthly_delinquency(book: DataFrame) -> DataFrame:
    """Delinquency rate and PAR per due month, with change against the previous month present."""
    m = _cohorts(book, year_month("due_date").alias("year_month")).withColumn(
        "_rate", pct_decimal("delinquent_loans", "total_loans", 2)
    )
    w = Window.orderBy("year_month")
    m = m.withColumn("_prev", F.lag("_rate").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    change = F.when(F.col("_first"), F.lit(0).cast("decimal(38,2)")).otherwise(F.col("_rate") - F.col("_prev"))
    direction = (
        F.when(F.col("_first"), F.lit("Baseline"))
        .when(change > 0, F.lit("Worsening"))
        .when(change < 0, F.lit("Improving"))
        .when(change == 0, F.lit("Stable"))
    )
    return m.select(
        "year_month",
        "total_loans",
        "delinquent_loans",
        F.col("_rate").cast("double").alias("delinquency_rate_pct"),
        pct("_at_risk", "_exposure", 2).alias("par_pct"),
        F.col("_prev").cast("double").alias("prev_month_rate"),
        change.cast("double").alias("mom_change_pct"),
        direction.alias("trend_direction"),
    ).orderBy("year_month")


def quarterly_delinquency(book: DataFrame) -> DataFrame:
    """Delinquency, NPA and PAR rates per due quarter, with the previous quarter's rate."""
    q = _cohorts(book, year_quarter("due_date").alias("year_quarter")).withColumn(
        "_rate", pct_decimal("delinquent_loans", "total_loans", 2)
    )
    w = Window.orderBy("year_quarter")
    return q.select(
        "year_quarter",
        "total_loans",
        "delinquent_loans",
        "npa_loans",
        F.col("_rate").cast("double").alias("delinquency_rate_pct"),
        pct("npa_loans", "total_loans", 2).alias("npa_rate_pct"),
        pct("_at_risk", "_exposure", 2).alias("par_pct"),
        F.lag("_rate").over(w).cast("double").alias("prev_quarter_rate"),
    ).orderBy("year_quarter")


def worst_months(book: DataFrame) -> DataFrame:
    """Every due month ranked by its rounded delinquency rate, worst first."""
    m = _cohorts(
        book,
        year_month("due_date").alias("year_month"),
        month_name("due_date").alias("month_name"),
        F.year("due_date").alias("yr"),
    ).withColumn("_rate", pct_decimal("delinquent_loans", "total_loans", 2))
    w = Window.orderBy(F.col("_rate").desc_nulls_last())
    return m.select(
        "year_month",
        "month_name",
        F.col("yr").cast("int"),
        "total_loans",
        "delinquent_loans",
        F.col("_rate").cast("double").alias("delinquency_rate_pct"),
        F.rank().over(w).cast("int").alias("worst_month_rank"),
    ).orderBy("worst_month_rank", "year_month")
