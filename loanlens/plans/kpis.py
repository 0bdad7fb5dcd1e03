"""The eight headline portfolio KPIs, over the book or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import as_double, mean, money_sum_or_zero, pct

KPI_COLUMNS = (
    "par_pct", "npa_rate_pct", "npa_value", "collection_rate_pct", "recovery_rate_pct",
    "delinquency_rate_pct", "sma2_exposure", "avg_dpd",
)


def _amount_where(cond: Column, col: str = "loan_amount") -> Column:
    return F.when(cond, F.col(col))


def portfolio_kpis(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """PAR, NPA rate and value, collection and recovery rates, delinquency rate,
    SMA-2 exposure and mean overdue DPD, in one aggregate per group.

    PAR and recovery are by value; NPA and delinquency rates by count. Money
    sums are exact and give 0 over no rows; NULL amounts are skipped.
    """
    d = F.col("dpd")
    g = rows.groupBy(*by) if by else rows.groupBy()
    agg = g.agg(
        F.count(F.lit(1)).alias("_loans"),
        F.count_if(d > 0).alias("_delinquent"),
        F.count_if(ladder.is_npa(d)).alias("_npa"),
        money_sum_or_zero("loan_amount").alias("_exposure"),
        money_sum_or_zero(_amount_where(d > 0)).alias("_at_risk"),
        money_sum_or_zero(_amount_where(ladder.is_npa(d))).alias("_npa_value"),
        money_sum_or_zero(_amount_where(ladder.is_sma2(d))).alias("_sma2"),
        money_sum_or_zero("amount_paid").alias("_paid"),
        money_sum_or_zero("emi_amount").alias("_emi"),
        F.sum(F.when(d > 0, d)).alias("_overdue_dpd"),
    )
    out = agg.select(
        *by,
        pct("_at_risk", "_exposure", 2).alias("par_pct"),
        pct("_npa", "_loans", 2).alias("npa_rate_pct"),
        as_double("_npa_value").alias("npa_value"),
        pct("_paid", "_emi", 2).alias("collection_rate_pct"),
        pct("_paid", "_at_risk", 2).alias("recovery_rate_pct"),
        pct("_delinquent", "_loans", 2).alias("delinquency_rate_pct"),
        as_double("_sma2").alias("sma2_exposure"),
        mean("_overdue_dpd", "_delinquent", 1).alias("avg_dpd"),
    )
    return out.orderBy(*by) if by else out



