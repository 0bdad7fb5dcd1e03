"""The portfolio dashboard's measures, refreshed from the published star.

Three pages of five measures each, computed in one aggregate over the fact
table and handed out in long form (page, measure, value) so the dashboard
reads one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ladder
from ..functions.exact import MONEY, as_double, mean, pct

# (page, measure) in display order.
MEASURES = (
    ("Portfolio Overview", "total_loans"),
    ("Portfolio Overview", "customers"),
    ("Portfolio Overview", "portfolio_value"),
    ("Portfolio Overview", "npa_value"),
    ("Portfolio Overview", "npa_rate_pct"),
    ("Delinquency and Risk", "delinquent_loans"),
    ("Delinquency and Risk", "delinquency_rate_pct"),
    ("Delinquency and Risk", "par_pct"),
    ("Delinquency and Risk", "sma2_exposure"),
    ("Delinquency and Risk", "avg_dpd_delinquent"),
    ("Collections", "total_emi_due"),
    ("Collections", "total_collected"),
    ("Collections", "collection_rate_pct"),
    ("Collections", "recovery_rate_pct"),
    ("Collections", "collection_efficiency_pct"),
)


def dashboard_measures(fact: DataFrame) -> DataFrame:
    """(page, measure_order, measure, value) for the fifteen measures over the fact table."""
    d = F.col("dpd")
    zero = F.lit(0).cast(MONEY)

    def amount_sum(col: str, cond=None):
        x = F.col(col) if cond is None else F.when(cond, F.col(col))
        return F.coalesce(F.sum(x), zero)

    a = fact.agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(d > 0).alias("delinquent"),
        F.count_if(ladder.is_npa(d)).alias("npa"),
        F.count_if(F.col("amount_paid") > 0).alias("collected_loans"),
        amount_sum("loan_amount").alias("exposure"),
        amount_sum("loan_amount", d > 0).alias("at_risk"),
        amount_sum("loan_amount", ladder.is_npa(d)).alias("npa_value"),
        amount_sum("loan_amount", ladder.is_sma2(d)).alias("sma2"),
        amount_sum("amount_paid").alias("paid"),
        amount_sum("emi_amount").alias("emi"),
        F.sum(F.when(d > 0, d)).alias("overdue_dpd"),
    )
    values = {
        "total_loans": as_double("loans"),
        "customers": as_double("customers"),
        "portfolio_value": as_double("exposure"),
        "npa_value": as_double("npa_value"),
        "npa_rate_pct": pct("npa", "loans", 2),
        "delinquent_loans": as_double("delinquent"),
        "delinquency_rate_pct": pct("delinquent", "loans", 2),
        "par_pct": pct("at_risk", "exposure", 2),
        "sma2_exposure": as_double("sma2"),
        "avg_dpd_delinquent": mean("overdue_dpd", "delinquent", 1),
        "total_emi_due": as_double("emi"),
        "total_collected": as_double("paid"),
        "collection_rate_pct": pct("paid", "emi", 2),
        "recovery_rate_pct": pct("paid", "at_risk", 2),
        "collection_efficiency_pct": pct("collected_loans", "loans", 2),
    }
    wide = a.select(*[values[m].alias(m) for _, m in MEASURES])
    rows = ", ".join(f"'{page}', {i}, '{m}', `{m}`" for i, (page, m) in enumerate(MEASURES, start=1))
    return wide.selectExpr(f"stack({len(MEASURES)}, {rows}) as (page, measure_order, measure, value)").select(
        "page", F.col("measure_order").cast("int"), "measure", F.col("value").cast("double")
    )
