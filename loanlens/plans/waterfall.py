"""Payments applied to the oldest unpaid instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import money
from ..functions.periods import month_start
from ..operators.spread import spread_by


def payment_waterfall(history: DataFrame) -> DataFrame:
    """Arrears, oldest unpaid instalment and the DPD they imply, per loan and history month.

    Every history month adds an instalment and a payment. Payments settle the
    oldest instalments first, so the oldest unpaid one is the first whose
    running total exceeds all payments so far; reversals lower these. A month
    sees only itself and earlier ones. One exchange by loan serves all windows,
    and a loan has at most one row per calendar month to keep at hand.
    """
    so_far = Window.partitionBy("loan_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(money(c), F.lit(0))).over(so_far)
    loans = spread_by(history.select("loan_id", "year_month", "due_date", "dpd", "emi_amount", "amount_paid"), "loan_id")
    months = loans.select("loan_id", "year_month", "due_date", "dpd", total("emi_amount").alias("_due"), total("amount_paid").alias("_paid"))
    instalments = F.collect_list(F.struct("_due", "due_date")).over(so_far)
    oldest = F.expr("get(filter(_instalments, i -> i._due > _paid), 0).due_date")
    return (
        months.withColumn("_instalments", instalments)
        .withColumn("oldest_unpaid_due", oldest)
        .withColumn("computed_dpd", F.coalesce(F.datediff(F.last_day(month_start("year_month")), "oldest_unpaid_due"), F.lit(0)))
        .select(
            "loan_id", "year_month", F.greatest(F.col("_due") - F.col("_paid"), F.lit(0)).cast("double").alias("arrears"),
            "oldest_unpaid_due", "computed_dpd", F.col("dpd").alias("keyed_dpd"), (F.col("computed_dpd") - F.col("dpd")).alias("dpd_difference"),
        )
    )
