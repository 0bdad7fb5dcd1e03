"""Contractual repayment schedules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact import MONEY, money
from ..functions.instalment import annuity_emi
from ..functions.periods import year_month


def monthly_interest(balance: Column, yearly_pct: Column) -> Column:
    """balance x rate / 1200 in exact decimals, rounded half away from zero to the cent; 0 for a rate of 0 or less."""
    # balance x rate / 12 is the interest in cents; adding 6 before the whole division rounds it
    cents = F.call_function("div", F.abs(balance) * yearly_pct + F.lit(6), F.lit(12).cast("decimal(2,0)"))
    return (F.when(yearly_pct > 0, F.sign(balance).cast("int") * cents).otherwise(0).cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def repayment_schedule(book: DataFrame) -> DataFrame:
    """Every instalment of every loan: interest, principal and the balance left.

    Each instalment is the annuity EMI; the last one clears the balance. Loans
    without a rate or tenure have no schedule. Each balance follows from the
    rounded one before it, so they are folded per loan and then spread to rows;
    nothing is shuffled.
    """
    emi, rate, last = F.col("_emi"), F.col("_rate"), F.col("tenure_months")

    def next_balance(balances: Column, _: Column) -> Column:
        opening = F.element_at(balances, -1)
        return F.concat(balances, F.array((opening + monthly_interest(opening, rate) - emi).cast(MONEY)))

    later = F.slice(F.sequence(F.lit(1), last), 2, last)
    loans = book.select(
        "loan_id", "due_date", "tenure_months", money("loan_amount").alias("_amount"),
        F.col("interest_rate").cast("decimal(18,15)").alias("_rate"),
        money(annuity_emi("loan_amount", "interest_rate", "tenure_months")).alias("_emi"),
    ).filter(emi.isNotNull())
    rows = loans.select("*", F.posexplode(F.aggregate(later, F.array("_amount"), next_balance)).alias("_k", "opening_balance"))
    opening, interest, instalment = F.col("opening_balance"), F.col("interest"), F.col("instalment")
    return (
        rows.withColumn("interest", monthly_interest(opening, rate))
        .withColumn("instalment", F.when(F.col("_k") + 1 == last, opening + interest).otherwise(emi).cast(MONEY))
        .select(
            "loan_id", (F.col("_k") + 1).alias("instalment_no"),
            year_month(F.add_months(F.trunc("due_date", "month"), F.col("_k"))).alias("due_month"),
            "opening_balance", "interest", "instalment",
            (instalment - interest).cast(MONEY).alias("principal"),
            (opening - instalment + interest).cast(MONEY).alias("closing_balance"),
        )
    )
