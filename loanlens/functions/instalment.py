"""Instalment arithmetic: annuity EMI and the repayment fields a DPD implies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DUE_DAYS = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def annuity_emi(principal: Column | str, rate_pct: Column | str, months: Column | str) -> Column:
    """P r (1+r)^n / ((1+r)^n - 1) with r = yearly rate / 1200; P / n when r <= 0.

    Rounded half away from zero to 2 decimals; NULL for a NULL rate or tenure
    or a tenure that is not positive.
    """
    p = _col(principal).cast("double")
    n = _col(months)
    r = _col(rate_pct).cast("double") / F.lit(1200.0)
    growth = F.pow(F.lit(1.0) + r, n.cast("double"))
    emi = F.when(r > 0, p * r * growth / (growth - F.lit(1.0))).otherwise(p / n.cast("double"))
    bad = _col(rate_pct).isNull() | n.isNull() | (n <= 0)
    return F.when(bad, F.lit(None).cast("double")).otherwise(F.round(emi, 2))


def first_due_date(disbursed: Column | str) -> Column:
    return F.date_add(_col(disbursed), FIRST_DUE_DAYS)


def paid_on_time(dpd: Column | str) -> Column:
    return _col(dpd) == 0
