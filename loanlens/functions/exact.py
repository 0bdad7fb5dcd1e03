"""Exact money and ratio arithmetic.

Money arrives as doubles. Summing doubles gives results that depend on the
order in which partitions are combined, so every money column is first turned
into a DECIMAL of hundredths and summed exactly. Ratios are then formed from
integers and rounded half away from zero without ever passing through a
double, so a rate that lands exactly on a rounding boundary always rounds the
same way on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as exact hundredths, rounded half away from zero."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount in hundredths; NULL amounts are skipped."""
    return F.sum(money(c))


def money_sum_or_zero(c: Column | str) -> Column:
    """Exact sum that gives 0 rather than NULL over no rows."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def _whole_hundredths(c: Column) -> Column:
    # counts and hundredths both become whole numbers of hundredths
    return (c.cast(DecimalType(36, 2)) * F.lit(100)).cast(_WIDE)


def scaled_quotient(num: Column | str, den: Column | str, decimals: int, factor: int = 1) -> Column:
    """factor x num / den rounded half away from zero to `decimals`, as a DECIMAL.

    Both operands may be counts or sums of hundredths. The quotient is formed
    with integer arithmetic only; a zero or NULL denominator gives NULL.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_quotient_sql(f"`{num}`", f"`{den}`", decimals, factor))
    n = _whole_hundredths(_col(num))
    d = _whole_hundredths(_col(den))
    k = F.lit(2 * factor * 10**decimals).cast(_WIDE)
    top = F.abs(n) * k + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WIDE)
    q = ((top - top % bottom) / bottom).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = (signed / F.lit(10**decimals).cast(_WIDE)).cast(DecimalType(38, decimals))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(DecimalType(38, decimals))).otherwise(scaled)


def _quotient_sql(num: str, den: str, decimals: int, factor: int) -> str:
    n = f"CAST(CAST({num} AS DECIMAL(36,2)) * 100 AS DECIMAL(38,0))"
    d = f"CAST(CAST({den} AS DECIMAL(36,2)) * 100 AS DECIMAL(38,0))"
    k = 2 * factor * 10**decimals
    top = f"(abs({n}) * CAST({k} AS DECIMAL(38,0)) + abs({d}))"
    bottom = f"(abs({d}) * CAST(2 AS DECIMAL(38,0)))"
    q = f"CAST(({top} - {top} % {bottom}) / {bottom} AS DECIMAL(38,0))"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END"
    scaled = f"CAST({signed} / CAST({10**decimals} AS DECIMAL(38,0)) AS DECIMAL(38,{decimals}))"
    return f"CASE WHEN {d} IS NULL OR {d} = 0 THEN CAST(NULL AS DECIMAL(38,{decimals})) ELSE {scaled} END"


def pct(num: Column | str, den: Column | str, decimals: int = 2) -> Column:
    """100 x num / den, rounded half away from zero; NULL for a zero denominator."""
    return scaled_quotient(num, den, decimals, 100).cast("double")


def mean(total: Column | str, count: Column | str, decimals: int = 1) -> Column:
    """total / count rounded half away from zero; NULL without rows."""
    return scaled_quotient(total, count, decimals, 1).cast("double")


def pct_decimal(num: Column | str, den: Column | str, decimals: int = 2) -> Column:
    """pct() kept as a DECIMAL, for exact differences of rounded rates."""
    return scaled_quotient(num, den, decimals, 100)


def round_money(c: Column | str, decimals: int = 0) -> Column:
    """Round an exact DECIMAL amount half away from zero and hand it out as double."""
    return F.round(_col(c), decimals).cast("double")


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio_double(num: Column | str, den: Column | str) -> Column:
    """Unrounded ratio as a double, for ordering; NULL for a zero denominator."""
    d = _col(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(_col(num).cast("double") / d)


def nan_to_null(c: Column | str) -> Column:
    """Doubles read from files may carry NaN, which Spark sorts above every number."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
