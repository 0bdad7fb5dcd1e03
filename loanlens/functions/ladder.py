"""The days-past-due ladder: buckets, ranks, risk tiers, actions and urgency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# DPD buckets in rank order: (label, lowest dpd, highest dpd); NPA is open above.
LADDER = (
    ("Current", 0, 0),
    ("SMA-0", 1, 30),
    ("SMA-1", 31, 60),
    ("SMA-2", 61, 90),
    ("NPA", 91, None),
)
BUCKETS = tuple(label for label, _, _ in LADDER)

# Risk tier and required collection action per bucket, in the same order.
RISK_TIERS = (
    ("1 - Current", "No action needed"),
    ("2 - SMA-0 Watch", "Soft reminder calls"),
    ("3 - SMA-1 Stressed", "Field collection visit"),
    ("4 - SMA-2 Critical", "URGENT - Legal notice + calls"),
    ("5 - NPA Loss Asset", "Legal recovery / write-off"),
)

# Target bucket mix of a healthy book, percent, in bucket order.
TARGET_MIX = (55.0, 20.0, 12.0, 8.0, 5.0)

NPA_DPD = 91
SMA2_LOW, SMA2_HIGH = 61, 90
NPA_LOSS_RATE = "0.60"

# Urgency of an SMA-2 loan by days left before NPA: (tier, most days left).
URGENCY = (("CRITICAL", 5), ("HIGH", 15), ("MEDIUM", 25))
URGENCY_OTHERWISE = "WATCH"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _by_rung(dpd: Column | str, values, otherwise=None) -> Column:
    if isinstance(dpd, str):
        name = ".".join(f"`{p}`" for p in dpd.split("."))
        arms = []
        for (_, lo, hi), value in zip(LADDER, values):
            cond = f"{name} >= {lo}" if hi is None else f"{name} BETWEEN {lo} AND {hi}"
            arms.append(f"WHEN {cond} THEN {_sql_literal(value)}")
        return F.expr(f"CASE {' '.join(arms)} ELSE {_sql_literal(otherwise)} END")
    d = _col(dpd)
    expr = None
    for (_, lo, hi), value in zip(LADDER, values):
        cond = d >= lo if hi is None else d.between(lo, hi)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(otherwise))


def dpd_bucket(dpd: Column | str = "dpd", otherwise: str | None = None) -> Column:
    """Bucket label; negative or NULL dpd gives `otherwise` (NULL by default)."""
    return _by_rung(dpd, BUCKETS, otherwise)


def bucket_rank(dpd: Column | str = "dpd", otherwise: int | None = None) -> Column:
    """Rank 1 (Current) to 5 (NPA) of the bucket."""
    return _by_rung(dpd, range(1, len(LADDER) + 1), otherwise).cast("int")


def rank_of_bucket(bucket: Column | str) -> Column:
    """Rank of a bucket label (NULL for NULL or unknown labels)."""
    b = _col(bucket)
    expr = None
    for i, label in enumerate(BUCKETS, start=1):
        expr = F.when(b == label, F.lit(i)) if expr is None else expr.when(b == label, F.lit(i))
    return expr.cast("int")


def bucket_of_rank(rank: Column | str) -> Column:
    r = _col(rank)
    expr = None
    for i, label in enumerate(BUCKETS, start=1):
        expr = F.when(r == i, F.lit(label)) if expr is None else expr.when(r == i, F.lit(label))
    return expr


def risk_tier(dpd: Column | str = "dpd") -> Column:
    return _by_rung(dpd, [t for t, _ in RISK_TIERS])


def action_required(dpd: Column | str = "dpd") -> Column:
    return _by_rung(dpd, [a for _, a in RISK_TIERS])


def is_delinquent(dpd: Column | str = "dpd") -> Column:
    return _col(dpd) > 0


def is_npa(dpd: Column | str = "dpd") -> Column:
    return _col(dpd) >= NPA_DPD


def is_sma2(dpd: Column | str = "dpd") -> Column:
    return _col(dpd).between(SMA2_LOW, SMA2_HIGH)


def days_to_npa(dpd: Column | str = "dpd") -> Column:
    """Days left in SMA-2: 90 - dpd, so dpd 90 shows 0 while not yet NPA."""
    return (F.lit(SMA2_HIGH) - _col(dpd)).cast("int")


def urgency_tier(days_left: Column | str) -> Column:
    d = _col(days_left)
    expr = None
    for tier, most in URGENCY:
        expr = F.when(d <= most, F.lit(tier)) if expr is None else expr.when(d <= most, F.lit(tier))
    return expr.otherwise(F.lit(URGENCY_OTHERWISE))
