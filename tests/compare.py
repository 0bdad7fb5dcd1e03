"""Exact, order-insensitive comparison of two result sets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("null",) if math.isnan(v) else ("num", repr(float(v)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", repr(float(v))) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, Decimal):
        return ("num", repr(float(v)))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return
    extra = [r for r in a if r not in set(e)][:5]
    missing = [r for r in e if r not in set(a)][:5]
    raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected\nunexpected: {extra}\nmissing: {missing}")
