"""Canonical spelling of free-text labels keyed by the servicing system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses in their canonical spelling.
STATUSES = ("Active", "Closed", "NPA", "Written-Off")
# White space stripped around labels: ASCII, no-break and wide spaces.
WHITE_SPACE = " \t\n\x0b\f\r\u0085\u00a0\u2002\u2003\u2007\u2009\u202f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(c: Column | str) -> Column:
    """Matching key: case and surrounding white space are ignored."""
    return F.lower(F.trim(_col(c), F.lit(WHITE_SPACE)))


def canonical_status(c: Column | str) -> Column:
    """The canonical status for a matching label, else NULL."""
    key = label_key(c)
    expr = None
    for s in STATUSES:
        expr = F.when(key == s.lower(), F.lit(s)) if expr is None else expr.when(key == s.lower(), F.lit(s))
    return expr


def status_or_as_read(c: Column | str) -> Column:
    """Canonical status where one matches; other text stays as read."""
    return F.coalesce(canonical_status(c), _col(c))
