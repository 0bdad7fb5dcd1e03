"""Period labels and integer keys of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: Column | str) -> Column:
    """`2022-01`: the first seven characters of the ISO date (years 1000-9999)."""
    return F.substring(_col(d).cast("string"), 1, 7)


def year_quarter(d: Column | str) -> Column:
    """`2022-Q1`."""
    x = _col(d)
    return F.concat(F.year(x).cast("string"), F.lit("-Q"), F.quarter(x).cast("string"))


def yyyymm(d: Column | str) -> Column:
    x = _col(d)
    return (F.year(x) * 100 + F.month(x)).cast("int")


def date_id(d: Column | str) -> Column:
    """yyyymmdd as an integer."""
    x = _col(d)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. `January`."""
    return F.date_format(_col(d), "MMMM")


def month_start(label: Column | str) -> Column:
    """First day of a `yyyy-MM` label."""
    return F.to_date(F.concat(_col(label), F.lit("-01")))


def months_between_labels(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one `yyyy-MM` label to another."""
    a, b = _col(later), _col(earlier)
    return ((F.substring(a, 1, 4).cast("int") - F.substring(b, 1, 4).cast("int")) * 12
            + F.substring(a, 6, 2).cast("int") - F.substring(b, 6, 2).cast("int")).cast("int")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone.

    Built from the calendar date and clock fields, so no session time zone
    (and no daylight-saving gap) enters the arithmetic.
    """
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds_in_minute = F.date_part(F.lit("SECOND"), t)
    return (days * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60) * 1_000_000 + (seconds_in_minute * 1_000_000).cast("long")
