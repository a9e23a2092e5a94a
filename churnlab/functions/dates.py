"""Date helpers for ``yyyyMMdd`` integer dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ymd_to_date(col: Column) -> Column:
    """``yyyyMMdd`` integer to DATE; null when it is not a real calendar day."""
    text = F.lpad(col.cast("string"), 8, "0")
    return F.when(col.between(10000101, 99991231),
                  F.try_to_date(text, "yyyyMMdd"))


def date_to_ymd(col: Column) -> Column:
    """DATE to ``yyyyMMdd`` integer."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def utc_day(time: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def py_date(ymd: int) -> _dt.date:
    """``yyyyMMdd`` integer to a Python date (parameters, not data)."""
    return _dt.date(ymd // 10000, (ymd // 100) % 100, ymd % 100)


def py_ymd(day: _dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def month_bounds(month: int) -> tuple[int, int]:
    """First and last day of a ``yyyyMM`` month as ``yyyyMMdd`` integers."""
    first = _dt.date(month // 100, month % 100, 1)
    nxt = _dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return py_ymd(first), py_ymd(nxt - _dt.timedelta(days=1))


def next_month(ymd_start: int) -> tuple[int, int]:
    """Bounds of the month after the one that starts on ``ymd_start``."""
    month = ymd_start // 100
    y, m = month // 100, month % 100
    return month_bounds((y + (m == 12)) * 100 + m % 12 + 1)


def lit_date(ymd: int) -> Column:
    return F.lit(py_date(ymd))
