"""Calendar-month period boundaries.

The report periods are anchored on an as-of date.  ``B(k)`` is the as-of date
minus ``k`` calendar months, with the day clamped to the last day of a
shorter month (2024-05-31 minus 3 months is 2024-02-29).  A period
``(B(lo), B(hi)]`` holds the days after ``B(lo)`` up to and including
``B(hi)``: the "30" period is ``(B(2), B(1)]``, "60" is ``(B(3), B(1)]`` and
"90" is ``(B(4), B(1)]`` -- whole calendar months ending one month before
the as-of date.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-05-31"

# Lower-bound offsets of the nested report periods: period name -> k of B(k).
# Every period ends at B(1).
REPORT_PERIODS = {"30": 2, "60": 3, "90": 4}


def to_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def boundary(as_of: str | dt.date, k: int) -> dt.date:
    """``B(k)``: ``as_of`` minus ``k`` calendar months, clamped to the month's end."""
    day = to_date(as_of)
    months = day.year * 12 + (day.month - 1) - k
    year, month = divmod(months, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def boundary_col(as_of: Column, k: int) -> Column:
    """``B(k)`` for an as-of date held in a column (Spark's ``add_months`` clamps the same way)."""
    return F.add_months(as_of, -k)


def in_period(day: Column | str, lower, upper) -> Column:
    """``lower < day <= upper``; NULL days fall in no period.

    ``lower`` and ``upper`` are dates or date columns.
    """
    col = F.col(day) if isinstance(day, str) else day
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return (col > lo) & (col <= hi)


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """The last day of every month from ``first``'s month to ``last``'s month."""
    a, b = to_date(first), to_date(last)
    out = []
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
