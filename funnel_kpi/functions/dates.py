"""Calendar arithmetic on zoneless datetimes.

Gaps count calendar boundaries crossed, not elapsed whole units: 23:50 to
00:10 the next day is one day and one hour. Weeks start on Sunday. Everything
stays in ``timestamp_ntz`` and ``date``, so no result depends on the session
time zone or on daylight saving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_gap(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; may be negative."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def hour_gap(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: days * 24 + hour(end) - hour(start)."""
    s, e = _col(start), _col(end)
    return day_gap(s, e) * 24 + F.hour(e).cast("long") - F.hour(s).cast("long")


def furthest_milestone(chain: list[str] | tuple[str, ...]) -> Column:
    """The last non-NULL milestone after the first one, in chain order (not the latest in time)."""
    return F.coalesce(*[F.col(c) for c in reversed(chain[1:])])


def week_start(c: str | Column) -> Column:
    """Midnight of the Sunday on or before the date; a Sunday maps to itself."""
    d = _col(c).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """Midnight of the first day of the month."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def year_of(c: str | Column) -> Column:
    return F.year(_col(c).cast("date")).cast("long")


def days_in_month(c: str | Column) -> Column:
    return F.dayofmonth(F.last_day(_col(c).cast("date"))).cast("long")


def months_back(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` minus whole calendar months; a day past the month's end clamps to its last day."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def first_of_month(as_of: dt.date) -> dt.datetime:
    return dt.datetime(as_of.year, as_of.month, 1)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone touches it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
