"""Calendar helpers shared by the profile, lifetime and history jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rfmkit.functions.money import as_col

#: Days in an average year, as the lifetime-value models define it (365.25 = 1461 / 4).
DAYS_PER_YEAR_NUM = 1461
DAYS_PER_YEAR_DEN = 4


def day_diff(start, end) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Two minutes before midnight to two minutes after counts as one day; a
    null on either side gives null.
    """
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start)))


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def hour_start(ts: str) -> Column:
    """Start of the hour of a time without zone, whatever the session's zone."""
    clock = F.make_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), F.col(ts)))
    return F.col(ts) - clock
