"""Week calendars as native column expressions.

Site weeks are numbered the way the fish-health service numbers them: week 1
starts on the first Sunday of the year, and a site week is stamped with the
Monday that follows that Sunday.  Weather weeks are Sundays at 00:00 UTC.
All expressions here are independent of the session time zone: instants are
turned into UTC days through their epoch offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_sunday(year) -> Column:
    """DATE of the first Sunday on or after 1 January of ``year``."""
    return F.next_day(F.make_date(_col(year) - 1, F.lit(12), F.lit(31)), "SUN")


def week_start(year, week) -> Column:
    """DATE of the Monday of Sunday-numbered ``week`` of ``year``.

    The year's first Sunday plus ``7 * (week - 1) + 1`` days, so week 1 of
    2021 is 2021-01-04 and week 1 of 2020 is 2020-01-06.
    """
    offset = (F.lit(7) * (_col(week) - 1) + 1).cast("int")
    return F.date_add(first_sunday(year), offset)


def iso_week_start(year, week) -> Column:
    """DATE of the Monday of ISO week ``(year, week)``; null when that week does not exist."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    monday_week1 = F.date_sub(jan4, F.weekday(jan4))
    weeks_in_year = F.weekofyear(F.make_date(_col(year), F.lit(12), F.lit(28)))
    start = F.date_add(monday_week1, (F.lit(7) * (_col(week) - 1)).cast("int"))
    return F.when(_col(week).between(F.lit(1), weeks_in_year), start)


def utc_day(ts) -> Column:
    """UTC calendar DATE of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def sunday_on_or_after(day) -> Column:
    """The Sunday on or after a DATE: the label of its Monday-to-Sunday week."""
    return F.next_day(F.date_sub(_col(day), 1), "SUN")


def sunday_sample_week(ts) -> Column:
    """The first Sunday 00:00 UTC at or after an instant, as a DATE.

    An instant belongs to the week of Sunday ``s`` when it lies in
    ``(s - 7 days, s]``: a reading taken exactly at Sunday midnight is the
    last one that Sunday can see.
    """
    ts = _col(ts)
    day = utc_day(ts)
    at_midnight = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) == 0
    return F.when(at_midnight & (F.dayofweek(day) == 1), day).otherwise(F.next_day(day, "SUN"))


def sundays_between(start, end) -> Column:
    """ARRAY<DATE> of every Sunday d with start <= d <= end (empty when there is none)."""
    first = sunday_on_or_after(_col(start))
    return F.when(
        first <= _col(end),
        F.sequence(first, _col(end), F.expr("INTERVAL 7 DAYS")),
    ).otherwise(F.array().cast("array<date>"))


def sunday_instant(day) -> Column:
    """TIMESTAMP of 00:00 UTC on a DATE."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))
