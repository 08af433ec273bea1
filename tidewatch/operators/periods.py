"""Period filters: site weeks of a year range, and readings of a calendar period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import in_period


def year_range(from_year: int | None, to_year: int | None) -> tuple[int, int]:
    """Inclusive year range; a missing or smaller ``to_year`` becomes ``from_year``."""
    if from_year is None:
        raise ValueError("from_year is required")
    if to_year is None or to_year < from_year:
        to_year = from_year
    return int(from_year), int(to_year)


def filter_weeks(df: DataFrame, from_year: int | None = None, to_year: int | None = None,
                 sites: Sequence[int] | None = None, year: str = "year", week: str = "week",
                 site: str = "localityNo") -> DataFrame:
    """Weeks 1-52 of an inclusive year range (all years when ``from_year`` is None), for all or chosen sites.

    Week 53 is never kept, as the weekly reports are requested for weeks 1-52.
    """
    out = df.where(F.col(week).between(1, 52))
    if from_year is not None:
        lo, hi = year_range(from_year, to_year)
        out = out.where(F.col(year).between(lo, hi))
    if sites is not None:
        out = out.where(F.col(site).isin(list(sites)))
    return out


def period_micros(from_year: int, to_year: int | None) -> tuple[int, int]:
    """Epoch microseconds of 1 January ``from_year`` 00:00 UTC and of the end of 31 December ``to_year``."""
    lo, hi = year_range(from_year, to_year)
    start = int(dt.datetime(lo, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    stop = int(dt.datetime(hi + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return start, stop


def filter_period(df: DataFrame, time_col: str, from_year: int, to_year: int | None = None) -> DataFrame:
    """Rows whose instant lies from 1 January ``from_year`` to the end of 31 December ``to_year`` (UTC)."""
    start, stop = period_micros(from_year, to_year)
    return df.where(in_period(time_col, start, stop))
