"""Calendar storage tiers.

Recent dates keep a partition per day, older ones are grouped by month and the oldest by
year.  Age is measured in calendar boundaries between a date and an explicit ``as_of``
date, never in elapsed days, so every date of a month lands in the same tier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIER_DAY = "day"
TIER_MONTH = "month"
TIER_YEAR = "year"


def _as_date(value: Column | str | dt.date) -> Column:
    """A date Column from a Column, a date, an ISO date text or a column name."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    try:
        return F.lit(dt.date.fromisoformat(value))
    except ValueError:
        return F.col(value).cast("date")


def calendar_tier(d: Column | str, as_of: Column | str | dt.date, months: int = 3,
                  years: int = 2) -> Column:
    """'year', 'month' or 'day' for date ``d`` seen from ``as_of``."""
    day = _as_date(d)
    ref = _as_date(as_of)
    year_gap = F.year(ref) - F.year(day)
    month_gap = (F.year(ref) * 12 + F.month(ref)) - (F.year(day) * 12 + F.month(day))
    return (F.when(year_gap >= years, F.lit(TIER_YEAR))
            .when(month_gap >= months, F.lit(TIER_MONTH))
            .otherwise(F.lit(TIER_DAY)))


def calendar_bucket(d: Column | str, as_of: Column | str | dt.date, months: int = 3,
                    years: int = 2) -> Column:
    """First day of the year or month of ``d`` once it is old enough, else ``d`` itself."""
    day = _as_date(d)
    tier = calendar_tier(day, as_of, months, years)
    return (F.when(tier == TIER_YEAR, F.trunc(day, "year"))
            .when(tier == TIER_MONTH, F.trunc(day, "month"))
            .otherwise(day))
