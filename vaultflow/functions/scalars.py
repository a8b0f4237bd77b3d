"""Small scalar helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conversion_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL instead of an error when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end < start).

    Works on zone-free timestamps in microseconds, so no session time zone or daylight
    saving shift enters the difference.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return F.floor(seconds).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """The zone-free timestamp at the start of the calendar hour of ``ts``.

    Built from the timestamp's own fields, so no session time zone shifts the hour.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
