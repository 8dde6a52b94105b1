"""Time keys computed with integer arithmetic, independent of the session zone.

Log times are epoch milliseconds; every date and hour derived from them is the
UTC one. Keeping these as plain arithmetic keeps them inside generated code and
lets day filters become literal ranges on ``ts`` that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_from_millis(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_from_millis(ms: str | Column) -> Column:
    """Two-digit UTC hour ('00'-'23') of an epoch-millisecond value."""
    hour = F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def millis_of_timestamp(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def to_date(day: str | dt.date) -> dt.date:
    """A day parameter as ``datetime.date``; accepts ``yyyy-MM-dd`` text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_start_millis(day: str | dt.date) -> int:
    """Epoch milliseconds of 00:00 UTC on ``day``."""
    return (to_date(day) - dt.date(1970, 1, 1)).days * MS_PER_DAY


def day_range_filter(ms: str | Column, first_day: str | dt.date, last_day: str | dt.date | None = None) -> Column:
    """``first_day <= UTC date of ms <= last_day`` as a literal range on ``ms``.

    A plain range on the raw column is pushed to the Parquet reader, so only
    row groups of the requested days are decoded.
    """
    last = to_date(last_day) if last_day is not None else to_date(first_day)
    lo = day_start_millis(first_day)
    hi = day_start_millis(last) + MS_PER_DAY
    return (_col(ms) >= F.lit(lo)) & (_col(ms) < F.lit(hi))


def wall_time_as_utc(ntz: str | Column) -> Column:
    """Read a zone-less timestamp as UTC wall time and return the instant."""
    c = _col(ntz)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.second(c).cast("decimal(16,6)"), F.lit("UTC"))


def hours_of_day() -> list[str]:
    """The 24 two-digit hour labels."""
    return [f"{h:02d}" for h in range(24)]
