"""Numeric helpers for reported shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(part: Column, total: Column) -> Column:
    """Percentage of ``part`` in ``total``, rounded half up to one decimal.

    ``floor(part * 1000 / total + 0.5) / 10``; 0.0 when the total is zero or
    null, so an empty search reports zero shares instead of failing.
    """
    raw = F.try_divide(part.cast("double") * F.lit(1000.0), total.cast("double"))
    return F.coalesce(F.floor(raw + F.lit(0.5)) / F.lit(10.0), F.lit(0.0)).cast("double")


def user_age(birthday: Column, as_of: Column) -> Column:
    """Whole days from birthday to ``as_of`` divided by 365, truncated toward
    minus infinity. Not calendar age: 2004-01-07 to 2024-01-02 gives 20."""
    return F.floor(F.datediff(as_of, birthday) / F.lit(365.0)).cast("int")
