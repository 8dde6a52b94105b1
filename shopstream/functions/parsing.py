"""Strict parsing of text values into typed columns.

Every change and topic value arrives as text. These expressions accept only the
exact written forms the jobs store and turn anything else into null, so a bad
value can be told apart from a missing one and routed to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted as plain numbers, dates and times.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
PLAIN_INTEGER_PATTERN = r"^-?[0-9]+\z"
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: str | Column, type_: str = MONEY_TYPE) -> Column:
    """Decimal from a plain decimal text (optional minus, digits, up to two
    decimals); null for anything else or a value that does not fit."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(type_))


def plain_int(text: str | Column) -> Column:
    """Int from a plain integer text; null otherwise."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("int"))


def strict_date(text: str | Column) -> Column:
    """Date from a real calendar date written ``yyyy-MM-dd``; null otherwise."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_DATE_PATTERN), c.try_cast("date"))


def strict_datetime(text: str | Column) -> Column:
    """Zone-less timestamp from a real time written ``yyyy-MM-dd HH:mm:ss``."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def one_json_value(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value. The parser stops after the first value, so the text is also read
    inside an array and inside an object, which text after the value breaks."""
    c = _col(text)
    inside = [F.concat(F.lit(a), c, F.lit(b)) for a, b in (("[", "]"), ('{"value":', "}"))]
    return F.coalesce(F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull(), F.lit(False))


def wall_date(text: str | Column) -> Column:
    """Date part of a valid ``yyyy-MM-dd HH:mm:ss`` text, read as wall time."""
    return F.substring(_col(text), 1, 10).cast("date")


def wall_hour(text: str | Column) -> Column:
    """Two-digit hour of a valid ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.substring(_col(text), 12, 2)
