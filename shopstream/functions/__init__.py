"""Column expressions shared by every job."""

from shopstream.functions.parsing import (
    MONEY_TYPE,
    plain_decimal,
    plain_int,
    strict_date,
    strict_datetime,
    wall_date,
    wall_hour,
)
from shopstream.functions.stats import share_pct, user_age
from shopstream.functions.text import (
    TOKEN_PATTERN,
    contains_all_tokens,
    keyword_tokens,
    mask_phone_middle,
    mask_phone_prefix,
    tokens,
)
from shopstream.functions.time import (
    day_range_filter,
    day_start_millis,
    hours_of_day,
    millis_of_timestamp,
    to_date,
    utc_date_from_millis,
    utc_date_of_timestamp,
    utc_hour_from_millis,
    wall_time_as_utc,
)

__all__ = [
    "MONEY_TYPE", "TOKEN_PATTERN", "contains_all_tokens", "day_range_filter", "day_start_millis",
    "hours_of_day", "keyword_tokens", "millis_of_timestamp",
    "plain_decimal", "plain_int", "share_pct", "strict_date", "strict_datetime", "to_date", "tokens",
    "user_age", "utc_date_from_millis", "utc_date_of_timestamp", "utc_hour_from_millis", "wall_date",
    "wall_hour", "wall_time_as_utc",
]
