"""Decoding of topic records into typed, de-duplicated rows.

Every input can be delivered more than once. Log and user records identify a
delivery by ``seq``; order headers and lines by ``id``. Copies are equal in
every column, so keeping any one row per identity is exact, and a hash
``distinct`` over the columns (no sort) does it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import (
    MONEY_TYPE,
    mask_phone_prefix,
    plain_decimal,
    plain_int,
    strict_date,
    strict_datetime,
    to_date,
    utc_date_from_millis,
    utc_hour_from_millis,
    wall_date,
    wall_hour,
)
from shopstream.operators.spread import spread
from shopstream.sources.schemas import ORDER_INFO_COLUMNS
from shopstream.sources.sinks import latest_by_key

# Reasons an order message cannot be stored, in the order they are checked.
REJECT_MISSING_ID = "missing_id"
REJECT_BAD_AMOUNT = "bad_amount"
REJECT_BAD_TIME = "bad_time"


def add_log_time(logs: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``event_time`` (timestamp), ``log_date`` and two-digit ``log_hour``
    from epoch milliseconds, all in UTC."""
    return (logs.withColumn("event_time", F.timestamp_millis(F.col(ts_col)))
                .withColumn("log_date", utc_date_from_millis(ts_col))
                .withColumn("log_hour", utc_hour_from_millis(ts_col)))


def decode_startup_logs(startups: DataFrame) -> DataFrame:
    """One typed row per delivered startup message (distinct ``seq``)."""
    cols = ["seq", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts", "arrival_ts"]
    return add_log_time(spread(startups, "seq").select(*cols).distinct())


def decode_event_logs(events: DataFrame) -> DataFrame:
    """One typed row per delivered event message (distinct ``seq``)."""
    cols = ["seq", "mid", "uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid",
            "ts", "arrival_ts"]
    return add_log_time(spread(events, "seq").select(*cols).distinct())


def check_orders(orders: DataFrame) -> DataFrame:
    """Add typed ``_amount``, ``_created`` and the first failing ``reason``
    (null for a valid row) to raw order headers."""
    amount = plain_decimal("total_amount", MONEY_TYPE)
    created = strict_datetime("create_time")
    reason = (F.when(F.col("id").isNull(), F.lit(REJECT_MISSING_ID))
               .when(amount.isNull(), F.lit(REJECT_BAD_AMOUNT))
               .when(created.isNull(), F.lit(REJECT_BAD_TIME)))
    return orders.withColumn("_amount", amount).withColumn("_created", created).withColumn("reason", reason)


def valid_orders(orders: DataFrame, keep_transport: bool = True) -> DataFrame:
    """Orders as the order table stores them: valid rows only, one per ``id``
    (largest ``seq`` wins), ``total_amount`` as decimal(18,2), the phone
    prefix masked, and ``create_date``/``create_hour`` read from
    ``create_time`` as UTC wall time.

    ``arrival_ts`` and ``seq`` are kept when ``keep_transport`` is set, for
    jobs that join on arrival time.
    """
    checked = check_orders(orders).where(F.col("reason").isNull())
    typed = checked.select(
        *[F.col("_amount").alias(c) if c == "total_amount" else F.col(c) for c in ORDER_INFO_COLUMNS],
        "arrival_ts", "seq")
    one = latest_by_key(typed, ["id"], ["seq", "arrival_ts"])
    out = (one.withColumn("consignee_tel", mask_phone_prefix("consignee_tel"))
              .withColumn("create_date", wall_date("create_time"))
              .withColumn("create_hour", wall_hour("create_time")))
    cols = ORDER_INFO_COLUMNS + ["create_date", "create_hour"] + (["arrival_ts", "seq"] if keep_transport else [])
    return out.select(*cols)


def order_facts(orders: DataFrame, columns: Sequence[str], first_day=None, last_day=None) -> DataFrame:
    """Valid orders, one per ``id``, with only ``columns`` and their creation
    date and hour; ``total_amount`` is typed.

    An order header is published once, when it is inserted, so rows with an
    equal id are copies. The days (inclusive) can therefore be cut, as a text
    range that reaches the scan, and the copies dropped by a hash aggregate
    over the few columns.
    """
    if first_day is not None:
        end = to_date(last_day or first_day) + dt.timedelta(days=1)
        orders = orders.where((F.col("create_time") >= str(to_date(first_day))) & (F.col("create_time") < str(end)))
    valid = check_orders(orders).where(F.col("reason").isNull())
    typed = {"total_amount": F.col("_amount"), "create_date": wall_date("create_time"),
             "create_hour": wall_hour("create_time")}
    names = list(dict.fromkeys(["id", *columns, "create_date", "create_hour"]))
    return valid.select(*[typed.get(c, F.col(c)).alias(c) for c in names]).distinct()


def order_rejects(orders: DataFrame) -> DataFrame:
    """Order messages that cannot be stored, one per distinct ``seq``, with the
    first failing reason and the raw values that failed."""
    checked = check_orders(orders.dropDuplicates(["seq"]))
    return (checked.where(F.col("reason").isNotNull())
                   .select("seq", "id", "reason", "total_amount", "create_time"))


def order_headers(orders: DataFrame) -> DataFrame:
    """Order headers one per non-null ``id``, valid or not, for matching lines
    by arrival time."""
    return latest_by_key(orders.where(F.col("id").isNotNull()).select("id", "arrival_ts", "seq"),
                         ["id"], ["seq", "arrival_ts"])


def decode_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines one per ``id`` with ``order_price`` as decimal(18,2) and
    ``sku_num`` as int when their text is plain; other columns unchanged."""
    one = latest_by_key(lines, ["id"], ["seq", "arrival_ts"])
    return one.select("id", "order_id", "sku_name", "sku_id",
                      plain_decimal("order_price", MONEY_TYPE).alias("order_price"), "img_url",
                      plain_int("sku_num").alias("sku_num"), "arrival_ts", "seq")


def decode_users(users: DataFrame) -> DataFrame:
    """User versions one per ``seq`` with typed level and birthday."""
    one = users.dropDuplicates(["seq"])
    return one.select("seq", "id", "login_name", plain_int("user_level").alias("user_level"),
                      strict_date("birthday").alias("birthday"), "gender", "arrival_ts")


def current_users(users: DataFrame) -> DataFrame:
    """The current row of every user: the version with the largest ``seq``,
    copied whole (a null in it replaces an older value)."""
    return latest_by_key(users.select("id", "login_name", "user_level", "birthday", "gender", "seq",
                                      "arrival_ts"),
                         ["id"], ["seq", "arrival_ts"])
