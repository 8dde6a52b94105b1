"""Dashboard reports that combine activity, revenue and alert figures.

Every input here is already reduced to one row per day (or per hour), so the
combining joins are between small per-day frames; the heavy work stays in the
grouped aggregates that produce them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import day_range_filter, to_date, utc_date_from_millis
from shopstream.operators import activity as act
from shopstream.operators import orders as ord_ops
from shopstream.operators.frames import fill_hours

METRIC_LABELS = {"dau": "Daily active devices", "new_mid": "New devices", "order_amount": "Order value"}


def stack_metrics(*metrics: tuple[int, str, DataFrame]) -> DataFrame:
    """Concatenate one-row metrics ``(pos, id, frame with column 'value')``
    in their position order, each labelled for display."""
    out = None
    for pos, metric_id, frame in metrics:
        one = frame.select(F.lit(pos).cast("int").alias("pos"), F.lit(metric_id).alias("id"),
                           F.lit(METRIC_LABELS.get(metric_id, metric_id)).alias("name"),
                           F.col("value").cast("double").alias("value"))
        out = one if out is None else out.unionByName(one)
    return out


def realtime_total(startups: DataFrame, orders: DataFrame, day) -> DataFrame:
    """A day's headline figures: active devices, new devices, order value."""
    return stack_metrics(
        (1, "dau", act.dau_total(startups, day).select(F.col("dau").alias("value"))),
        (2, "new_mid", act.new_devices(startups, day).select(F.col("new_mid").alias("value"))),
        (3, "order_amount", ord_ops.order_amount_total(orders, day).select(F.col("order_amount").alias("value"))))


def realtime_hour_dau(spark: SparkSession, startups: DataFrame, day) -> DataFrame:
    """Newly active devices per hour of ``day`` and of the day before; 24 rows.

    Only the two days' startups are read (a literal range on ``ts``)."""
    today = to_date(day)
    yesterday = today - dt.timedelta(days=1)
    first = act.first_active_hours(startups.where(day_range_filter("ts", yesterday, today)))
    hourly = first.groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(today)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(yesterday)).alias("yesterday"))
    return fill_hours(spark, hourly, "hour", ["today", "yesterday"], zero=0) \
        .select("hour", F.col("today").cast("long"), F.col("yesterday").cast("long"))


def daily_metrics(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar day of the startup span (no gaps): active devices, new
    devices, launches, orders and exact order value."""
    days = act.active_day_bounds(startups)
    rows = startups.withColumn("day", utc_date_from_millis("ts"))
    activity = rows.groupBy("day").agg(F.count_distinct("mid").alias("dau"),
                                       F.count_distinct("seq").alias("launches"))
    new = act.first_seen_dates(startups, "mid").groupBy(F.col("first_date").alias("day")) \
        .agg(F.count("*").alias("new_mid"))
    per_order_day = ord_ops.orders_by_day(orders)
    joined = days.join(activity, "day", "left").join(new, "day", "left").join(per_order_day, "day", "left")
    return joined.select(
        "day", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("long").alias("new_mid"),
        F.coalesce("launches", F.lit(0)).cast("long").alias("launches"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)).alias("order_amount"))


def daily_summary(startups: DataFrame, orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per day: active devices, new devices, launches, orders, order
    value and coupon alerts."""
    per_alert_day = alerts.groupBy(utc_date_from_millis("ts").alias("day")).agg(F.count("*").alias("_alerts"))
    joined = daily_metrics(startups, orders).join(per_alert_day, "day", "left")
    return joined.select("day", "dau", "new_mid", "launches", "orders", "order_amount",
                         F.coalesce("_alerts", F.lit(0)).cast("long").alias("alerts"))


def day_over_day(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Each day's active devices, new devices and order value next to the day
    before, with the unrounded percentage change.

    The previous day is found by an equi-join on (metric, day - 1), so no
    window has to order all days in one task.
    """
    daily = daily_metrics(startups, orders)
    long = daily.select("day", F.explode(F.array(
        F.struct(F.lit("dau").alias("metric"), F.col("dau").cast("double").alias("value")),
        F.struct(F.lit("new_mid").alias("metric"), F.col("new_mid").cast("double").alias("value")),
        F.struct(F.lit("order_amount").alias("metric"), F.col("order_amount").alias("value")))).alias("_m"))
    long = long.select("day", "_m.metric", "_m.value")
    prev = long.select(F.date_add("day", 1).alias("day"), "metric", F.col("value").alias("prev_value"))
    joined = long.join(prev, ["day", "metric"], "left")
    change = F.when(F.col("prev_value") != F.lit(0.0),
                    (F.col("value") - F.col("prev_value")) / F.col("prev_value") * F.lit(100.0))
    return joined.select("day", "metric", "value", "prev_value", change.alias("change_pct"))


def hour_maps(hourly: DataFrame, hour_col: str = "hour", value_cols: tuple[str, ...] = ("today", "yesterday"),
              value_type: str = "double") -> DataFrame:
    """A 24-row hourly series as one row of hour -> value maps, the response
    form of the hourly endpoint. The series is bounded at 24 rows."""
    return hourly.agg(*[F.map_from_entries(F.collect_list(F.struct(F.col(hour_col), F.col(c).cast(value_type))))
                        .alias(c) for c in value_cols])
