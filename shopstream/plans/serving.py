"""Dashboard and search requests answered from the stored tables.

The streaming jobs keep three serving tables: active devices (partitioned by
``log_date``), orders (partitioned by ``create_date``) and sale details
(partitioned by ``dt``). A request names one day, so each answer reads one
or two day partitions; only the count of devices new that day needs every
device's first day, which the active-device table holds in one row per
device and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import to_date
from shopstream.operators import orders as order_ops
from shopstream.operators import reports as report_ops
from shopstream.operators import search as search_ops
from shopstream.operators.frames import fill_hours
from shopstream.plans.reports import HOURLY_METRICS
from shopstream.streaming.activity import read_daily_active
from shopstream.streaming.orders import read_orders
from shopstream.streaming.sales import read_sale_details


def serve_realtime_total(spark: SparkSession, active_path: str, orders_path: str, day) -> DataFrame:
    """Active devices, devices new that day and order value, three rows."""
    day = to_date(day)
    dau = read_daily_active(spark, active_path, [day]).agg(F.count("*").alias("value"))
    firsts = read_daily_active(spark, active_path).groupBy("mid").agg(F.min("log_date").alias("_first"))
    new = firsts.agg(F.count_if(F.col("_first") == F.lit(day)).alias("value"))
    amount = read_orders(spark, orders_path, days=[day]).agg(
        F.sum("total_amount").cast("double").alias("value"))
    return report_ops.stack_metrics((1, "dau", dau), (2, "new_mid", new), (3, "order_amount", amount))


def serve_realtime_hour(spark: SparkSession, active_path: str, orders_path: str, metric: str, day,
                        as_maps: bool = False) -> DataFrame:
    """The hourly series of ``metric`` for a day and the day before, from two
    day partitions; raises ``ValueError`` for an unknown metric."""
    today = to_date(day)
    yesterday = today - dt.timedelta(days=1)
    if metric == "dau":
        active = read_daily_active(spark, active_path, [yesterday, today])
        hourly = active.groupBy(F.col("log_hour").alias("hour")).agg(
            F.count_if(F.col("log_date") == F.lit(today)).alias("today"),
            F.count_if(F.col("log_date") == F.lit(yesterday)).alias("yesterday"))
        series = fill_hours(spark, hourly, "hour", ["today", "yesterday"], zero=0).select(
            "hour", F.col("today").cast("long"), F.col("yesterday").cast("long"))
    elif metric == "order_amount":
        series = order_ops.order_amount_by_hour_two_days(
            spark, read_orders(spark, orders_path, days=[yesterday, today]), today)
    else:
        raise ValueError(f"unknown hourly metric {metric!r}; expected one of {HOURLY_METRICS}")
    return report_ops.hour_maps(series) if as_maps else series


def serve_sale_detail_search(spark: SparkSession, sales_path: str, day, keyword: str, page: int = 1,
                             size: int = 10) -> DataFrame:
    """The nested search response over one day partition of the sale-detail table."""
    return search_ops.search_response(read_sale_details(spark, sales_path, day), day, keyword, page, size)
