"""Batch queries for the dashboard: headline figures, hourly series and
daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts as alert_ops
from shopstream.operators import decode
from shopstream.operators import orders as order_ops
from shopstream.operators import reports as ops
from shopstream.plans.alerts import WINDOWS_CTE
from shopstream.plans.sqlparts import DEFAULT_DAY, FIRST_STARTUPS_CTE, VALID_ORDERS_CTE, utc_date_sql
from shopstream.sources.tables import read_table


def _startups(spark, data_dir):
    return read_table(spark, data_dir, "startup_log")


def _orders(spark, data_dir, day=None):
    return decode.order_facts(read_table(spark, data_dir, "order_info"), ["total_amount"], day)


def realtime_total_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and order value of one day, three rows."""
    return ops.realtime_total(_startups(spark, data_dir), _orders(spark, data_dir, day), day)


REALTIME_TOTAL_SQL = f"""
WITH {VALID_ORDERS_CTE},
firsts AS (SELECT mid, min(ts) AS first_ts FROM startup_log WHERE mid IS NOT NULL GROUP BY mid)
SELECT 1 AS pos, 'dau' AS id, 'Daily active devices' AS name, CAST(count(DISTINCT mid) AS DOUBLE) AS value
FROM startup_log WHERE mid IS NOT NULL AND {utc_date_sql('ts')} = DATE '{DEFAULT_DAY}'
UNION ALL
SELECT 2, 'new_mid', 'New devices', CAST(count(*) AS DOUBLE) FROM firsts
WHERE {utc_date_sql('first_ts')} = DATE '{DEFAULT_DAY}'
UNION ALL
SELECT 3, 'order_amount', 'Order value', CAST(sum(total_amount) AS DOUBLE) FROM valid_orders
WHERE create_date = DATE '{DEFAULT_DAY}'
"""


def realtime_hour_dau_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Newly active devices per hour of one day and the day before, 24 rows."""
    return ops.realtime_hour_dau(spark, _startups(spark, data_dir), day)


REALTIME_HOUR_DAU_SQL = f"""
WITH {FIRST_STARTUPS_CTE},
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
counts AS (
  SELECT log_hour AS hour, count(*) FILTER (WHERE log_date = DATE '{DEFAULT_DAY}') AS today,
         count(*) FILTER (WHERE log_date = DATE '{DEFAULT_DAY}' - 1) AS yesterday
  FROM first_startups GROUP BY 1)
SELECT hours.hour, coalesce(today, 0) AS today, coalesce(yesterday, 0) AS yesterday
FROM hours LEFT JOIN counts USING (hour)
"""


def daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day with the dashboard's figures and coupon alerts."""
    alerts = alert_ops.suppress_alerts(alert_ops.flagged_windows(read_table(spark, data_dir, "event_log")))
    return ops.daily_summary(_startups(spark, data_dir), _orders(spark, data_dir), alerts)


_DAILY_CTE = f"""
{VALID_ORDERS_CTE},
days AS (SELECT unnest(generate_series(min({utc_date_sql('ts')}), max({utc_date_sql('ts')}), INTERVAL 1 DAY))
                  ::DATE AS day FROM startup_log),
act AS (SELECT {utc_date_sql('ts')} AS day, count(DISTINCT mid) AS dau, count(DISTINCT seq) AS launches
        FROM startup_log GROUP BY 1),
new AS (SELECT {utc_date_sql('first_ts')} AS day, count(*) AS new_mid
        FROM (SELECT mid, min(ts) AS first_ts FROM startup_log WHERE mid IS NOT NULL GROUP BY mid) GROUP BY 1),
ord AS (SELECT create_date AS day, count(*) AS orders, sum(total_amount) AS amount FROM valid_orders GROUP BY 1),
daily AS (
  SELECT days.day, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, coalesce(launches, 0) AS launches,
         coalesce(orders, 0) AS orders, coalesce(CAST(amount AS DOUBLE), 0.0) AS order_amount
  FROM days LEFT JOIN act USING (day) LEFT JOIN new USING (day) LEFT JOIN ord USING (day))
"""

DAILY_SUMMARY_SQL = f"""
WITH {WINDOWS_CTE}, {_DAILY_CTE},
al AS (SELECT {utc_date_sql('ts')} AS day, count(*) AS alerts FROM suppressed GROUP BY 1)
SELECT daily.*, coalesce(al.alerts, 0) AS alerts FROM daily LEFT JOIN al USING (day)
"""


def day_over_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's figures with the change against the day before."""
    return ops.day_over_day(_startups(spark, data_dir), _orders(spark, data_dir))


DAY_OVER_DAY_SQL = f"""
WITH {_DAILY_CTE},
long AS (
  SELECT day, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM daily
  UNION ALL SELECT day, 'new_mid', CAST(new_mid AS DOUBLE) FROM daily
  UNION ALL SELECT day, 'order_amount', order_amount FROM daily)
SELECT l.day, l.metric, l.value, p.value AS prev_value,
  CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL ELSE (l.value - p.value) / p.value * 100 END AS change_pct
FROM long l LEFT JOIN long p ON p.metric = l.metric AND p.day = l.day - 1
"""


HOURLY_METRICS = ("dau", "order_amount")


def realtime_hour(spark: SparkSession, data_dir: str, metric: str, day: str = DEFAULT_DAY,
                  as_maps: bool = False) -> DataFrame:
    """The hourly series of ``metric`` ('dau' or 'order_amount') for a day and
    the day before: 24 rows, or with ``as_maps`` one row of hour -> value maps.
    Raises ``ValueError`` for any other metric."""
    if metric == "dau":
        hourly = ops.realtime_hour_dau(spark, _startups(spark, data_dir), day)
    elif metric == "order_amount":
        hourly = order_ops.order_amount_by_hour_two_days(spark, _orders(spark, data_dir), day)
    else:
        raise ValueError(f"unknown hourly metric {metric!r}; expected one of {HOURLY_METRICS}")
    return ops.hour_maps(hourly) if as_maps else hourly
