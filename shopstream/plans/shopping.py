"""Batch queries that follow devices and accounts from events to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import decode
from shopstream.operators import shopping as ops
from shopstream.plans.sqlparts import CURRENT_USERS_CTE, VALID_ORDERS_CTE, utc_date_sql
from shopstream.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return decode.order_facts(read_table(spark, data_dir, "order_info"), columns)


def event_funnel_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day in each stage from item click to order."""
    return ops.event_funnel_by_day(read_table(spark, data_dir, "event_log"), _orders(spark, data_dir, "user_id"))


EVENT_FUNNEL_BY_DAY_SQL = f"""
WITH {VALID_ORDERS_CTE},
ev AS (SELECT *, {utc_date_sql('ts')} AS log_date FROM event_log WHERE mid IS NOT NULL)
SELECT log_date, count(DISTINCT mid) FILTER (WHERE evid = 'clickItem') AS clicked,
  count(DISTINCT mid) FILTER (WHERE evid = 'addCart') AS carted,
  count(DISTINCT mid) FILTER (WHERE evid = 'coupon') AS took_coupon,
  count(DISTINCT mid) FILTER (WHERE EXISTS (
    SELECT 1 FROM valid_orders o WHERE o.user_id = ev.uid AND o.create_date = ev.log_date)) AS ordered
FROM ev GROUP BY log_date
"""


def coupon_conversion_by_item_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the accounts that took its coupon and those that bought it afterwards."""
    return ops.coupon_conversion_by_item(read_table(spark, data_dir, "event_log"),
                                         _orders(spark, data_dir, "user_id", "create_time"),
                                         read_table(spark, data_dir, "order_detail"))


COUPON_CONVERSION_BY_ITEM_SQL = f"""
WITH {VALID_ORDERS_CTE},
takers AS (SELECT itemid, uid, min(ts) AS first_ts FROM event_log
           WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL)
SELECT itemid, count(*) AS accounts, count(*) FILTER (WHERE bought) AS buyers,
  count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM (SELECT t.*, EXISTS (
        SELECT 1 FROM valid_orders o JOIN order_detail d ON d.order_id = o.id
        WHERE o.user_id = t.uid AND d.sku_id = t.itemid
          AND epoch_ms(CAST(o.create_time AS TIMESTAMP)) >= t.first_ts) AS bought FROM takers t)
GROUP BY itemid
"""


def products_bought_together_query(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return ops.products_bought_together(read_table(spark, data_dir, "order_detail"), min_orders)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE sku_id IS NOT NULL AND order_id IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders FROM b x JOIN b y USING (order_id)
          WHERE x.sku_id < y.sku_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT sku_a, sku_b, orders, p.n AS orders_a, q.n AS orders_b,
  orders * (SELECT count(DISTINCT order_id) FROM b) / (p.n * q.n) AS lift
FROM pairs JOIN sizes p ON p.sku_id = sku_a JOIN sizes q ON q.sku_id = sku_b
"""


def order_value_by_user_level_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per day and current buyer level."""
    return ops.order_value_by_user_level(_orders(spark, data_dir, "user_id", "total_amount"),
                                         decode.current_users(read_table(spark, data_dir, "user_info")))


ORDER_VALUE_BY_USER_LEVEL_SQL = f"""
WITH {VALID_ORDERS_CTE}, {CURRENT_USERS_CTE}
SELECT create_date, user_level, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM valid_orders o LEFT JOIN current_users u ON u.id = o.user_id GROUP BY 1, 2
"""


def recommend_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every buyer, from what other accounts bought along with the buyer's."""
    return ops.recommend_products(_orders(spark, data_dir, "user_id"), read_table(spark, data_dir, "order_detail"))


RECOMMEND_PRODUCTS_SQL = f"""
WITH {VALID_ORDERS_CTE},
b AS (SELECT DISTINCT o.user_id, d.sku_id FROM valid_orders o JOIN order_detail d ON d.order_id = o.id
      WHERE o.user_id IS NOT NULL AND d.sku_id IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS n FROM b GROUP BY 1),
links AS (SELECT x.sku_id AS p, y.sku_id AS c, count(*) AS link FROM b x JOIN b y USING (user_id)
          WHERE x.sku_id <> y.sku_id GROUP BY 1, 2 HAVING count(*) >= 2),
near AS (SELECT p, c, link FROM links JOIN sizes i ON i.sku_id = p JOIN sizes j ON j.sku_id = c
         QUALIFY row_number() OVER (PARTITION BY p ORDER BY link * link / (i.n * j.n) DESC, c) <= 20),
scores AS (SELECT user_id, c AS sku_id, CAST(sum(link) AS BIGINT) AS score FROM b JOIN near ON p = sku_id
           WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.user_id = b.user_id AND o.sku_id = c) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS INTEGER) AS rank, sku_id, score
FROM scores QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) <= 10
"""
