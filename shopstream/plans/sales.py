"""Batch queries over orders, order lines and users: the sale-detail table
and its breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import decode
from shopstream.operators import sales as ops
from shopstream.plans.sqlparts import CURRENT_USERS_CTE, VALID_ORDERS_CTE, arrival_date_sql
from shopstream.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-05"


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "order_info")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_detail")


def _users(spark, data_dir):
    return read_table(spark, data_dir, "user_info")


def sale_detail_rows(spark: SparkSession, data_dir: str, tolerance_s: int = ops.DEFAULT_TOLERANCE_S,
                     matched: bool = True, day=None) -> DataFrame:
    """The sale-detail table over the whole input, as the streaming join
    produces it (``matched``), or the rows it misses (``matched=False``);
    with ``day``, only the sales of that day."""
    orders = decode.order_facts(_orders(spark, data_dir), ["order_status", "create_time", "user_id", "arrival_ts"], day)
    lines = decode.decode_order_lines(_lines(spark, data_dir))
    users = decode.current_users(_users(spark, data_dir))
    return ops.sale_details(orders, lines, users, tolerance_s, matched)


def sale_detail_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale details of lines that arrived within 600 s of their order."""
    return sale_detail_rows(spark, data_dir)


DECODED_LINES_CTE = """
decoded_lines AS (
  SELECT id, order_id, sku_name, sku_id,
    CASE WHEN regexp_full_match(order_price, '-?[0-9]+(\\.[0-9]{0,2})?')
         THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS order_price,
    img_url,
    CASE WHEN regexp_full_match(sku_num, '-?[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
    arrival_ts, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) AS rn FROM order_detail)
  WHERE rn = 1)
"""


def _sale_detail_sql(condition: str) -> str:
    return f"""
WITH {VALID_ORDERS_CTE}, {DECODED_LINES_CTE}, {CURRENT_USERS_CTE}
SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       u.gender AS user_gender, CAST(floor(datediff('day', u.birth_date, o.create_date) / 365.0) AS INTEGER) AS user_age,
       u.user_level, l.order_price AS sku_price, l.sku_name, o.create_date AS dt
FROM decoded_lines l JOIN valid_orders o ON l.order_id = o.id
LEFT JOIN current_users u ON u.id = o.user_id
WHERE {condition}
"""


SALE_DETAIL_SQL = _sale_detail_sql("abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) <= 600000000")
BACKFILL_SALE_DETAIL_SQL = _sale_detail_sql("abs(epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) > 600000000")


# Sale details whose buyer attributes changed since the later of header and line arrived.
REFRESH_SALE_BUYERS_SQL = f"""
WITH sd AS ({SALE_DETAIL_SQL}),
arrived AS (SELECT l.id AS order_detail_id, max(greatest(l.arrival_ts, o.arrival_ts)) AS stored_at
            FROM order_detail l JOIN order_info o ON o.id = l.order_id GROUP BY 1),
known AS (SELECT sd.order_detail_id, arg_max(struct_pack(g := u.gender, l := u.user_level, b := u.birthday), u.seq) AS k
          FROM sd JOIN arrived USING (order_detail_id) JOIN user_info u ON u.id = sd.user_id
          WHERE u.arrival_ts <= stored_at GROUP BY 1),
both_versions AS (
  SELECT sd.order_detail_id, user_id, dt, k.g AS old_gender, k.l AS old_level,
    CAST(floor(datediff('day', CASE WHEN regexp_full_match(k.b, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                    THEN TRY_CAST(k.b AS DATE) END, dt) / 365.0) AS INTEGER) AS old_age,
    user_gender, user_level, user_age
  FROM sd LEFT JOIN known USING (order_detail_id))
SELECT * FROM both_versions WHERE old_gender IS DISTINCT FROM user_gender
  OR old_level IS DISTINCT FROM user_level OR old_age IS DISTINCT FROM user_age
"""


def backfill_sale_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale details of lines whose header exists but arrived over 600 s apart."""
    return sale_detail_rows(spark, data_dir, matched=False)


def decode_order_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines one per id, price and quantity parsed from text."""
    return decode.decode_order_lines(_lines(spark, data_dir))


DECODE_ORDER_LINES_SQL = f"WITH {DECODED_LINES_CTE} SELECT * FROM decoded_lines"


def decode_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """User versions one per change, level and birthday typed."""
    return decode.decode_users(_users(spark, data_dir))


DECODE_USERS_SQL = """
SELECT DISTINCT ON (seq) seq, id, login_name,
  CASE WHEN regexp_full_match(user_level, '-?[0-9]+') THEN TRY_CAST(user_level AS INTEGER) END AS user_level,
  CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthday AS DATE) END AS birthday,
  gender, arrival_ts
FROM user_info
"""


def user_dimension_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every user, as the user dimension stores it."""
    return decode.current_users(_users(spark, data_dir)).select(
        "id", "login_name", "user_level", "birthday", "gender", "seq")


USER_DIMENSION_SQL = """
SELECT id, login_name, user_level, birthday, gender, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) AS rn FROM user_info) WHERE rn = 1
"""


def reconcile_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with whether a header exists and how many lines they have."""
    return ops.reconcile_orders(_orders(spark, data_dir), _lines(spark, data_dir))


RECONCILE_ORDERS_SQL = """
WITH h AS (SELECT DISTINCT id AS order_id FROM order_info WHERE id IS NOT NULL),
l AS (SELECT order_id, count(DISTINCT id) AS n FROM order_detail WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(h.order_id, l.order_id) AS order_id, h.order_id IS NOT NULL AS has_header,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_count
FROM h FULL OUTER JOIN l ON h.order_id = l.order_id
"""


def join_order_lines_query(spark: SparkSession, data_dir: str,
                           tolerance_s: int = ops.DEFAULT_TOLERANCE_S) -> DataFrame:
    """Header and line pairs that arrived within the tolerance of each other."""
    headers = decode.order_headers(_orders(spark, data_dir))
    lines = ops.lines_one_per_id(_lines(spark, data_dir))
    return ops.join_order_lines(headers, lines, tolerance_s)


HEADERS_CTE = """
headers AS (SELECT * FROM (
  SELECT id, arrival_ts, row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) AS rn
  FROM order_info WHERE id IS NOT NULL) WHERE rn = 1),
lines AS (SELECT DISTINCT ON (id) id, order_id, arrival_ts FROM order_detail)
"""

JOIN_ORDER_LINES_SQL = f"""
WITH {HEADERS_CTE}
SELECT h.id AS order_id, l.id AS order_detail_id, h.arrival_ts AS order_arrival_ts, l.arrival_ts AS line_arrival_ts,
       (epoch_us(l.arrival_ts) - epoch_us(h.arrival_ts)) / 1000000.0 AS gap_s
FROM headers h JOIN lines l ON l.order_id = h.id
WHERE abs(epoch_us(l.arrival_ts) - epoch_us(h.arrival_ts)) <= 600000000
"""


def enrich_with_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order with its buyer's gender, level and age."""
    orders = decode.order_facts(_orders(spark, data_dir), ["user_id"])
    return ops.enrich_orders(orders, decode.current_users(_users(spark, data_dir)))


ENRICH_WITH_USERS_SQL = f"""
WITH {VALID_ORDERS_CTE}, {CURRENT_USERS_CTE}
SELECT o.id AS order_id, o.user_id, o.create_date, u.gender AS user_gender, u.user_level,
       CAST(floor(datediff('day', u.birth_date, o.create_date) / 365.0) AS INTEGER) AS user_age
FROM valid_orders o LEFT JOIN current_users u ON u.id = o.user_id
"""


def add_user_age_query(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each current user's birthday and age on ``as_of``."""
    return ops.users_with_age(decode.current_users(_users(spark, data_dir)), as_of)


ADD_USER_AGE_SQL = f"""
WITH {CURRENT_USERS_CTE}
SELECT id, birth_date AS birthday,
       CAST(floor(datediff('day', birth_date, DATE '{DEFAULT_AS_OF}') / 365.0) AS INTEGER) AS user_age
FROM current_users
"""


def order_line_match_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per arrival day matched, too far from, or without their header."""
    headers = decode.order_headers(_orders(spark, data_dir))
    return ops.line_match_rate(headers, ops.lines_one_per_id(_lines(spark, data_dir)))


ORDER_LINE_MATCH_RATE_SQL = f"""
WITH {HEADERS_CTE}
SELECT {arrival_date_sql('l.arrival_ts')} AS day,
  CASE WHEN h.id IS NULL THEN 'no_header'
       WHEN abs(epoch_us(l.arrival_ts) - epoch_us(h.arrival_ts)) <= 600000000 THEN 'matched'
       ELSE 'too_far' END AS match_class,
  count(*) AS lines
FROM lines l LEFT JOIN headers h ON h.id = l.order_id GROUP BY 1, 2
"""


def sku_sales_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and line value per order day and SKU."""
    orders = decode.order_facts(_orders(spark, data_dir), [])
    return ops.sku_sales_by_day(orders, decode.decode_order_lines(_lines(spark, data_dir)))


SKU_SALES_BY_DAY_SQL = f"""
WITH {VALID_ORDERS_CTE}, {DECODED_LINES_CTE}
SELECT o.create_date, l.sku_id, count(*) AS line_count, CAST(coalesce(sum(l.sku_num), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.order_price * l.sku_num), 0) AS DOUBLE) AS line_value
FROM decoded_lines l JOIN valid_orders o ON l.order_id = o.id GROUP BY 1, 2
"""


def top_skus_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The SKUs on the most order lines."""
    return ops.top_skus(ops.lines_one_per_id(_lines(spark, data_dir)), n)


TOP_SKUS_SQL = """
WITH c AS (SELECT sku_id, count(*) AS line_count FROM (SELECT DISTINCT ON (id) * FROM order_detail)
           WHERE sku_id IS NOT NULL GROUP BY sku_id)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, sku_id) AS INTEGER) AS rank, sku_id, line_count
FROM c ORDER BY line_count DESC, sku_id LIMIT 10
"""


def sales_by_gender_age_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-detail lines and value per day, buyer gender and age band."""
    return ops.sales_by_gender_age_band(sale_detail_rows(spark, data_dir))


SALES_BY_GENDER_AGE_BAND_SQL = f"""
WITH sd AS ({SALE_DETAIL_SQL})
SELECT dt, user_gender,
  CASE WHEN user_age < 20 THEN '<20' WHEN user_age <= 29 THEN '20-29' WHEN user_age >= 30 THEN '>=30' END AS age_band,
  count(*) AS lines, CAST(coalesce(sum(sku_price), 0) AS DOUBLE) AS line_value
FROM sd GROUP BY 1, 2, 3
"""


def _routed_sql(table: str, operations: str, fields: str) -> str:
    """The rows of one shop table as its topic carries them."""
    values = ", ".join(f"json_extract_string(image, '$.{f}') AS {f}" for f in fields.split())
    return f"""
{table} AS (SELECT {values}, executed_at AS arrival_ts, change_id * 1048576 + pos AS seq FROM (
  SELECT DISTINCT change_id, executed_at, unnest(row_images) AS image, unnest(range(len(row_images))) AS pos
  FROM shop_changes WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = '{table}' AND op IN ({operations}))
  WHERE json_valid(image) AND json_type(image) = 'OBJECT' AND json_extract_string(image, '$.id') IS NOT NULL)"""


CHANGES_TO_SALE_DETAIL_SQL = f"""
WITH {_routed_sql("order_info", "'INSERT'", "id province_id order_status user_id total_amount create_time")},
{_routed_sql("order_detail", "'INSERT'", "id order_id sku_name sku_id order_price img_url sku_num")},
{_routed_sql("user_info", "'INSERT', 'UPDATE'", "id login_name user_level birthday gender")}
SELECT * FROM ({SALE_DETAIL_SQL})
"""

COMPACTED_SALES_SQL = f"""
SELECT dt, count(*) AS sales, dt < DATE '2024-03-10' AS closed, CASE WHEN dt < DATE '2024-03-10' THEN count(*) END AS stored_rows
FROM ({SALE_DETAIL_SQL}) GROUP BY dt
"""
