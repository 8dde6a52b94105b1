"""Shared fragments of the reference SQL used to test the batch queries.

The reference SQL runs on DuckDB over the same input tables, registered as
views under their table names. Fragments compute UTC dates and hours from
epoch milliseconds the same way the Spark expressions do.
"""

DEFAULT_DAY = "2024-03-05"


def utc_date_sql(col: str) -> str:
    """UTC date of an epoch-millisecond column."""
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER))"


def utc_hour_sql(col: str) -> str:
    """Two-digit UTC hour of an epoch-millisecond column."""
    return f"lpad(CAST(CAST(floor({col} / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0')"


def arrival_date_sql(col: str) -> str:
    """UTC date of a timestamp-with-zone column."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# First startup per (UTC date, device), smallest ts then seq.
FIRST_STARTUPS_CTE = f"""
first_startups AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {utc_date_sql('ts')} AS log_date, mid, uid, appid, area, os, ch, vs,
           {utc_hour_sql('ts')} AS log_hour, ts, seq,
           row_number() OVER (PARTITION BY {utc_date_sql('ts')}, mid ORDER BY ts, seq) AS rn
    FROM startup_log WHERE mid IS NOT NULL) WHERE rn = 1)
"""

# Order headers with their strictly parsed amount and creation time.
CHECKED_ORDERS_CTE = """
checked_orders AS (
  SELECT *,
    CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]{0,2})?')
         THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS amount_value,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') END AS created_value
  FROM order_info)
"""

# Valid orders as the order table stores them, one per id (largest seq).
VALID_ORDERS_CTE = CHECKED_ORDERS_CTE + """,
valid_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, province_id, user_id, order_status, create_time, amount_value AS total_amount,
           CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour,
           arrival_ts, seq,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) AS rn
    FROM checked_orders
    WHERE id IS NOT NULL AND amount_value IS NOT NULL AND created_value IS NOT NULL) WHERE rn = 1)
"""

# Current user rows (largest seq per id) with a strict birthday.
CURRENT_USERS_CTE = """
current_users AS (
  SELECT id, gender, user_level,
         CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(birthday AS DATE) END AS birth_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, arrival_ts DESC) AS rn FROM user_info)
  WHERE rn = 1)
"""
