"""Batch queries over the event log: coupon-abuse windows, alerts and the
wider account-sharing picture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts as ops
from shopstream.plans.sqlparts import utc_date_sql
from shopstream.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def device_profiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and device: coupon accounts and items, actions, and whether it viewed an item."""
    return ops.device_profiles(_events(spark, data_dir))


DEVICE_PROFILES_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (seq) * FROM event_log WHERE mid IS NOT NULL)
SELECT {utc_date_sql('ts')} AS log_date, mid,
  coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS coupon_uids,
  coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS coupon_items,
  count(evid) AS actions, coalesce(bool_or(evid = 'clickItem'), false) AS viewed
FROM ev GROUP BY 1, 2
"""


def coupon_abuse_windows_query(spark: SparkSession, data_dir: str, length_s: int = ops.DEFAULT_LENGTH_S,
                               slide_s: int = ops.DEFAULT_SLIDE_S,
                               min_accounts: int = ops.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """Every sliding window in which a device meets the coupon-abuse rule."""
    return ops.flagged_windows(_events(spark, data_dir), length_s, slide_s, min_accounts)


# Each event copied into the 30 windows holding it, then grouped per window.
WINDOWS_CTE = """
ev AS (SELECT DISTINCT ON (seq) * FROM event_log WHERE mid IS NOT NULL),
spread AS (SELECT ev.*, CAST((ts // 10000 - k) * 10000 AS BIGINT) AS window_start FROM ev, range(30) t(k)),
windows AS (
  SELECT mid, window_start, window_start + 300000 AS window_end,
    count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS accounts,
    count(*) FILTER (WHERE evid = 'coupon') AS coupon_events,
    coalesce(bool_or(evid = 'clickItem'), false) AS viewed
  FROM spread GROUP BY mid, window_start),
flagged AS (SELECT mid, window_start, window_end, accounts, coupon_events FROM windows
            WHERE accounts >= 3 AND NOT viewed),
suppressed AS (
  SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, any_value(mid) AS mid,
         CAST(max(window_end) // 60000 AS BIGINT) AS minute, max(window_end) AS ts, count(*) AS windows
  FROM flagged GROUP BY 1)
"""

COUPON_ABUSE_WINDOWS_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM flagged"


def suppress_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged windows reduced to one alert per device and epoch minute."""
    return ops.suppress_alerts(ops.flagged_windows(_events(spark, data_dir)))


SUPPRESS_ALERTS_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM suppressed"


def coupon_alerts_batch(spark: SparkSession, data_dir: str, length_s: int = ops.DEFAULT_LENGTH_S,
                        slide_s: int = ops.DEFAULT_SLIDE_S,
                        min_accounts: int = ops.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """Stored coupon-abuse alerts with their evidence, over the whole log."""
    return ops.coupon_alerts(_events(spark, data_dir), length_s, slide_s, min_accounts)


COUPON_ALERTS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT s.alert_id, s.mid,
  coalesce(list_sort(list_distinct(list(e.uid) FILTER (WHERE e.evid = 'coupon' AND e.uid IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS uids,
  coalesce(list_sort(list_distinct(list(e.itemid) FILTER (WHERE e.evid = 'coupon' AND e.itemid IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS item_ids,
  coalesce(list(e.evid ORDER BY e.ts, e.seq) FILTER (WHERE e.evid IS NOT NULL), CAST([] AS VARCHAR[])) AS events,
  s.ts
FROM suppressed s JOIN ev e ON e.mid = s.mid AND e.ts >= s.ts - 300000 AND e.ts < s.ts
GROUP BY s.alert_id, s.mid, s.ts
"""


BACKFILL_COUPON_ALERTS_SQL = f"""
SELECT * FROM ({COUPON_ALERTS_SQL}) WHERE {utc_date_sql('ts')} BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
"""


def coupon_alert_accounts_query(spark: SparkSession, data_dir: str, min_devices: int = 2) -> DataFrame:
    """Accounts in one day's alerts of several devices."""
    return ops.accounts_on_several_devices(ops.coupon_alerts(_events(spark, data_dir)), min_devices)


COUPON_ALERT_ACCOUNTS_SQL = f"""
WITH alerts AS ({COUPON_ALERTS_SQL}),
listed AS (SELECT {utc_date_sql('ts')} AS alert_date, unnest(uids) AS uid, mid FROM alerts)
SELECT alert_date, uid, count(DISTINCT mid) AS devices, list_sort(list_distinct(list(mid))) AS mids,
  count(*) AS alerts
FROM listed GROUP BY 1, 2 HAVING count(DISTINCT mid) >= 2
"""


def alerts_by_area_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerting devices per device area and day."""
    events = _events(spark, data_dir)
    return ops.alerts_by_area_day(ops.coupon_alerts(events), ops.device_areas(events))


ALERTS_BY_AREA_DAY_SQL = f"""
WITH {WINDOWS_CTE},
areas AS (SELECT mid, arg_min(area, (ts, seq)) AS area FROM event_log
          WHERE mid IS NOT NULL AND area IS NOT NULL GROUP BY mid)
SELECT a.area, {utc_date_sql('s.ts')} AS alert_date, count(*) AS alerts, count(DISTINCT s.mid) AS devices
FROM suppressed s LEFT JOIN areas a ON a.mid = s.mid GROUP BY 1, 2
"""


def device_account_sharing_query(spark: SparkSession, data_dir: str, min_accounts: int = 3) -> DataFrame:
    """Devices used by many accounts on a day."""
    return ops.device_account_sharing(_events(spark, data_dir), read_table(spark, data_dir, "startup_log"),
                                      min_accounts)


DEVICE_ACCOUNT_SHARING_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (src, seq) * FROM (
    SELECT 'event' AS src, seq, mid, uid, ts, evid FROM event_log
    UNION ALL SELECT 'startup', seq, mid, uid, ts, NULL FROM startup_log)
  WHERE mid IS NOT NULL AND uid IS NOT NULL)
SELECT {utc_date_sql('ts')} AS log_date, mid, count(DISTINCT uid) AS accounts,
  count(*) FILTER (WHERE src = 'event' AND evid = 'coupon') AS coupon_events,
  count(*) FILTER (WHERE src = 'startup') AS startups
FROM rows GROUP BY 1, 2 HAVING count(DISTINCT uid) >= 3
"""


def coupon_item_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon events, takers and devices per item and day."""
    return ops.coupon_item_counts(_events(spark, data_dir))


COUPON_ITEMS_CTE = f"""
items AS (SELECT DISTINCT ON (seq) {utc_date_sql('ts')} AS log_date, itemid, uid, mid FROM event_log
          WHERE evid = 'coupon' AND itemid IS NOT NULL)
"""

COUPON_ITEM_COUNTS_SQL = f"""
WITH {COUPON_ITEMS_CTE}
SELECT log_date, itemid, count(*) AS coupon_events, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM items GROUP BY 1, 2
"""


def approx_top_coupon_items_query(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Items taken as coupons more than 1% of a day's coupon events."""
    return ops.frequent_coupon_items(_events(spark, data_dir), support)


APPROX_TOP_COUPON_ITEMS_SQL = f"""
WITH {COUPON_ITEMS_CTE},
c AS (SELECT log_date, itemid, count(*) AS est_count FROM items GROUP BY 1, 2)
SELECT log_date, itemid, est_count FROM c
WHERE est_count > 0.01 * (SELECT count(*) FROM items i WHERE i.log_date = c.log_date)
"""


def account_device_rings_query(spark: SparkSession, data_dir: str, exclude_mids: tuple[str, ...] = ()) -> DataFrame:
    """Devices with the ring of accounts and devices linked to them by coupons."""
    return ops.account_device_rings(spark, _events(spark, data_dir), exclude_mids)


# The alerts of events that come as raw collector lines, stamped with their receive time.
LOGS_TO_COUPON_ALERTS_SQL = f"""
WITH bodies AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM collector_log WHERE json_valid(body)),
event_log AS (SELECT j ->> '$.mid' AS mid, j ->> '$.uid' AS uid, j ->> '$.evid' AS evid, j ->> '$.itemid' AS itemid,
                epoch_us(received_at) // 1000 AS ts, received_at AS arrival_ts, line_id AS seq
              FROM bodies WHERE json_type(j) = 'OBJECT' AND (j ->> '$.type') IS DISTINCT FROM 'startup')
SELECT * FROM ({COUPON_ALERTS_SQL})
"""
