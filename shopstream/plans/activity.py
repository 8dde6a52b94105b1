"""Batch queries over the startup log: daily-active devices and launch tiles.

Each query takes ``(spark, data_dir, **parameters)``, reads the input tables
from ``data_dir`` and returns a ``DataFrame``. The ``*_SQL`` constants state
the same result in DuckDB SQL for the default parameters; tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import activity as act
from shopstream.operators.decode import decode_startup_logs
from shopstream.plans.sqlparts import DEFAULT_DAY, FIRST_STARTUPS_CTE, utc_date_sql, utc_hour_sql
from shopstream.sources.tables import read_table

DEFAULT_CUT = "2024-03-05 12:00:00"


def _startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


def decode_startup_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup messages as typed records, one per delivery, with UTC date and hour."""
    return decode_startup_logs(_startups(spark, data_dir))


DECODE_STARTUP_LOGS_SQL = f"""
SELECT DISTINCT ON (seq) seq, mid, uid, appid, area, os, ch, type, vs, ts, arrival_ts,
       make_timestamp(ts * 1000) AS event_time, {utc_date_sql('ts')} AS log_date, {utc_hour_sql('ts')} AS log_hour
FROM startup_log
"""


def first_startup_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest startup of each device on each UTC day."""
    first = act.first_startup_per_day(_startups(spark, data_dir))
    return first.select("log_date", "mid", "log_hour", "uid", "area", "os", "ch", "vs", "ts", "seq")


FIRST_STARTUP_PER_DAY_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_date, mid, log_hour, uid, area, os, ch, vs, ts, seq FROM first_startups
"""


def dau_total_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct active devices on one day."""
    return act.dau_total(_startups(spark, data_dir), day)


DAU_TOTAL_SQL = f"""
SELECT count(DISTINCT mid) AS dau FROM startup_log
WHERE mid IS NOT NULL AND {utc_date_sql('ts')} = DATE '{DEFAULT_DAY}'
"""


def dau_by_hour_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices per hour of their first startup on one day."""
    return act.dau_by_hour(_startups(spark, data_dir), day)


DAU_BY_HOUR_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_hour, count(*) AS dau FROM first_startups WHERE log_date = DATE '{DEFAULT_DAY}' GROUP BY log_hour
"""


def exclude_seen_devices_query(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Startups arriving at or after ``cut`` of devices not yet seen that day."""
    seen_rows, batch = act.split_at_arrival(_startups(spark, data_dir), cut)
    return act.exclude_seen_devices(batch, act.seen_pairs(seen_rows))


EXCLUDE_SEEN_DEVICES_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (seq) seq, {utc_date_sql('ts')} AS log_date, mid, uid, ts, arrival_ts FROM startup_log
  WHERE mid IS NOT NULL),
seen AS (SELECT DISTINCT log_date, mid FROM rows WHERE arrival_ts < TIMESTAMPTZ '{DEFAULT_CUT}+00')
SELECT seq, log_date, mid, uid, ts FROM rows
WHERE arrival_ts >= TIMESTAMPTZ '{DEFAULT_CUT}+00'
  AND (log_date, mid) NOT IN (SELECT (log_date, mid) FROM seen)
"""


def merge_seen_devices_query(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """The seen set of (date, device) pairs after adding the batch arriving at or after ``cut``."""
    seen_rows, batch = act.split_at_arrival(_startups(spark, data_dir), cut)
    return act.merge_seen_devices(act.seen_pairs(seen_rows), batch)


MERGE_SEEN_DEVICES_SQL = f"""
SELECT {utc_date_sql('ts')} AS log_date, mid,
       bool_and(arrival_ts >= TIMESTAMPTZ '{DEFAULT_CUT}+00') AS added
FROM startup_log WHERE mid IS NOT NULL GROUP BY 1, 2
"""


def new_devices_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices first seen ever on one day."""
    return act.new_devices(_startups(spark, data_dir), day)


NEW_DEVICES_SQL = f"""
SELECT count(*) FILTER (WHERE {utc_date_sql('first_ts')} = DATE '{DEFAULT_DAY}') AS new_mid
FROM (SELECT mid, min(ts) AS first_ts FROM startup_log WHERE mid IS NOT NULL GROUP BY mid)
"""


def new_accounts_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per date of their first startup."""
    return act.new_accounts_by_day(_startups(spark, data_dir))


NEW_ACCOUNTS_BY_DAY_SQL = f"""
SELECT {utc_date_sql('first_ts')} AS log_date, count(*) AS new_accounts
FROM (SELECT uid, min(ts) AS first_ts FROM startup_log WHERE uid IS NOT NULL GROUP BY uid) GROUP BY 1
"""


def launches_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and distinct devices per UTC date."""
    return act.launches_by_day(_startups(spark, data_dir))


LAUNCHES_BY_DAY_SQL = f"""
SELECT {utc_date_sql('ts')} AS log_date, count(DISTINCT seq) AS launches, count(DISTINCT mid) AS devices
FROM startup_log GROUP BY 1
"""


def hourly_active_accounts_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct accounts per hour of one day, 24 rows."""
    return act.hourly_active_accounts(_startups(spark, data_dir), day, spark)


HOURLY_ACTIVE_ACCOUNTS_SQL = f"""
WITH hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
counts AS (
  SELECT {utc_hour_sql('ts')} AS log_hour, count(DISTINCT uid) AS accounts FROM startup_log
  WHERE uid IS NOT NULL AND {utc_date_sql('ts')} = DATE '{DEFAULT_DAY}' GROUP BY 1)
SELECT hours.log_hour, coalesce(accounts, 0) AS accounts FROM hours LEFT JOIN counts USING (log_hour)
"""


def cumulative_dau_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices by hour of one day with their running total."""
    return act.cumulative_dau(_startups(spark, data_dir), day, spark)


CUMULATIVE_DAU_SQL = f"""
WITH {FIRST_STARTUPS_CTE},
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
counts AS (SELECT log_hour, count(*) AS dau FROM first_startups WHERE log_date = DATE '{DEFAULT_DAY}' GROUP BY 1),
filled AS (SELECT hours.log_hour, coalesce(dau, 0) AS dau FROM hours LEFT JOIN counts USING (log_hour))
SELECT log_hour, dau, CAST(sum(dau) OVER (ORDER BY log_hour) AS BIGINT) AS cumulative FROM filled
"""


def dau_by_segment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day by area, OS, channel and version of their first startup."""
    return act.dau_by_segment(_startups(spark, data_dir))


DAU_BY_SEGMENT_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_date, area, os, ch, vs, count(*) AS devices FROM first_startups GROUP BY ALL
"""


def approx_dau_by_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC date and hour."""
    return act.approx_dau_by_hour(_startups(spark, data_dir))


# Exact counts; the estimate must lie within max(5%, 2) of these.
APPROX_DAU_BY_HOUR_EXACT_SQL = f"""
SELECT {utc_date_sql('ts')} AS log_date, {utc_hour_sql('ts')} AS log_hour, count(DISTINCT mid) AS est_devices
FROM startup_log WHERE mid IS NOT NULL GROUP BY 1, 2
"""



# Final state of the active-device table kept by the startup stream.
STREAM_DAILY_ACTIVE_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_date, mid, uid, appid, area, os, ch, vs, log_hour, ts FROM first_startups
"""

BACKFILL_DAILY_ACTIVE_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_date, mid, uid, appid, area, os, ch, vs, log_hour, ts FROM first_startups
WHERE log_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
"""

STREAM_HOURLY_ACTIVE_SQL = f"""
WITH {FIRST_STARTUPS_CTE}
SELECT log_date, log_hour, count(*) AS devices FROM first_startups GROUP BY 1, 2
"""


def device_retention_by_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new devices that are active again 1, 3 and 7 days later."""
    logs = [read_table(spark, data_dir, name) for name in ("startup_history", "startup_log")]
    return act.retention_by_cohort(logs[0].select("mid", "ts").unionByName(logs[1].select("mid", "ts")))


DEVICE_RETENTION_BY_COHORT_SQL = f"""
WITH days AS (SELECT DISTINCT mid, {utc_date_sql('ts')} AS d
              FROM (SELECT mid, ts FROM startup_history UNION ALL SELECT mid, ts FROM startup_log)
              WHERE mid IS NOT NULL),
firsts AS (SELECT mid, min(d) AS first_day FROM days GROUP BY mid)
SELECT first_day, count(DISTINCT mid) AS new_devices, {', '.join(
    f"CASE WHEN first_day + {n} <= (SELECT max(d) FROM days) "
    f"THEN count(*) FILTER (WHERE d = first_day + {n}) / count(DISTINCT mid) END AS day_{n}" for n in (1, 3, 7))}
FROM firsts JOIN days USING (mid) GROUP BY first_day
"""


# One row per device over the archived and the current startups.
DEVICE_REGISTRY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM (SELECT mid, ts, seq, ch, vs FROM startup_history
                                   UNION ALL SELECT mid, ts, seq, ch, vs FROM startup_log) WHERE mid IS NOT NULL)
SELECT mid, min(ts) AS first_ts, {utc_date_sql('min(ts)')} AS first_day,
  (list(ch ORDER BY ts, seq))[1] AS first_ch, max(ts) AS last_ts, (list(vs ORDER BY ts DESC, seq DESC))[1] AS last_vs,
  count(DISTINCT {utc_date_sql('ts')}) AS active_days
FROM s GROUP BY mid
"""

# Sessions of both logs with pauses of at most 1800 seconds.
DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM (SELECT 's' AS log, seq, mid, ts, uid FROM startup_log
                                   UNION ALL SELECT 'e', seq, mid, ts, uid FROM event_log) WHERE mid IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800000, true) AS opens FROM r WINDOW w AS (PARTITION BY mid ORDER BY ts, log, seq)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY mid ORDER BY ts, log, seq) AS n FROM marked)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (WHERE log = 's') AS startups,
  count(*) FILTER (WHERE log = 'e') AS events, count(DISTINCT uid) AS accounts
FROM numbered GROUP BY mid, n
"""

# Exact distinct accounts of the 24 and 168 hours that end with each hour.
ROLLING_ACCOUNTS_EXACT_SQL = """
WITH s AS (SELECT DISTINCT ts // 3600000 AS hour, uid FROM (SELECT ts, uid FROM startup_history UNION ALL SELECT ts, uid FROM startup_log)
           WHERE uid IS NOT NULL),
hours AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM s)
SELECT make_timestamp(h.hour * 3600000000) AS hour_start,
  count(DISTINCT uid) FILTER (WHERE s.hour > h.hour - 24) AS day_accounts, count(DISTINCT uid) AS week_accounts
FROM hours h LEFT JOIN s ON s.hour BETWEEN h.hour - 167 AND h.hour GROUP BY h.hour
"""
