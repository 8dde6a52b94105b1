"""Daily active devices from the startup stream.

State: one row per (UTC day window, device) holding the earliest startup seen
so far (``min_by`` on (ts, seq)), kept until the watermark passes the day's
end plus the lateness bound. Each micro-batch emits the groups it changed
(update mode) and upserts them into the active-device table, partitioned by
``log_date``. Startups later than the bound are dropped by the stream and
taken in by :func:`backfill_daily_active`.

The hourly table of newly active devices holds the changes of each batch: a late,
earlier startup takes its device from one hour and adds it to another. Readers
sum the changes, so no day is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import day_range_filter, to_date, utc_date_from_millis, utc_hour_from_millis
from shopstream.operators.activity import first_startup_per_day
from shopstream.sources.sinks import (
    BATCH_COLUMN,
    backfill_version,
    days_between,
    observe_counts,
    read_upserted,
    replace_days,
    stored_rows,
    stream_version,
    upsert_by_key,
)
from shopstream.sources.tables import read_table, read_table_stream
from shopstream.streaming.runner import start_pipeline

ACTIVE_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "log_hour", "ts", "seq"]
ACTIVE_DDL = ("log_date date, mid string, uid string, appid string, area string, os string, ch string, "
              "vs string, log_hour string, ts bigint, seq bigint")
HOURLY_DDL = "log_date date, log_hour string, devices bigint"
DEFAULT_LATENESS = "1 day"


def daily_first_startups(startups: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming aggregate: the earliest startup per (UTC day, device)."""
    timed = (startups.where(F.col("mid").isNotNull())
                     .withColumn("event_time", F.timestamp_millis("ts"))
                     .withWatermark("event_time", lateness))
    first = timed.groupBy(F.window("event_time", "1 day").alias("day"), "mid").agg(
        F.min_by(F.struct("uid", "appid", "area", "os", "ch", "vs", "ts", "seq"), F.struct("ts", "seq"))
        .alias("_first"))
    return first.select(utc_date_from_millis("_first.ts").alias("log_date"), "mid", "_first.uid", "_first.appid",
                        "_first.area", "_first.os", "_first.ch", "_first.vs",
                        utc_hour_from_millis("_first.ts").alias("log_hour"), "_first.ts", "_first.seq")


def read_daily_active(spark: SparkSession, table_path: str, days=None) -> DataFrame:
    """The active-device table: per (log_date, mid) the earliest stored row.
    ``days`` (a list of dates) reads only those day partitions."""
    where = None if days is None else F.col("log_date").isin([to_date(d) for d in days])
    merged = read_upserted(spark, table_path, ACTIVE_DDL, ["log_date", "mid"], ["ts", "seq"], keep="min",
                           where=where)
    return merged.select(*ACTIVE_COLUMNS)


def hourly_active_deltas(spark: SparkSession, table_path: str, stored: DataFrame, version: str, days: list) -> DataFrame:
    """What one micro-batch changes in the hourly counts of newly active devices.

    ``stored`` holds the batch's rows, already written as ``version``. A device that is new on its day adds one to its hour.
    One with an earlier startup than known before moves: its old hour loses one and its new hour gains one."""
    keys = ["log_date", "mid"]
    current = stored.select(*keys, "log_hour", F.struct("ts", "seq").alias("_at"))
    known = stored_rows(spark, table_path, ACTIVE_DDL).where(F.col("log_date").isin(days) & (F.col(BATCH_COLUMN) < F.lit(version)))
    before = known.join(current.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.min(F.struct("ts", "seq", "log_hour")).alias("_old"))
    moved = current.join(before, keys, "left").where(F.col("_old").isNull() | (F.col("_at") < F.struct("_old.ts", "_old.seq")))
    gained = moved.select("log_date", "log_hour", F.lit(1).alias("n"))
    lost = moved.where(F.col("_old").isNotNull()).select("log_date", F.col("_old.log_hour").alias("log_hour"), F.lit(-1).alias("n"))
    return gained.unionByName(lost).groupBy("log_date", "log_hour").agg(F.sum("n").alias("devices"))


def read_hourly_active(spark: SparkSession, hourly_path: str) -> DataFrame:
    """Newly active devices per day and hour: the sum of every batch's changes."""
    totals = stored_rows(spark, hourly_path, HOURLY_DDL).groupBy("log_date", "log_hour").agg(F.sum("devices").alias("devices"))
    return totals.where(F.col("devices") > 0)


def start_daily_active(spark: SparkSession, source: str | DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None, lateness: str = DEFAULT_LATENESS,
                       hourly_path: str | None = None, max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start the daily active-device job reading startups from ``source``."""
    startups = observe_counts(read_table_stream(spark, source, "startup_log", max_files_per_trigger),
                              "startups_received")
    firsts = daily_first_startups(startups, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(*ACTIVE_COLUMNS).persist()
        try:
            upsert_by_key(rows, table_path, stream_version(batch_id), ["log_date"])
            if hourly_path:
                # A micro-batch touches a handful of days, bounded by the lateness.
                days = [row.log_date for row in rows.select("log_date").distinct().collect()]
                version = stream_version(batch_id)
                upsert_by_key(hourly_active_deltas(spark, table_path, rows, version, days), hourly_path, version, ["log_date"])
        finally:
            rows.unpersist()

    return start_pipeline(firsts, write, checkpoint, trigger, "update", "daily_active",
                          stateful=True, state_partitions=state_partitions)


def backfill_daily_active(spark: SparkSession, source: str, table_path: str, from_day: str = "2024-03-04",
                          to_day: str = "2024-03-10", hourly_path: str | None = None) -> DataFrame:
    """Recompute the active-device rows of ``from_day``..``to_day`` (inclusive)
    from every startup in ``source`` and replace those days in the table;
    other days are untouched. Returns the rows written.
    """
    days = days_between(from_day, to_day)
    startups = read_table(spark, source, "startup_log").where(day_range_filter("ts", from_day, to_day))
    rows = replace_days(first_startup_per_day(startups).select(*ACTIVE_COLUMNS), table_path, "log_date", days,
                        backfill_version("backfill"))
    if hourly_path:
        counts = rows.groupBy("log_date", "log_hour").agg(F.count("*").alias("devices"))
        replace_days(counts, hourly_path, "log_date", days, backfill_version("backfill"))
    return rows.drop("seq")
