"""Daily-active devices and launch figures from the startup log.

A device is active on a UTC day when it starts the app that day; the daily
active table keeps its first startup of the day. Every figure here is a
grouped aggregate that combines partially before the shuffle, so a device
that sends a large share of all launches costs one row per task, not one
task holding all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import (
    day_range_filter,
    to_date,
    utc_date_from_millis,
    utc_hour_from_millis,
)
from shopstream.operators.frames import hour_frame


def first_startup_per_day(startups: DataFrame) -> DataFrame:
    """The earliest startup per (UTC date, device): smallest ``ts``, then
    smallest ``seq``. Copies tie and are equal, so repeats need no separate
    de-duplication; the result does not depend on row order.

    Planned as a grouped ``min_by`` (partial, then final), not as a window,
    so no task holds a whole device's history.
    """
    rows = (startups.where(F.col("mid").isNotNull())
                    .withColumn("log_date", utc_date_from_millis("ts")))
    first = (rows.groupBy("log_date", "mid")
                 .agg(F.min_by(F.struct("uid", "appid", "area", "os", "ch", "vs", "ts", "seq"),
                               F.struct("ts", "seq")).alias("_first")))
    return first.select("log_date", "mid", "_first.uid", "_first.appid", "_first.area", "_first.os",
                        "_first.ch", "_first.vs", utc_hour_from_millis("_first.ts").alias("log_hour"),
                        "_first.ts", "_first.seq")


def dau_total(startups: DataFrame, day) -> DataFrame:
    """Distinct devices with a startup on ``day``; one row, 0 when none.

    The day becomes a literal range on ``ts`` that reaches the scan.
    """
    return (startups.where(day_range_filter("ts", day) & F.col("mid").isNotNull())
                    .agg(F.count_distinct("mid").alias("dau")))


def first_active_hours(startups: DataFrame) -> DataFrame:
    """The hour of each device's earliest startup per UTC date. Needs only
    ``mid`` and ``ts``, in a hash aggregate."""
    rows = startups.where(F.col("mid").isNotNull()).select("mid", "ts", utc_date_from_millis("ts").alias("log_date"))
    first = rows.groupBy("log_date", "mid").agg(F.min("ts").alias("_first"))
    return first.select("log_date", "mid", utc_hour_from_millis("_first").alias("log_hour"))


def dau_by_hour(startups: DataFrame, day) -> DataFrame:
    """Devices per hour of their first startup on ``day``; empty hours omitted.
    The counts sum to :func:`dau_total` of the same day."""
    first = first_active_hours(startups.where(day_range_filter("ts", day)))
    return first.groupBy("log_hour").agg(F.count("*").alias("dau"))


def first_seen_dates(startups: DataFrame, key: str = "mid") -> DataFrame:
    """The UTC date of each key's earliest startup over the whole input."""
    return (startups.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("ts").alias("_first_ts"))
                    .select(key, utc_date_from_millis("_first_ts").alias("first_date")))


def new_devices(startups: DataFrame, day) -> DataFrame:
    """Devices whose earliest startup ever falls on ``day``; one row."""
    firsts = first_seen_dates(startups, "mid")
    return firsts.agg(F.count_if(F.col("first_date") == F.lit(to_date(day))).alias("new_mid"))


def new_accounts_by_day(startups: DataFrame) -> DataFrame:
    """Accounts per date of their first startup."""
    return first_seen_dates(startups, "uid").groupBy(F.col("first_date").alias("log_date")) \
        .agg(F.count("*").alias("new_accounts"))


def launches_by_day(startups: DataFrame) -> DataFrame:
    """Raw launches (distinct deliveries) and distinct devices per UTC date."""
    rows = startups.withColumn("log_date", utc_date_from_millis("ts"))
    return rows.groupBy("log_date").agg(F.count_distinct("seq").alias("launches"),
                                        F.count_distinct("mid").alias("devices"))


def hourly_active_accounts(startups: DataFrame, day, spark: SparkSession) -> DataFrame:
    """Distinct accounts per hour of ``day``, all 24 hours, zeros included."""
    rows = (startups.where(day_range_filter("ts", day) & F.col("uid").isNotNull())
                    .withColumn("log_hour", utc_hour_from_millis("ts")))
    counts = rows.groupBy("log_hour").agg(F.count_distinct("uid").alias("accounts"))
    return (hour_frame(spark, "log_hour").join(F.broadcast(counts), "log_hour", "left")
            .select("log_hour", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


def cumulative_dau(startups: DataFrame, day, spark: SparkSession) -> DataFrame:
    """Active devices per hour of ``day`` and their running total; 24 rows.

    Each device is counted once, in the hour of its first startup, so the
    running total at '23' equals the day's distinct devices. The running sum
    is over a fixed 24-row frame.
    """
    hourly = dau_by_hour(startups, day)
    full = (hour_frame(spark, "log_hour").join(F.broadcast(hourly), "log_hour", "left")
            .select("log_hour", F.coalesce("dau", F.lit(0)).cast("long").alias("dau")))
    # Each hour's count contributes to its own and every later hour's total:
    # at most 24 x 24 rows, summed by an ordinary grouped aggregate.
    spread = hourly.select(
        F.explode(F.sequence(F.col("log_hour").cast("int"), F.lit(23))).alias("_h"), "dau")
    running = (spread.groupBy(F.lpad(F.col("_h").cast("string"), 2, "0").alias("log_hour"))
                     .agg(F.sum("dau").alias("_cum")))
    return (full.join(F.broadcast(running), "log_hour", "left")
                .select("log_hour", "dau", F.coalesce("_cum", F.lit(0)).cast("long").alias("cumulative")))


def dau_by_segment(startups: DataFrame) -> DataFrame:
    """Active devices per day and (area, os, channel, version) of their first
    startup; nulls form their own groups."""
    first = first_startup_per_day(startups)
    return first.groupBy("log_date", "area", "os", "ch", "vs").agg(F.count("*").alias("devices"))


def approx_dau_by_hour(startups: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct devices per (UTC date, hour) with HyperLogLog++.

    Each device counts in every hour it starts. Sketches merge map-side, so
    memory per group is fixed whatever the device population.
    """
    rows = (startups.where(F.col("mid").isNotNull())
                    .withColumn("log_date", utc_date_from_millis("ts"))
                    .withColumn("log_hour", utc_hour_from_millis("ts")))
    return rows.groupBy("log_date", "log_hour").agg(
        F.approx_count_distinct("mid", rsd=relative_error).cast("long").alias("est_devices"))


def split_at_arrival(startups: DataFrame, cut: dt.datetime | str):
    """Split startups on ``arrival_ts`` into (seen, batch): rows arriving
    before ``cut`` and rows arriving at or after it. A ``cut`` without a zone
    is read as UTC."""
    moment = cut if isinstance(cut, dt.datetime) else dt.datetime.fromisoformat(str(cut))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    cut_col = F.lit(moment)
    seen = startups.where(F.col("arrival_ts") < cut_col)
    batch = startups.where(F.col("arrival_ts") >= cut_col)
    return seen, batch


def seen_pairs(logs: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs of startups with a device."""
    return (logs.where(F.col("mid").isNotNull())
                .select(utc_date_from_millis("ts").alias("log_date"), "mid").distinct())


def exclude_seen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Batch startups (one per ``seq``) whose (log_date, mid) is not in the
    seen set. A left anti join: Spark broadcasts the seen set only when its
    measured size allows, otherwise both sides shuffle on the pair."""
    rows = (batch.where(F.col("mid").isNotNull()).dropDuplicates(["seq"])
                 .withColumn("log_date", utc_date_from_millis("ts")))
    return rows.join(seen, ["log_date", "mid"], "left_anti").select("seq", "log_date", "mid", "uid", "ts")


def merge_seen_devices(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """The union of the seen set with a batch's pairs; ``added`` marks pairs
    that only the batch holds."""
    tagged = (seen.withColumn("_old", F.lit(True))
                  .unionByName(seen_pairs(batch).withColumn("_old", F.lit(False))))
    return tagged.groupBy("log_date", "mid").agg((~F.bool_or("_old")).alias("added"))


def active_day_bounds(startups: DataFrame) -> DataFrame:
    """One row per calendar date from the first to the last UTC startup date."""
    span = startups.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return span.select(F.explode(F.sequence(utc_date_from_millis("lo"), utc_date_from_millis("hi")))
                       .alias("day"))



def retention_by_cohort(startups: DataFrame, after_days: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Per day on which devices were first seen: how many, and the share of
    them with a startup exactly 1, 3 and 7 days later; null when that day lies
    after the input's last one. A device's days are few, so they are kept as a
    set with the device."""
    rows = startups.where(F.col("mid").isNotNull()).select("mid", utc_date_from_millis("ts").alias("_day"))
    last = rows.agg(F.max("_day")).scalar()
    devices = rows.groupBy("mid").agg(F.min("_day").alias("first_day"), F.collect_set("_day").alias("_days"))
    cohorts = devices.groupBy("first_day").agg(
        F.count("*").alias("new_devices"),
        *[F.count_if(F.array_contains("_days", F.date_add("first_day", n))).alias(f"_back_{n}") for n in after_days])
    return cohorts.withColumn("_last", last).select(
        "first_day", "new_devices",
        *[F.when(F.date_add("first_day", n) <= F.col("_last"), F.col(f"_back_{n}") / F.col("new_devices"))
           .alias(f"day_{n}") for n in after_days])
