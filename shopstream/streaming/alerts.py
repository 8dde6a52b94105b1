"""The coupon-alert stream.

The rule looks at five-minute windows sliding by ten seconds on event time
(``ts``). An event lies in 30 of them, so the stream's state holds panes of ten
seconds instead: one row per device and pane with the set of coupon accounts and
whether an item was viewed, in RocksDB. A pane leaves the state when the
watermark closes it (append mode) and is stored. Each micro-batch then evaluates
the windows that have become complete, from the stored panes; no earlier, because
a later ``clickItem`` can still cancel a window. Flagged windows become candidate
alerts keyed by device and epoch minute; their evidence (accounts, items,
actions) is gathered inside the micro-batch from the event table, reading only
the flagged windows' time span. The alert table keeps the latest window per key.
Exact repeated deliveries change nothing: accounts are a set and evidence is
de-duplicated.

The watermark drops events that arrive later than the lateness bound;
:func:`backfill_coupon_alerts` recomputes whole days from all events.

A finite replay ends with windows the watermark has not closed yet;
:func:`flush_open_windows` evaluates those from the input once the end of the
input is known, the way a final watermark at infinity would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import day_start_millis, utc_date_from_millis
from shopstream.functions.time import MS_PER_DAY
from shopstream.operators.alerts import (
    COUPON,
    DEFAULT_LENGTH_S,
    DEFAULT_MIN_ACCOUNTS,
    DEFAULT_SLIDE_S,
    VIEW,
    attach_evidence,
    coupon_alerts,
    flagged_pane_windows,
    suppress_alerts,
)
from shopstream.sources.sinks import (
    BATCH_COLUMN,
    backfill_version,
    days_between,
    latest_by_key,
    read_upserted,
    replace_days,
    stored_rows,
    stream_version,
    upsert_by_key,
)
from shopstream.sources.tables import read_table, read_table_stream
from shopstream.streaming.runner import start_pipeline

ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
ALERT_SCHEMA = ("alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, "
                "ts bigint, alert_date date")
PANE_SCHEMA = "mid string, pane bigint, uids array<string>, viewed boolean, pane_date date"
DEFAULT_LATENESS = "1 minute"


def device_pane_stream(events: DataFrame, slide_s: int = DEFAULT_SLIDE_S, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row ``(mid, pane, uids, viewed)`` per device and pane of ``slide_s``
    seconds, once the watermark has closed the pane."""
    coupon = F.coalesce(F.col("evid") == F.lit(COUPON), F.lit(False))
    # Only coupon and view events decide a flag, so other actions never
    # enter the state.
    timed = (events.where(F.col("mid").isNotNull() & F.col("evid").isin(COUPON, VIEW))
                   .select("mid", "uid", "evid", F.timestamp_millis("ts").alias("event_time"))
                   .withWatermark("event_time", lateness))
    panes = timed.groupBy(F.window("event_time", f"{slide_s} seconds").alias("w"), "mid").agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("uids"), F.bool_or(F.col("evid") == F.lit(VIEW)).alias("viewed"))
    pane = F.floor(F.unix_millis(F.col("w.start")) / F.lit(slide_s * 1000)).alias("pane")
    return panes.select("mid", pane, "uids", "viewed")


def panes_path(table_path: str) -> str:
    """Where an alert table's job keeps its closed panes."""
    return f"{table_path.rstrip('/')}-panes"


def closed_until(spark: SparkSession, table_path: str, before_version: str | None = None) -> int | None:
    """The time (epoch ms) up to which all windows were evaluated, by any
    batch or by those before ``before_version``; None if there is none."""
    marks = stored_rows(spark, f"{panes_path(table_path)}-marks", "until bigint")
    if before_version is not None:
        marks = marks.where(F.col(BATCH_COLUMN) < F.lit(before_version))
    return marks.agg(F.max("until")).first()[0]


def newly_flagged(spark: SparkSession, panes: DataFrame, table_path: str, version: str, length_s: int, slide_s: int,
                  min_accounts: int) -> DataFrame:
    """Store the panes that a micro-batch closed and evaluate the windows that
    are complete with them.

    Panes close in order of time, so every window that ends by the end of the
    latest closed pane has all its panes. Windows that earlier batches
    evaluated are left out, and only panes of one window length before them
    are read again."""
    slide_ms = slide_s * 1000
    dated = panes.withColumn("pane_date", utc_date_from_millis(F.col("pane") * F.lit(slide_ms)))
    upsert_by_key(dated, panes_path(table_path), version, ["pane_date"])
    until = (panes.agg(F.max("pane")).first()[0] + 1) * slide_ms
    after = closed_until(spark, table_path, version)
    upsert_by_key(spark.createDataFrame([(until,)], "until bigint"), f"{panes_path(table_path)}-marks", version)
    stored = stored_rows(spark, panes_path(table_path), PANE_SCHEMA).where(F.col(BATCH_COLUMN) <= F.lit(version))
    if after is not None:
        first = after - length_s * 1000
        stored = stored.where((F.col("pane_date") >= utc_date_from_millis(F.lit(first)))
                              & (F.col("pane") >= first // slide_ms))
    return flagged_pane_windows(stored, after, until, length_s, slide_s, min_accounts)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alert table: per alert id the candidate with the largest ``ts``."""
    return read_upserted(spark, table_path, ALERT_SCHEMA, ["alert_id"], ["ts"]).select(*ALERT_COLUMNS)


def _dated(alerts: DataFrame) -> DataFrame:
    return alerts.select(*ALERT_COLUMNS, utc_date_from_millis("ts").alias("alert_date"))


def _store(alerts: DataFrame, table_path: str, version: str) -> None:
    upsert_by_key(latest_by_key(_dated(alerts), ["alert_id"], ["ts"]), table_path, version, ["alert_date"])


def backfill_coupon_alerts(spark: SparkSession, source: str, table_path: str, from_day: str = "2024-03-04",
                           to_day: str = "2024-03-10", length_s: int = DEFAULT_LENGTH_S,
                           slide_s: int = DEFAULT_SLIDE_S, min_accounts: int = DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """Recompute the alerts of ``from_day``..``to_day`` (inclusive, on the day a
    window ends) from every event in ``source`` and replace those days in the
    table: a late coupon event adds alerts, a late item view removes them.
    Alerts of other days stay as stored. Returns the alerts written."""
    # The first windows that end in the range began one window length before it.
    first_ms, end_ms = day_start_millis(from_day), day_start_millis(to_day) + MS_PER_DAY
    events = read_table(spark, source, "event_log").where(
        (F.col("ts") >= first_ms - length_s * 1000) & (F.col("ts") < end_ms))
    alerts = _dated(coupon_alerts(events, length_s, slide_s, min_accounts))
    rows = replace_days(alerts, table_path, "alert_date", days_between(from_day, to_day), backfill_version("backfill"))
    return rows.select(*ALERT_COLUMNS)


def start_coupon_alerts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        trigger: dict | None = None, length_s: int = DEFAULT_LENGTH_S,
                        slide_s: int = DEFAULT_SLIDE_S, min_accounts: int = DEFAULT_MIN_ACCOUNTS,
                        lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                        evidence_source: str | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start the coupon-alert job reading events from ``source``; evidence is
    read from the event table in ``evidence_source`` (default ``source``)."""
    events = read_table_stream(spark, source, "event_log", max_files_per_trigger)
    panes = device_pane_stream(events, slide_s, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        flagged = newly_flagged(spark, batch, table_path, stream_version(batch_id), length_s, slide_s, min_accounts)
        winners = suppress_alerts(flagged).select("alert_id", "mid", "ts").persist()
        try:
            span = winners.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
            if span.lo is None:
                return
            history = read_table(spark, evidence_source or source, "event_log").where(
                F.col("ts").between(span.lo - length_s * 1000, span.hi))
            _store(attach_evidence(winners, history, length_s, slide_s), table_path, stream_version(batch_id))
        finally:
            winners.unpersist()
            batch.unpersist()

    return start_pipeline(panes, write, checkpoint, trigger, "append", "coupon_alerts",
                          stateful=True, state_partitions=state_partitions)


def flush_open_windows(spark: SparkSession, source: str, table_path: str, watermark_ms: int | None,
                       final_batch_id: int, length_s: int = DEFAULT_LENGTH_S, slide_s: int = DEFAULT_SLIDE_S,
                       min_accounts: int = DEFAULT_MIN_ACCOUNTS) -> None:
    """At the end of a finite input, store the alerts of windows that end
    after those that the stream evaluated, at its last watermark at the
    latest. Only events from one window length before that time on are read."""
    events = read_table(spark, source, "event_log")
    closed = closed_until(spark, table_path)
    watermark_ms = None if closed is None or watermark_ms is None else min(closed, watermark_ms)
    if watermark_ms is not None:
        events = events.where(F.col("ts") >= F.lit(watermark_ms - length_s * 1000))
    pending = coupon_alerts(events, length_s, slide_s, min_accounts)
    if watermark_ms is not None:
        pending = pending.where(F.col("ts") > F.lit(watermark_ms))
    _store(pending, table_path, stream_version(final_batch_id))
