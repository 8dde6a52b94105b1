"""Device sessions: launches and events of a device with no longer pause than a gap.

Rows of one device in the same slot of time, as long as the gap, always belong
to one session. So sessions are kept as slots: per device and slot the first and
last time and the numbers of rows, and apart from them the accounts. A busy
device has no more than one row for each slot, however many rows it sends.

Each micro-batch stores its rows, counts the slots that they touch anew from all
stored rows of that time, and replaces them. Sessions are joined from
neighbouring slots when the table is read. A late row, however late, can thus
extend a session or join two, and repeated rows, retries and restarts change
nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import utc_date_from_millis
from shopstream.operators.joins import splittable_join
from shopstream.sources.sinks import BATCH_COLUMN, read_upserted, stored_rows, stream_version, upsert_by_key
from shopstream.sources.tables import read_table_stream
from shopstream.streaming.runner import start_pipeline

DEFAULT_GAP_S = 1800
ROW_SCHEMA = "log string, seq bigint, mid string, ts bigint, slot bigint, uid string, slot_date date"
SLOT_SCHEMA = "mid string, slot bigint, start_ts bigint, end_ts bigint, startups bigint, events bigint, slot_date date"
ACCOUNT_SCHEMA = "mid string, slot bigint, uid string, slot_date date"


def device_rows(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of both logs that name a device, in one table."""
    fields = ["seq", "mid", "ts", "uid"]
    both = startups.select(F.lit("startup").alias("log"), *fields).unionByName(events.select(F.lit("event").alias("log"), *fields))
    return both.where(F.col("mid").isNotNull())


def with_slots(rows: DataFrame, gap_s: int) -> DataFrame:
    """Add the slot of each row and the UTC date on which the slot begins."""
    slot = F.floor(F.col("ts") / F.lit(gap_s * 1000))
    return rows.withColumn("slot", slot).withColumn("slot_date", utc_date_from_millis(F.col("slot") * F.lit(gap_s * 1000)))


def count_slots(rows: DataFrame) -> DataFrame:
    """Per device and slot its first and last time and the rows of each log, copies of a row counting once."""
    return rows.select("log", "seq", "mid", "ts", "slot", "slot_date").distinct().groupBy("mid", "slot", "slot_date").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count_if(F.col("log") == "startup").alias("startups"),
        F.count_if(F.col("log") == "event").alias("events"))


def join_slots(slots: DataFrame, accounts: DataFrame, gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """The sessions made of neighbouring slots, with their numbers of distinct accounts."""
    in_order = Window.partitionBy("mid").orderBy("slot")
    pause = F.col("start_ts") - F.lag("end_ts").over(in_order)
    opens = F.when(pause.isNull() | (pause > F.lit(gap_s * 1000)), F.col("start_ts"))
    marked = slots.withColumn("_opens", opens).withColumn("_session", F.last("_opens", ignorenulls=True).over(in_order))
    sessions = marked.groupBy("mid", "_session").agg(
        F.max("end_ts").alias("end_ts"), F.sum("startups").alias("startups"), F.sum("events").alias("events"))
    users = (accounts.select("mid", "slot", "uid").distinct().join(marked.select("mid", "slot", "_session"), ["mid", "slot"])
             .groupBy("mid", "_session").agg(F.count_distinct("uid").alias("accounts")))
    return sessions.join(users, ["mid", "_session"], "left").select(
        "mid", F.col("_session").alias("start_ts"), "end_ts", "startups", "events", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def start_device_sessions(spark: SparkSession, source: str | Mapping[str, DataFrame], table_path: str, checkpoint: str,
                          trigger: dict | None = None, gap_s: int = DEFAULT_GAP_S,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the session job reading startups and events from ``source``. All runs on a table must use one gap."""
    rows = device_rows(*(read_table_stream(spark, source, name, max_files_per_trigger) for name in ("startup_log", "event_log")))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        version = stream_version(batch_id)
        batch = with_slots(batch, gap_s).persist()
        try:
            upsert_by_key(batch, f"{table_path}/rows", version, ["slot_date"])
            named = batch.where(F.col("uid").isNotNull()).select("mid", "slot", "uid", "slot_date").distinct()
            upsert_by_key(named, f"{table_path}/accounts", version, ["slot_date"])
            # Stored rows are read for the time of this batch only: its days, and in them the files of its slots.
            span = batch.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
            near = F.col("slot").between(span.lo, span.hi) & F.col("slot_date").between(
                *(utc_date_from_millis(F.lit(slot * gap_s * 1000)) for slot in (span.lo, span.hi)))
            stored = stored_rows(spark, f"{table_path}/rows", ROW_SCHEMA).where(near & (F.col(BATCH_COLUMN) <= F.lit(version)))
            touched = batch.select(F.struct("mid", "slot").alias("_at")).distinct()
            again = splittable_join(stored.withColumn("_at", F.struct("mid", "slot")), touched, "_at", "left_semi")
            upsert_by_key(count_slots(again), f"{table_path}/slots", version, ["slot_date"])
        finally:
            batch.unpersist()

    return start_pipeline(rows, write, checkpoint, trigger, "append", "device_sessions")


def read_device_sessions(spark: SparkSession, table_path: str, gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """One row per session: ``mid, start_ts, end_ts, startups, events, accounts``."""
    slots = read_upserted(spark, f"{table_path}/slots", SLOT_SCHEMA, ["mid", "slot", "slot_date"], [])
    return join_slots(slots, stored_rows(spark, f"{table_path}/accounts", ACCOUNT_SCHEMA), gap_s)
