"""The device registry: one row per device ever seen, kept from the startup stream.

Each micro-batch stores a summary of its own startups per device. Summaries can
be merged in any order and more than once, so late startups, repeated
deliveries and retried batches leave the same registry. The table is split by a
hash of the device, and :func:`compact_registry` merges the summaries that pile
up. New devices of a day are answered from it without reading old logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import utc_date_from_millis
from shopstream.sources.sinks import backfill_version, compact_partitions, stored_rows, stream_version, upsert_by_key
from shopstream.sources.tables import read_table_stream
from shopstream.streaming.runner import start_pipeline

REGISTRY_SCHEMA = ("mid string, first struct<ts:bigint,seq:bigint,ch:string>, last struct<ts:bigint,seq:bigint,vs:string>, "
                   "days array<date>, part int")
#: Parts of the table, by a hash of the device.
PARTS = 16


def _merged(rows: DataFrame, days: Column) -> DataFrame:
    found = rows.groupBy("mid").agg(F.min("first").alias("first"), F.max("last").alias("last"), days.alias("days"))
    return found.withColumn("part", F.pmod(F.xxhash64("mid"), F.lit(PARTS)).cast("int"))


def summarise_startups(startups: DataFrame) -> DataFrame:
    """Per device its first and last startup and the UTC dates of all."""
    rows = startups.where(F.col("mid").isNotNull()).select(
        "mid", F.struct("ts", "seq", "ch").alias("first"), F.struct("ts", "seq", "vs").alias("last"),
        utc_date_from_millis("ts").alias("day"))
    return _merged(rows, F.collect_set("day"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per device from any number of them."""
    return _merged(summaries, F.array_distinct(F.flatten(F.collect_list("days"))))


def load_startup_archive(startups: DataFrame, table_path: str) -> None:
    """Take archived startups into the registry, before or after the stream has started."""
    upsert_by_key(summarise_startups(startups), table_path, backfill_version("archive"), ["part"])


def start_device_registry(spark: SparkSession, source: str | DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the registry job reading startups from ``source``."""
    startups = read_table_stream(spark, source, "startup_log", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            upsert_by_key(summarise_startups(batch), table_path, stream_version(batch_id), ["part"])

    return start_pipeline(startups, write, checkpoint, trigger, "append", "device_registry")


def compact_registry(spark: SparkSession, table_path: str) -> None:
    """Merge the stored summaries, so that each device is stored once. Stop the job meanwhile."""
    compact_partitions(spark, table_path, REGISTRY_SCHEMA, "part", merge_summaries)


def read_device_registry(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per device: its first and last startup, with the channel of the first and the app version of the last."""
    merged = merge_summaries(stored_rows(spark, table_path, REGISTRY_SCHEMA))
    return merged.select(
        "mid", F.col("first.ts").alias("first_ts"), utc_date_from_millis("first.ts").alias("first_day"),
        F.col("first.ch").alias("first_ch"), F.col("last.ts").alias("last_ts"), F.col("last.vs").alias("last_vs"),
        F.size("days").cast("long").alias("active_days"))


def new_devices_by_day(registry: DataFrame) -> DataFrame:
    """Devices per UTC date of their first startup ever."""
    return registry.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_devices"))
