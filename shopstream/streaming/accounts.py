"""Active accounts over rolling windows, from one small stored summary for each hour.

A summary is a HyperLogLog sketch of the accounts that started the app in an hour. Sketches can be merged, and taking an
account in twice changes nothing, so late startups, repeated rows and retried batches are harmless. Any range of hours is
answered from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.time import MS_PER_HOUR
from shopstream.functions import utc_date_from_millis
from shopstream.sources.sinks import backfill_version, stored_rows, stream_version, upsert_by_key
from shopstream.sources.tables import read_table_stream
from shopstream.streaming.runner import start_pipeline

SKETCH_SCHEMA = "hour bigint, accounts binary, hour_date date"
#: 2 ** 14 registers estimate within about 1% (one standard error).
SKETCH_BITS = 14
DAY_HOURS = 24
WEEK_DAYS = 7


def sketch_accounts(startups: DataFrame) -> DataFrame:
    """A sketch of the distinct accounts of each hour, hours counted from the epoch."""
    named = startups.where(F.col("uid").isNotNull()).select(F.floor(F.col("ts") / F.lit(MS_PER_HOUR)).alias("hour"), "uid")
    sketches = named.groupBy("hour").agg(F.hll_sketch_agg("uid", F.lit(SKETCH_BITS)).alias("accounts"))
    return sketches.withColumn("hour_date", utc_date_from_millis(F.col("hour") * F.lit(MS_PER_HOUR)))


def load_account_archive(startups: DataFrame, table_path: str) -> None:
    """Take archived startups into the hourly summaries."""
    upsert_by_key(sketch_accounts(startups), table_path, backfill_version("archive"), ["hour_date"])


def start_account_summaries(spark: SparkSession, source: str | DataFrame, table_path: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job that keeps a summary for each hour, reading startups from ``source``."""
    startups = read_table_stream(spark, source, "startup_log", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(sketch_accounts(batch), table_path, stream_version(batch_id), ["hour_date"])

    return start_pipeline(startups, write, checkpoint, trigger, "append", "account_summaries")


def _rolling(sketches: DataFrame, copies: int, step: int) -> DataFrame:
    """Merge each hour's sketch with those 1 to ``copies - 1`` steps before it."""
    later = F.sequence(F.col("hour"), F.col("hour") + F.lit((copies - 1) * step), F.lit(step).cast("long"))
    spread = sketches.select(F.explode(later).alias("hour"), "accounts")
    return spread.groupBy("hour").agg(F.hll_union_agg("accounts").alias("accounts"))


def rolling_accounts(spark: SparkSession, table_path: str) -> DataFrame:
    """For every hour from the first to the last stored: estimates of the accounts active in the 24 hours and in the 7 days
    that end with it. A week is merged from seven days, so each sketch is copied 31 times instead of 192."""
    stored = stored_rows(spark, table_path, SKETCH_SCHEMA)
    days = _rolling(stored, DAY_HOURS, 1)
    weeks = _rolling(days, WEEK_DAYS, DAY_HOURS)
    span = stored.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).where("lo is not null")
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("hour"))

    def estimate(sketches: DataFrame, name: str) -> DataFrame:
        return sketches.select("hour", F.hll_sketch_estimate("accounts").alias(name))

    found = hours.join(estimate(days, "day_accounts"), "hour", "left").join(estimate(weeks, "week_accounts"), "hour", "left")
    return found.select(F.timestamp_millis(F.col("hour") * F.lit(MS_PER_HOUR)).alias("hour_start"),
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("day_accounts", "week_accounts")])
