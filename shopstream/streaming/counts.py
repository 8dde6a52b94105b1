"""What happens to the rows that the active-device and order jobs receive.

Each row is counted once, on the UTC day of its arrival: as ``repeated`` (a further copy of a row), ``rejected`` (it can't
be stored), ``known`` (an earlier row has its key) or ``kept``. Losses in a stream show as rejected or known rows.

Rows may reach the stream in any order, so an earlier row can follow a later one with the same key. Each micro-batch
therefore stores changes: the new row is kept and the one kept before becomes known. Readers sum the changes. To tell
copies and keys, the job remembers a digest of every distinct row, by arrival day, and each key's first row, by the day
that belongs to the key. A batch reads only the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import utc_date_from_millis, wall_date
from shopstream.operators.decode import check_orders
from shopstream.sources.sinks import BATCH_COLUMN, stored_rows, stream_version, upsert_by_key
from shopstream.sources.tables import read_table_stream
from shopstream.streaming.runner import start_pipeline

COUNTS = ["received", "repeated", "rejected", "known", "kept"]
COUNTS_SCHEMA = "arrival_day date, " + ", ".join(f"{c} bigint" for c in COUNTS)
DIGESTS_SCHEMA = "arrival_day date, digest string"
FIRST_ROWS_SCHEMA = "key_day date, key string, at struct<arrival_ts:timestamp,seq:bigint,arrival_day:date>"
#: The input of each job.
INPUTS = {"daily_active": "startup_log", "orders": "order_info"}


def keyed_rows(rows: DataFrame, job: str) -> DataFrame:
    """Distinct rows with their number of copies ``n``, their key, and whether the job can store them (``valid``).

    An active device is known by its UTC day and device, an order by its id; all copies of an order have its creation day.
    """
    exact = [F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in rows.schema]
    marked = rows.withColumn("digest", F.md5(F.to_json(F.struct(*exact)))).withColumn(
        "arrival_day", F.to_date("arrival_ts"))
    if job == "daily_active":
        valid, key, key_day = F.col("mid").isNotNull(), F.col("mid"), utc_date_from_millis("ts")
    else:
        marked = check_orders(marked)
        valid, key, key_day = F.col("reason").isNull(), F.col("id"), wall_date("create_time")
    columns = [valid.alias("valid"), F.when(valid, key).alias("key"), F.when(valid, key_day).alias("key_day")]
    found = marked.select("digest", "arrival_day", "arrival_ts", "seq", *columns)
    return found.groupBy(*found.columns).agg(F.count("*").alias("n"))


def _days(rows: DataFrame, column: str) -> list:
    """The days that a micro-batch touches: a handful, as rows arrive soon after they are made."""
    return [row[0] for row in rows.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def _stored_before(spark: SparkSession, path: str, schema: str, version: str, column: str, days: list) -> DataFrame:
    return stored_rows(spark, path, schema).where(F.col(column).isin(days) & (F.col(BATCH_COLUMN) < F.lit(version)))


def store_batch_counts(batch: DataFrame, job: str, table_path: str, version: str) -> None:
    """Store what one micro-batch changes in the counts. A batch that is repeated replaces what it stored."""
    spark = batch.sparkSession
    digests, first_rows = f"{table_path}/digests", f"{table_path}/first_rows"
    rows = keyed_rows(batch, job).persist()
    seen = _stored_before(spark, digests, DIGESTS_SCHEMA, version, "arrival_day", _days(rows, "arrival_day"))
    seen = seen.select("arrival_day", "digest", F.lit(0).alias("new"))
    marked = rows.join(seen, ["arrival_day", "digest"], "left").fillna({"new": 1}).persist()
    try:
        accepted = marked.where("valid AND new = 1")
        firsts = accepted.groupBy("key_day", "key").agg(F.min(F.struct("arrival_ts", "seq", "arrival_day")).alias("at"))
        before = _stored_before(spark, first_rows, FIRST_ROWS_SCHEMA, version, "key_day", _days(accepted, "key_day"))
        before = before.join(firsts, ["key_day", "key"], "left_semi").groupBy("key_day", "key").agg(F.min("at").alias("old"))
        earlier = firsts.join(before, ["key_day", "key"], "left").where("old IS NULL OR at < old").persist()
        new_day, old_day = F.col("at.arrival_day").alias("arrival_day"), F.col("old.arrival_day").alias("arrival_day")
        kept = earlier.select(new_day, F.lit(1).alias("kept")).unionByName(
            earlier.where("old IS NOT NULL").select(old_day, F.lit(-1).alias("kept")))
        zero = F.lit(0)
        changes = marked.select("arrival_day", F.col("n").alias("received"), (F.col("n") - F.col("new")).alias("repeated"),
                                F.when(~F.col("valid"), F.col("new")).otherwise(0).alias("rejected"), zero.alias("kept"))
        changes = changes.unionByName(kept.select("arrival_day", *[zero.alias(c) for c in COUNTS[:3]], "kept"))
        totals = changes.groupBy("arrival_day").agg(*[F.sum(c).alias(c) for c in COUNTS if c != "known"])
        known = F.col("received") - F.col("repeated") - F.col("rejected") - F.col("kept")
        upsert_by_key(totals.withColumn("known", known).select("arrival_day", *COUNTS), f"{table_path}/counts", version)
        upsert_by_key(earlier.select("key_day", "key", "at"), first_rows, version, ["key_day"])
        upsert_by_key(marked.where("new = 1").select("arrival_day", "digest"), digests, version, ["arrival_day"])
        earlier.unpersist()
    finally:
        marked.unpersist()
        rows.unpersist()


def start_filter_counts(spark: SparkSession, source: str | DataFrame, job: str, table_path: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the rows of a job's topic: ``daily_active`` (startups) or ``orders`` (order headers)."""
    rows = read_table_stream(spark, source, INPUTS[job], max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store_batch_counts(batch, job, table_path, stream_version(batch_id))

    return start_pipeline(rows, write, checkpoint, trigger, "append", f"{job}_counts")


def read_filter_counts(spark: SparkSession, table_path: str, job: str) -> DataFrame:
    """Rows received, repeated, rejected, known and kept by a job, per UTC day of arrival."""
    changes = stored_rows(spark, f"{table_path}/counts", COUNTS_SCHEMA)
    totals = changes.groupBy("arrival_day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return totals.select(F.lit(job).alias("job"), "arrival_day", *COUNTS)
