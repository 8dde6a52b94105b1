"""Copies of shop tables kept from the database log: the users' history and the current rows of every table.

Both jobs store what each micro-batch brings, and readers put it in order by
change id and position. Changes can therefore arrive in any order and more than
once. :func:`compact_user_history` and :func:`compact_mirror` merge what piles up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.changes import row_changes, user_changes, user_versions
from shopstream.sources.sinks import BATCH_COLUMN, compact_partitions, stored_rows, stream_version, upsert_by_key
from shopstream.sources.tables import read_table_stream
from shopstream.streaming.runner import start_pipeline

USER_CHANGE_SCHEMA = ("id string, change_id bigint, pos int, op string, executed_at timestamp, login_name string, "
                      "user_level string, birthday string, gender string, part int")
MIRROR_SCHEMA = ("table_name string, id string, last struct<change_id:bigint,pos:int,op:string,executed_at:timestamp,image:string>, "
                 "changes bigint")
PARTS = 16


def start_user_history(spark: SparkSession, source: str | DataFrame, table_path: str, checkpoint: str, database: str = "shop",
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the user-history job reading change records from ``source``."""
    changes = read_table_stream(spark, source, "shop_changes", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = user_changes(batch, database).distinct()
        parted = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
        upsert_by_key(parted, table_path, stream_version(batch_id), ["part"])

    return start_pipeline(changes, write, checkpoint, trigger, "append", "user_history")


def compact_user_history(spark: SparkSession, table_path: str) -> None:
    """Merge the stored batches and drop copies of changes. Stop the job meanwhile."""
    compact_partitions(spark, table_path, USER_CHANGE_SCHEMA, "part", lambda rows: rows.drop(BATCH_COLUMN).distinct())


def read_user_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Every version of each user with the time it was valid; ``valid_to`` is null for the version that holds."""
    return user_versions(stored_rows(spark, table_path, USER_CHANGE_SCHEMA).drop("part", BATCH_COLUMN))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "id").agg(F.max("last").alias("last"), F.sum("changes").alias("changes"))


def start_mirror(spark: SparkSession, source: str | DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                 database: str = "shop", trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job that mirrors all tables of a database, one folder for each.

    A batch stores the latest change of each row that it touches and how many changes it brings. Records that an earlier
    batch had are left out, by their change ids: those stored in the range of ids of this batch are looked up."""
    changes = read_table_stream(spark, source, "shop_changes", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = stream_version(batch_id)
        rows = row_changes(batch, database).distinct().persist()
        try:
            span = rows.agg(F.min("change_id").alias("lo"), F.max("change_id").alias("hi")).first()
            if span.lo is None:
                return
            seen = stored_rows(spark, f"{table_path}-seen", "change_id bigint").where(
                F.col("change_id").between(span.lo, span.hi) & (F.col(BATCH_COLUMN) < F.lit(version)))
            new = rows.join(seen.select("change_id").distinct(), "change_id", "left_anti")
            usable = new.where(F.col("id").isNotNull()).select(
                "table_name", "id", F.struct("change_id", "pos", "op", "executed_at", "image").alias("last"), F.lit(1).alias("changes"))
            upsert_by_key(_merged(usable), table_path, version, ["table_name"])
            upsert_by_key(new.where(F.col("id").isNull()), rejects_path, version)
            upsert_by_key(rows.select("change_id").distinct(), f"{table_path}-seen", version)
        finally:
            rows.unpersist()

    return start_pipeline(changes, write, checkpoint, trigger, "append", "mirror")


def compact_mirror(spark: SparkSession, table_path: str) -> None:
    """Merge the stored batches of each mirrored table, so that each row is stored once. Stop the job meanwhile."""
    compact_partitions(spark, table_path, MIRROR_SCHEMA, "table_name", _merged_with_version)


def _merged_with_version(rows: DataFrame) -> DataFrame:
    return _merged(rows).select("table_name", "id", "last", "changes")


def read_mirror(spark: SparkSession, table_path: str, table: str | None = None) -> DataFrame:
    """The current rows of all mirrored tables, or of one: ``table_name, id, image, changed_at, changes``."""
    rows = stored_rows(spark, table_path, MIRROR_SCHEMA)
    if table is not None:
        rows = rows.where(F.col("table_name") == F.lit(table))
    return _merged(rows).where(F.col("last.op") != "DELETE").select(
        "table_name", "id", "last.image", F.col("last.executed_at").alias("changed_at"), "changes")
