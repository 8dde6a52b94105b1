"""Table sinks: idempotent upserts into Parquet and their readers.

Parquet has no upsert. A keyed table is therefore a dataset partitioned by an
optional date column and by ``batch_id``: each write replaces exactly the
partitions of its own batch (dynamic partition overwrite), so a retried
micro-batch rewrites the same files instead of adding copies. Readers merge
the versions per key with :func:`latest_by_key`. Where a catalog offers
``MERGE INTO`` that should be used instead; this layout needs nothing beyond
plain files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import to_date
from shopstream.operators.spread import spread
from shopstream.session import fresh_work_dir

BATCH_COLUMN = "batch_id"


def stream_version(batch_id: int) -> str:
    """Version label of a micro-batch; zero-padded so text order is batch order."""
    return f"s{int(batch_id):020d}"


def backfill_version(label: str) -> str:
    """Version label of a batch backfill; sorts before every stream batch."""
    return f"b{label}"


def refresh_version() -> str:
    """Version label of a correction of stored rows; sorts after every stream
    batch and every earlier correction."""
    return f"u{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"


def upsert_by_key(df: DataFrame, path: str, version: str, partition_by: Sequence[str] = ()) -> None:
    """Write one batch of rows as ``version`` of the table at ``path``.

    A repeated call with the same version replaces that version's partitions,
    so replays leave the table unchanged.
    """
    out = df.withColumn(BATCH_COLUMN, F.lit(version))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path))


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                  keep: str = "max") -> DataFrame:
    """One row per key: the row with the largest (or, with ``keep='min'``, the
    smallest) ``order_by`` tuple. The whole row wins, nulls included.

    Runs as a grouped ``max_by``/``min_by`` aggregation, which combines
    partially before the shuffle; hot keys therefore move one row per task,
    not all their versions.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if keep == "max" else F.min_by
    merged = df.groupBy(*keys).agg(pick(F.struct(*others), order).alias("_row"))
    return merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every stored version of every row of a table, with the columns of
    ``schema`` and the version. A table that nothing was written to yet, or
    that holds no row, is empty."""
    full = f"{schema}, {BATCH_COLUMN} string"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_upserted(spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                  order_by: Sequence[Column | str], keep: str = "max", where: Column | None = None,
                  even: bool = False) -> DataFrame:
    """Read a table written by :func:`upsert_by_key` and merge it per key.

    With ``keep='max'`` later versions win ties on ``order_by``; with
    ``keep='min'`` the choice among tied rows is free, as they are copies.
    ``where`` filters the stored rows before merging; on partition columns
    that belong to the key it prunes the scan. ``even`` counts the stored rows
    first and merges them in tasks of even size, for reads of a large table.
    """
    raw = stored_rows(spark, path, schema)
    if where is not None:
        raw = raw.where(where)
    if even:
        raw = spread(raw, *keys)
    order = [*order_by, F.col(BATCH_COLUMN)] if keep == "max" else list(order_by)
    merged = latest_by_key(raw, keys, order, keep)
    return merged.drop(BATCH_COLUMN)


def days_between(first_day, last_day) -> list[dt.date]:
    """The dates from ``first_day`` to ``last_day``, both included."""
    first, last = to_date(first_day), to_date(last_day)
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def _folder_text(value) -> str:
    """A partition value as Spark writes it in folder names."""
    return re.sub("[\x00-\x1f\"#%'*/:=?\\\\\x7f{\\[\\]^]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _replace_partition(rows: DataFrame, path: str, column: str, value, version: str) -> None:
    """Make ``rows`` of one partition the only version stored there."""
    (rows.where(F.col(column) == F.lit(value)).drop(column).withColumn(BATCH_COLUMN, F.lit(version))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BATCH_COLUMN).parquet(f"{path}/{column}={_folder_text(value)}"))


def _staged(df: DataFrame, folder: str, column: str) -> DataFrame:
    """Write rows once, a folder for each value of ``column``, and read them
    from there, so that each value is read without the others."""
    df.write.partitionBy(column).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def replace_days(df: DataFrame, path: str, date_column: str, days: Sequence[dt.date], version: str) -> DataFrame:
    """Make ``df`` the only stored version of ``days`` in a table partitioned
    by ``date_column``; a day without rows becomes empty and other days stay.

    Each day is one overwrite of its partition. The rows are computed once,
    into a folder for each day below the checkpoint folder, and returned from
    there.
    """
    rows = _staged(df.where(F.col(date_column).isin(list(days))), fresh_work_dir(df.sparkSession, "days"), date_column)
    for day in days:
        _replace_partition(rows, path, date_column, day, version)
    return rows


def compact_partitions(spark: SparkSession, path: str, schema: str, column: str,
                       merge: Callable[[DataFrame], DataFrame], where: Column | None = None) -> None:
    """Merge the stored versions of each partition of a table into one.

    ``column`` partitions the table, ``merge`` gives the rows that readers see
    from all stored ones, and ``where`` limits the partitions. Partitions with a
    single version are left alone, so a second run changes nothing.

    The merged rows are written aside and noted before any partition is
    replaced. If a run fails in between, the next one merges them again with
    what is stored, so nothing is lost, including rows stored since.
    """
    notes = f"{path.rstrip('/')}-compactions"
    runs = stored_rows(spark, notes, "folder string, done boolean").groupBy("folder").agg(F.bool_or("done").alias("done"))
    unfinished = [row.folder for row in runs.where(~F.col("done")).collect()]
    rows = stored_rows(spark, path, schema)
    for folder in unfinished:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(folder).select(*rows.columns))
    if where is not None:
        rows = rows.where(where)
    versions = rows.groupBy(column).agg(F.count_distinct(BATCH_COLUMN).alias("n"))
    if not unfinished:
        versions = versions.where(F.col("n") > 1)
    parts = [row[0] for row in versions.collect()]  # a row for each partition
    if parts:
        version, folder = backfill_version("compacted"), fresh_work_dir(spark, "compaction")
        merged = merge(rows.where(F.col(column).isin(parts))).drop(BATCH_COLUMN)
        aside = _staged(merged.withColumn(BATCH_COLUMN, F.lit(version)), folder, column)
        _note_compaction(spark, notes, [(folder, False)])
        for value in parts:
            _replace_partition(aside.drop(BATCH_COLUMN), path, column, value, version)
        unfinished.append(folder)
    if unfinished:
        _note_compaction(spark, notes, [(folder, True) for folder in unfinished])


def _note_compaction(spark: SparkSession, notes: str, rows: list[tuple[str, bool]]) -> None:
    upsert_by_key(spark.createDataFrame(rows, "folder string, done boolean"), notes, refresh_version())


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (a derived table
    recomputed for the partitions a batch touched)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def observe_counts(df: DataFrame, name: str) -> DataFrame:
    """Attach a row-count metric named ``name`` without an extra job."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def archive_lines(df: DataFrame, path: str, version: str, date_column: str = "log_date",
                  value_column: str = "value") -> None:
    """Keep raw lines in daily text folders, one file set per batch."""
    out = df.select(F.col(date_column), F.col(value_column)).withColumn(BATCH_COLUMN, F.lit(version))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column, BATCH_COLUMN).text(path))
