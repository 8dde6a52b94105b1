"""Tasks of even size, however large a table is.

A grouping on nearly unique keys gains nothing from combining rows before the
shuffle, but each task then holds all rows of its part of the input. Dealing
the rows out first, to more tasks the more rows there are, bounds what a task
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import apply_job_conf

ROWS_PER_TASK = 250_000


def tasks_for(rows: int, at_least: int = 1) -> int:
    """How many tasks ``rows`` need."""
    return max(at_least, -(-rows // ROWS_PER_TASK))


def spread(table: DataFrame, *keys: str) -> DataFrame:
    """The rows of a stored table dealt out by ``keys``; a grouping that has
    them among its keys needs no other shuffle. The rows are counted first,
    which reads no column."""
    return table.repartition(tasks_for(table.count(), table.sparkSession.sparkContext.defaultParallelism), *keys)


def session_for(spark: SparkSession, rows: int) -> SparkSession:
    """A session with settings of its own, whose shuffles have enough tasks
    for ``rows``. It leaves those of ``spark`` alone, so it can serve one job
    of many that run at a time."""
    session = spark.newSession()
    apply_job_conf(session)
    session.conf.set("spark.sql.shuffle.partitions", str(tasks_for(rows, spark.sparkContext.defaultParallelism)))
    return session
