"""Starting and finishing Structured Streaming queries.

Every job writes through ``foreachBatch`` into tables whose writes are keyed
by the micro-batch id, so a batch replayed after a failure rewrites the same
files; together with the query checkpoint this gives exactly-once tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Stateful jobs keep their state in RocksDB: off the JVM heap, spilled to
# local disk and checkpointed incrementally, so state larger than memory
# (sliding windows hold one row per window and device) does not fail tasks.
STATEFUL_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The dashboard's cadence: a micro-batch every five seconds.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
# Process everything available now, in as many batches as the source limits
# allow, then stop; used for replays and tests.
AVAILABLE_NOW = {"availableNow": True}


def start_pipeline(df: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None = None, output_mode: str = "update",
                   query_name: str | None = None, stateful: bool = False,
                   state_partitions: int | None = None, idle_batches: bool = True) -> StreamingQuery:
    """Start ``df`` with ``process_batch`` called once per micro-batch.

    ``stateful`` jobs run with the RocksDB state store; the choice is kept in
    the checkpoint, so a job must keep it across restarts. ``state_partitions``
    sets the number of shuffle partitions, and so of state stores, for this
    query only (a query copies the session settings when it starts, and a
    restart keeps the count recorded in its checkpoint); by default the
    session's setting applies. Without ``idle_batches`` no micro-batch runs
    only because the watermark moved: old state then leaves with the next rows,
    which suits jobs that have nothing to emit for it.
    """
    spark = df.sparkSession
    if stateful:
        for key, value in STATEFUL_CONF.items():
            spark.conf.set(key, value)
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    if not idle_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return _start(df, process_batch, checkpoint, trigger, output_mode, query_name)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _start(df: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, output_mode: str, query_name: str | None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish and
    raise its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def last_watermark_ms(query: StreamingQuery) -> int | None:
    """The event-time watermark of the query's last progress, in epoch ms."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    parsed = dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    return int(parsed.timestamp() * 1000)
