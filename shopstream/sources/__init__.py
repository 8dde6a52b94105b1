"""Input schemas, readers and table sinks."""

from shopstream.sources.schemas import TABLE_SCHEMAS
from shopstream.sources.sinks import (
    archive_lines,
    latest_by_key,
    backfill_version,
    observe_counts,
    overwrite_partitions,
    read_upserted,
    replace_days,
    stream_version,
    upsert_by_key,
)
from shopstream.sources.tables import read_table, read_table_stream, table_path

__all__ = [
    "TABLE_SCHEMAS", "archive_lines", "backfill_version", "latest_by_key", "observe_counts", "overwrite_partitions",
    "stream_version", "read_table", "read_table_stream",
    "read_upserted", "replace_days", "table_path", "upsert_by_key",
]
