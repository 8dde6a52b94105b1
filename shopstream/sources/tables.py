"""Batch and stream readers for the input tables.

A folder holds one Parquet dataset per input, named ``<table>.parquet``. The
same fixed schema is used for batch reads and for streams, so batch and
streaming jobs see identical columns.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, source: str | DataFrame | Mapping[str, DataFrame], name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its fixed schema.

    ``source`` is the folder holding ``<name>.parquet``, or a stream that is
    already open, such as a topic (:func:`shopstream.sources.topics.read_topic`),
    which is returned as it is; a job with several inputs takes open streams by
    table name. Normally the source is a folder of part files, and every new file becomes input of a later
    micro-batch. A table kept as one local Parquet file is read from its
    folder through a file-name filter instead, since a stream source needs a
    folder.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, Mapping):
        return source[name]
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(source)
    return reader.load(path)
