"""Small fixed frames that results are aligned to (hours of a day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hour_frame(spark: SparkSession, name: str = "hour") -> DataFrame:
    """The 24 two-digit hour labels '00'-'23' as one column."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias(name))


def fill_hours(spark: SparkSession, hourly: DataFrame, hour_col: str, value_cols: list[str],
               zero=0) -> DataFrame:
    """Expand a sparse hourly series to all 24 hours, missing values as zero.

    The series has at most 24 rows, so it is broadcast to the hour frame.
    """
    joined = hour_frame(spark, hour_col).join(F.broadcast(hourly), hour_col, "left")
    return joined.select(hour_col, *[F.coalesce(F.col(c), F.lit(zero)).alias(c) for c in value_cols])
