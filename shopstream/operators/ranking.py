"""Ranking rows by a total order without gathering them in one task.

``row_number()`` over a window with no partition moves every row to a single
task. :func:`rank_rows` instead range-partitions the rows on the order, sorts
within each partition, numbers rows inside it and adds the row count of all
earlier partitions. Only one small row per partition (its count) is combined
centrally.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows from 1 by ``order``, which must be a total order (end it
    with a unique column). Distributed: no task holds more than its range.

    The numbered ranges are checkpointed in the shared folder. Range bounds
    come from a sample and partitions may be merged at run time, so row
    positions and partition sizes only fit together when both are read from
    the same stored rows.
    """
    checkpoint_root(df.sparkSession)
    part = F.spark_partition_id()
    positioned = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_pid", part)
                    .withColumn("_pos", F.monotonically_increasing_id()
                                - F.shiftleft(part.cast("long"), 33) + F.lit(1))
                    .checkpoint())
    counts = positioned.groupBy("_pid").agg(F.max("_pos").alias("_n"))
    # One row per partition: a bounded frame, so an unpartitioned running sum
    # over it is cheap.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    ranked = positioned.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("int")) \
        .drop("_pid", "_pos", "_offset")


def rows_of_ranks(df: DataFrame, score: str, ties: Sequence[Column], first: int, last: int,
                  rank_col: str = "rank", bins: int = 4096) -> DataFrame:
    """The rows with ranks ``first`` to ``last`` by ``score`` descending, then ``ties``, without ranking the others.

    Rows are counted in ``bins`` equal ranges of the score. The counts tell which ranges hold the wanted ranks and how many
    rows come before them; only the rows of those ranges are sorted, over many tasks if they are many. Scores must not be
    null, and the order must be total.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    lo, hi = rows.agg(F.min(score), F.max(score)).first()
    if lo is None:
        return rows.withColumn(rank_col, F.lit(0))
    width = (hi - lo) / bins or 1.0
    bin_ = F.floor((F.lit(hi) - F.col(score)) / F.lit(width))
    counts = sorted(rows.groupBy(bin_.alias("bin")).count().collect())  # at most one row for each range, and one more
    ends = list(accumulate(n for _, n in counts))
    from_, to = bisect_right(ends, first - 1), bisect_right(ends, last - 1)
    before = ends[from_ - 1] if from_ else 0
    inside = rows.where(bin_.isin([b for b, _ in counts[from_ : to + 1]]))
    ranked = rank_rows(inside, [F.desc(score), *ties], rank_col).withColumn(rank_col, (F.col(rank_col) + F.lit(before)).cast("int"))
    return ranked.where(F.col(rank_col).between(first, last))
