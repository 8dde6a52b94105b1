"""How often two items occur in the same groups, such as two products in the
purchases of the same accounts.

Building every pair of every group makes rows by the square of a group's
size, and one large group outweighs thousands of small ones. Here the items
are numbered and cut into blocks instead. A row holds what a group has of two
blocks, and a task adds the pairs of such rows to a table of fixed size, so
only finished counts leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import splittable_join

BLOCK_BITS = 8
BLOCK = 1 << BLOCK_BITS
PAIRS_AT_ONCE = 1 << 21


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values of a list column, and where each list starts and how long it is."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy().astype(np.int64), offsets[:-1], np.diff(offsets)


def _add_pairs(counts: np.ndarray, ones: pa.ListArray, others: pa.ListArray) -> None:
    """Count, for every row, each value of the one list with each of the other."""
    one, first, size = _lists(ones)
    other, start, times = _lists(others)
    ends = np.cumsum(size * times)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right")))
        left = one[first[at] : first[to - 1] + size[to - 1]]
        row = np.repeat(np.arange(at, to), size[at:to])
        repeats = times[row]
        right = np.arange(repeats.sum()) + np.repeat(start[row] - np.cumsum(repeats) + repeats, repeats)
        counts += np.bincount(np.repeat(left << BLOCK_BITS, repeats) + other[right], minlength=BLOCK * BLOCK)
        at = to


def _count_blocks(least: int):
    def found(key: tuple[int, int], counts: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(counts >= least)
        a, b = (key[0] << BLOCK_BITS) + (cells >> BLOCK_BITS), (key[1] << BLOCK_BITS) + (cells & (BLOCK - 1))
        pairs = a != b
        return pa.RecordBatch.from_arrays([pa.array(x[pairs]) for x in (a, b, counts[cells])], ["a", "b", "groups"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts = None, None
        for batch in batches:
            a, b = (batch[name].to_numpy() for name in ("block_a", "block_b"))
            edges = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(a)]):
                if start == end:
                    continue
                if key != (int(a[start]), int(b[start])):
                    if key:
                        yield found(key, counts)
                    key, counts = (int(a[start]), int(b[start])), np.zeros(BLOCK * BLOCK, np.int64)
                _add_pairs(counts, batch["items_a"].slice(start, end - start), batch["items_b"].slice(start, end - start))
        if key:
            yield found(key, counts)

    return run


def count_pairs(members: DataFrame, items: DataFrame, group: str, item: str, least: int = 1) -> DataFrame:
    """``a, b, groups``: the number of groups that hold both of two different
    items, from ``least`` (1 or more) on, once for each order of the two.

    ``members`` has distinct pairs of ``group`` and ``item``, without nulls.
    ``items`` gives each item that counts its ``number``, a long from
    ``monotonically_increasing_id`` that stays the same when read again; ``a``
    and ``b`` are such numbers.
    """
    blocks = (splittable_join(members.select(group, item), items.select(item, "number"), item, "inner")
              .groupBy(group, F.shiftright("number", BLOCK_BITS).alias("block"))
              .agg(F.collect_list(F.col("number").bitwiseAND(BLOCK - 1).cast("short")).alias("items")))
    a, b = (blocks.select(group, F.col("block").alias(f"block_{x}"), F.col("items").alias(f"items_{x}")) for x in "ab")
    both = splittable_join(a, b, group, "inner").where(F.col("block_a") <= F.col("block_b")).drop(group)
    counted = (both.repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b")
                   .mapInArrow(_count_blocks(least), "a long, b long, groups long"))
    # Within one block both orders are there already.
    orders = F.when(F.shiftright("a", BLOCK_BITS) == F.shiftright("b", BLOCK_BITS), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return counted.select(F.inline(orders), "groups")
