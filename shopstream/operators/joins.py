"""Joins that stay balanced when one key holds a large share of the rows.

A join on a key shuffles both sides on it, so every row of one key lands in
one task: a reseller account placing a third of all orders would make one
task do a third of the work. Adaptive execution splits such a partition at
run time, but only when both sides were shuffled for this very join. A side
that is already grouped by the key is not shuffled again, and then nothing is
split. :func:`splittable_join` makes sure that both sides are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``facts`` to ``dim`` on their common column ``key``, so that rows
    of a hot key can be split over tasks. ``how`` is 'left', 'inner',
    'left_semi' or 'left_anti'; the result equals the plain join.

    The join condition also names a hash of the key. It changes no match, but
    no earlier grouping on ``key`` alone covers it, so both sides get a
    shuffle of their own, and so does a later grouping on ``key``, which then
    combines partially first.
    """
    hashed = "_key_hash"
    return facts.withColumn(hashed, F.xxhash64(key)).join(
        dim.withColumn(hashed, F.xxhash64(key)), [key, hashed], how).drop(hashed)
