"""Counting the groups that two items share, against counting every pair."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from shopstream.operators.pairs import BLOCK, count_pairs


def test_counts_pairs_within_and_across_blocks(spark):
    rng = random.Random(5)
    items = range(2 * BLOCK + 50)
    groups = {f"g{n}": rng.sample(items, size) for n, size in enumerate([len(items), 300, 40, 40, 7, 2, 1, 1])}
    members = spark.createDataFrame([(g, f"i{x}") for g, held in groups.items() for x in held], "g string, i string")
    numbers = members.select("i").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    names = {row.number: row.i for row in numbers.collect()}
    expected = Counter(pair for held in groups.values() for pair in itertools.permutations([f"i{x}" for x in held], 2))
    for least in (1, 3):
        found = [((names[r.a], names[r.b]), r.groups) for r in count_pairs(members, numbers, "g", "i", least).collect()]
        assert len(found) == len(dict(found))
        assert dict(found) == {pair: n for pair, n in expected.items() if n >= least}
