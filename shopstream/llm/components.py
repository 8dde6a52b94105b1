"""Connected components of links, inside one task and over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.common import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components along the links a-b. ``labels`` holds for each node the smallest node of its component."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of the links ``(a, b)``, of type long, the ``root`` of its component: ``(node, root)``.

    In each round a node moves to the neighbour with the smallest hash, itself included, and links move with their
    ends; links inside a node vanish. The number of nodes falls by a constant factor a round. Links may repeat, link
    a node with itself, or be none. Every round is written to the shared folder.
    """
    moves = []
    links = stored(links.where("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "near")
        least = F.min(F.struct(F.xxhash64("near").alias("order"), F.col("near").alias("id")))
        up = both.groupBy("node").agg(least.alias("x"))
        own = F.struct(F.xxhash64("node").alias("order"), F.col("node").alias("id"))
        up = stored(up.select("node", F.least(F.col("x"), own)["id"].alias("up")), "moves")
        moves.append(up)
        moved = links.join(up.toDF("a", "to_a"), "a").join(up.toDF("b", "to_b"), "b")
        links = stored(moved.where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.toDF("node", "root")
    found = moves[0].toDF("node", "root")
    for up in moves[1:]:
        further = up.toDF("root", "up")
        found = found.join(further, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return found
