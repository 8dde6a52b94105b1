"""Embedding near-duplicates: exact pairs above a cosine threshold by dual traversal of cover trees.

Distinct vectors are dealt to shards by their nearest pivot, several for a crowded one, and each shard gets a cover
tree: nested levels of balls with halving radii. Two trees are traversed together, from the largest balls down. A pair
of balls whose centres are further apart than both radii and the threshold's distance holds no pair of near vectors and
is left out with all below it. Shards whose own balls are too far apart never meet.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import embeddings, map_arrow, stored
from shopstream.llm.components import connected_components, join_labels

#: Unrelated vectors are about 1.4 apart: larger balls would hold some of them and could hardly be told apart.
RADII = (0.5, 0.25, 0.125)
SHARD_VECTORS = 4096
#: Pivots that the driver gets at most; more vectors make larger shards.
MOST_PIVOTS = 4096
PAIRS_AT_ONCE = 1 << 18
#: For rounding of distances that are not small, in single precision; exact cosines decide.
SLACK = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as double rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all unit vectors of two sets. Small ones may be off by 0.001, so they serve for choices only."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, row by row. Taken from differences, they are right for near copies too."""
    return np.linalg.norm(a.astype(float) - b, axis=1)


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of its centre: centres are further than ``radius`` apart and cover all points."""
    centres, own = np.empty(0, np.int64), np.empty(len(points), np.int64)
    for at in range(0, len(points), 512):
        part = points[at : at + 512]
        if len(centres):
            d = far(part, points[centres])
            nearest = d.argmin(axis=1)
            own[at : at + 512] = np.where(d[np.arange(len(part)), nearest] <= radius, centres[nearest], -1)
        else:
            own[at : at + 512] = -1
        inside = far(part, part)
        new = []
        for i in np.flatnonzero(own[at : at + 512] < 0):
            if own[at + i] < 0:
                free = (own[at : at + 512] < 0) & (inside[i] <= radius)
                free[i] = True
                own[at : at + 512][free] = at + i
                new.append(at + i)
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return own


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """An order of the points, and for each level the balls' starts in that order, centres (places) and radii."""
    order, starts, levels = np.arange(len(points)), np.array([0]), []
    for radius in RADII:
        ends = np.append(starts[1:], len(points))
        centre = order.copy()
        for a, b in zip(starts, ends):
            if b - a > 1:
                own = cover(points[order[a:b]], radius)
                by_centre = np.argsort(own, kind="stable")
                centre[a:b] = order[a:b][own[by_centre]]
                order[a:b] = order[a:b][by_centre]
        starts = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
        place = np.empty(len(points), np.int64)
        place[order] = np.arange(len(points))
        levels.append((starts, place[centre[starts]], np.maximum.reduceat(apart(points[order], points[centre]), starts)))
    return order, levels


def expand(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs below the pairs ``a, b``: node i of either side has the children ``first[i]`` to ``first[i + 1]``."""
    size_b = first_b[b + 1] - first_b[b]
    sizes = (first_a[a + 1] - first_a[a]) * size_b
    ends = np.cumsum(sizes)
    for at in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        nth = np.arange(at, min(at + PAIRS_AT_ONCE, int(ends[-1])))
        pair = np.searchsorted(ends, nth, side="right")
        inside = nth - (ends - sizes)[pair]
        yield first_a[a[pair]] + inside // size_b[pair], first_b[b[pair]] + inside % size_b[pair]


def by_radius(radii: np.ndarray) -> list[np.ndarray]:
    """The balls in groups of similar radii, single points first; groups without balls are left out."""
    group = np.digitize(radii, (SLACK, 0.125, 0.25), right=True)
    return [np.flatnonzero(group == g) for g in np.unique(group)]


def near_pairs(x: dict, y: dict, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two trees of all pairs of vectors with at least this cosine."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    exact = [v["vectors"].astype(float) for v in (x, y)]
    norms = [np.sqrt((v * v).sum(axis=1)) for v in exact]

    def below(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        last = level == len(RADII)
        starts = [np.append(t["levels"][level - 1][0], len(t["unit"])) for t in (x, y)]
        if not last:
            starts = [np.searchsorted(t["levels"][level][0], s) for t, s in zip((x, y), starts)]
        for u, v in expand(a, b, *starts):
            if last:
                dots = np.einsum("ij,ij->i", exact[0][u], exact[1][v])
                near = dots / (norms[0][u] * norms[1][v]) >= cosine
                yield u[near], v[near]
            else:
                (_, cu, ru), (_, cv, rv) = x["levels"][level], y["levels"][level]
                dots = np.einsum("ij,ij->i", x["unit"][cu[u]], y["unit"][cv[v]])
                near = np.sqrt(np.maximum(0, 2 - 2 * dots)) <= ru[u] + rv[v] + reach
                yield from below(level + 1, u[near], v[near])

    (_, cu, ru), (_, cv, rv) = x["levels"][0], y["levels"][0]
    # The largest balls: every pair of centres, as matrix products. Balls of similar radii are compared together, since
    # one bound does for all of them; most balls are single points.
    for rows in by_radius(ru):
        for columns in by_radius(rv):
            others = y["unit"][cv[columns]].T
            for at in range(0, len(rows), 1024):
                part = rows[at : at + 1024]
                bound = 1 - (ru[part].max() + rv[columns].max() + reach) ** 2 / 2 - SLACK
                hit = np.flatnonzero(x["unit"][cu[part]] @ others >= bound)
                a, b = part[hit // len(columns)], columns[hit % len(columns)]
                dots = np.einsum("ij,ij->i", x["unit"][cu[a]], y["unit"][cv[b]])
                near = np.sqrt(np.maximum(0, 2 - 2 * dots)) <= ru[a] + rv[b] + reach
                yield from below(1, a[near], b[near])


def links_between(x: dict, y: dict, cosine: float, same: bool) -> dict:
    """For every vector with links between two trees, or within one: its ``id``, a ``root``, and weighted links ``n``."""
    ids = x["ids"] if same else np.concatenate([x["ids"], y["ids"]])
    weights = x["weights"] if same else np.concatenate([x["weights"], y["weights"]])
    labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for a, b in near_pairs(x, y, cosine):
        if same:
            a, b = a[a != b], b[a != b]
        else:
            b = b + len(x["ids"])
            np.add.at(links, b, weights[a])
        np.add.at(links, a, weights[b])
        labels = join_labels(labels, a, b)
    linked = links > 0
    return {"id": ids[linked], "root": ids[labels[linked]], "n": links[linked]}


def near_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """``(id, root, n)`` from ``(id, vector, weight)``: pairs id-root connect all near vectors, n add up to links."""
    spark = distinct.sparkSession
    total = distinct.count()
    pivots = min(MOST_PIVOTS, -(-total // SHARD_VECTORS))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, 8 * pivots / max(1, total) + 0.001)
    sample = sorted(map(tuple, distinct.where(share).select("id", "vector").limit(16 * MOST_PIVOTS).collect()))
    sample = sample or [tuple(r) for r in distinct.select("id", "vector").limit(1).collect()]
    if not sample:
        return spark.createDataFrame([], "id long, root long, n long")
    centres = spark.sparkContext.broadcast(unit(np.array([v for _, v in sample[:: max(1, len(sample) // pivots)]], float)))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"pivot": (unit(matrix(batch["vector"])) @ centres.value.T).argmax(axis=1)}

    # A pivot with many vectors, such as a large group of near copies, gets several shards.
    most = max(2 * SHARD_VECTORS, 2 * total // pivots)
    sizes = dict(map_arrow(distinct.select("vector"), nearest, "pivot int").groupBy("pivot").count().collect())
    shards = np.array([-(-sizes.get(k, 1) // most) for k in range(len(centres.value))])
    first, pivot_of = np.cumsum(shards) - shards, np.repeat(np.arange(len(shards)), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            [near] = nearest([batch])
            pivot, part = near["pivot"], batch["part"].to_numpy()
            yield {"shard": first[pivot] + part % shards[pivot], **{k: batch[k] for k in ("id", "vector", "weight")}}

    def grow(table: pa.Table) -> pa.Table:
        vectors = matrix(table["vector"])
        order, levels = build_tree(unit(vectors))
        tree = {"vectors": vectors[order].astype(np.float32), "levels": levels}
        tree |= {k: table[name].to_numpy()[order] for k, name in (("ids", "id"), ("weights", "weight"))}
        pivot = centres.value[pivot_of[table["shard"][0].as_py()]]
        radius = float(apart(unit(vectors), pivot[None]).max())
        return pa.table({"shard": table["shard"][:1], "radius": [radius], "tree": [pickle.dumps(tree)]})

    parts = distinct.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    dealt = map_arrow(parts, deal, "shard int, id long, vector array<float>, weight long")
    trees = stored(dealt.groupBy("shard").applyInArrow(grow, "shard int, radius double, tree binary"), "cover-trees")
    radii = dict(trees.select("shard", "radius").collect())  # at most a few for each pivot
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    between = far(centres.value, centres.value)
    meet = [(a, b) for a in radii for b in radii if a <= b and between[pivot_of[a], pivot_of[b]] <= radii[a] + radii[b] + reach]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = pickle.loads(row["x"]), pickle.loads(row["y"])
                for tree in (x, y):
                    tree["unit"] = unit(tree["vectors"].astype(float))
                yield links_between(x, y, cosine, row["a"] == row["b"])

    pairs = spark.createDataFrame(meet, "a int, b int")
    both = pairs.join(trees.select(F.col("shard").alias("a"), F.col("tree").alias("x")), "a")
    both = both.join(trees.select(F.col("shard").alias("b"), F.col("tree").alias("y")), "b")
    spread = both.repartition(max(1, min(len(meet), 8 * pivots)), "a", "b")
    return map_arrow(spread, compare, "id long, root long, n long")


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row: its links and the smallest ``vec_id`` reachable over links.

    Vectors that are null or zero or hold null or non-finite components link with nothing. Equal vectors are compared
    once and link with each other. All other vectors must have one length. Other columns are ignored. An empty table
    gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    good = rows.where(usable(F.col("vector")))
    counted = good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    distinct = stored(counted.select("id", "vector", "weight"), "distinct-vectors")
    found = stored(near_links(distinct, cosine), "near-vectors")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF("id", "root")
    rooted = distinct.join(links, "id", "left").join(roots, "id", "left")
    n_links = (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    rooted = stored(rooted.select("id", "vector", n_links, F.coalesce("root", "id").alias("root")), "rooted-vectors")
    least = stored(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "least-vectors")
    named = stored(rooted.join(least, "root").select("vector", "n_links", "component_id"), "named-vectors")
    joined = good.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return joined.union(alone)


def near_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95 and keep one of each group."""
    found = near_vectors(embeddings(spark, data_dir), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
