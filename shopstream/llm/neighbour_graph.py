"""Approximate nearest neighbours by inner product: a neighbour graph from NN-descent, and greedy search in it.

Both use one step, a Spark join: every row meets the neighbours of the best neighbours that it has not looked behind
yet, and keeps the best of all. In NN-descent the rows are all vectors and the graph improves from step to step. In a
search the rows are the queries, the graph stays, and longer lists are kept. Vectors travel as two-byte numbers, each
with a scale of its own, so that near copies differ and one large vector doesn't blur the others; all that a search keeps
is scored in double precision with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.common import embeddings, map_arrow, stored, whole_groups
from shopstream.llm.cover_tree import matrix, usable

NEIGHBOURS = 24
DESCENT_STEPS = 5
DESCENT_WIDTH = 8  # neighbours that a row looks behind in a step
CELLS_EACH = 3  # cells that a vector is in, so that cells are linked
CELL_VECTORS = 3072
MOST_CELLS = 4096
BEAM = 400  # candidates that a search keeps
SEARCH_STEPS = 10
PARTS = 4
SEARCH_WIDTH = 40
LARGEST = 1e17  # sums of products of such components stay finite in single precision
STATE = "id long, code binary, near array<long>, score array<float>, seen array<boolean>"


def codes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of equally long codes, in single precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    rows = np.frombuffer(values, np.uint8)[ends[0] : ends[-1]].view(np.int16).reshape(len(column), -1)
    return rows[:, :-2] * np.ascontiguousarray(rows[:, -2:]).view(np.float32)


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def best(rows: np.ndarray, near: np.ndarray, score: np.ndarray, seen: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """The ``keep`` best different neighbours of each row, best first; what was seen stays seen."""
    order = np.lexsort((~seen, near, rows))
    rows, near, score, seen = rows[order], near[order], score[order], seen[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (near[1:] != near[:-1]))[: len(rows)]
    rows, near, score, seen = rows[new], near[new], score[new], seen[new]
    order = np.lexsort((near, -score, rows))
    rows = rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = order[rank < keep]
    return rows[rank < keep], near[order], score[order], seen[order]


def first_graph(coded: DataFrame, total: int) -> DataFrame:
    """Neighbours within cells: those vectors that have the same sampled pivot among their nearest."""
    cells = min(MOST_CELLS, -(-total * CELLS_EACH // CELL_VECTORS))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, 8 * cells / total + 0.001)
    sample = sorted(map(tuple, coded.where(share).limit(16 * MOST_CELLS).collect()))
    sample = sample or list(map(tuple, coded.limit(1).collect()))
    pivots = codes(pa.array([bytes(c) for _, c in sample[:: max(1, len(sample) // cells)]]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            nearest_cells = np.argsort(-(codes(batch["code"]) @ pivots.T), axis=1, kind="stable")[:, :CELLS_EACH]
            for cell in nearest_cells.T:
                yield {"cell": cell, "id": batch["id"], "code": batch["code"]}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in whole_groups(batches, "cell"):
            for cell in np.unique(table["cell"].to_numpy()):
                part = table.filter(pa.compute.equal(table["cell"], int(cell)))
                ids, vectors = part["id"].to_numpy(), codes(part["code"])
                for at in range(0, len(ids), CELL_VECTORS):  # a cell's rows look at one stretch of it, however large it is
                    own = slice(at, at + CELL_VECTORS)
                    scores = vectors[own] @ vectors[own].T
                    np.fill_diagonal(scores, -np.inf)
                    k = min(NEIGHBOURS, len(scores) - 1)
                    top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(scores), 0), np.int64)
                    sizes = np.full(len(scores), k)
                    yield {
                        "id": ids[own],
                        "code": part["code"].slice(at, CELL_VECTORS).combine_chunks(),
                        "near": lists(ids[own][top].ravel(), sizes, pa.int64()),
                        "score": lists(np.take_along_axis(scores, top, 1).ravel(), sizes, pa.float32()),
                        "seen": lists(np.zeros(top.size, bool), sizes, pa.bool_()),
                    }

    dealt = map_arrow(coded, deal, "cell int, id long, code binary")
    found = map_arrow(dealt.repartition("cell").sortWithinPartitions("cell"), compare, STATE)
    return merged(found.withColumn("node", F.lit(None).cast("long")), NEIGHBOURS)


def adjacency(graph: DataFrame, coded: DataFrame) -> DataFrame:
    """``node`` with the ids and codes of its neighbours and of up to NEIGHBOURS rows that it is a neighbour of.

    A node has up to PARTS rows, each with some of them, so that a batch of rows stays small.
    """
    there = graph.select(F.col("id").alias("node"), F.explode("near").alias("to"))
    order = Window.partitionBy("node").orderBy(F.xxhash64("node", "to"), "to")
    back = there.select(F.col("to").alias("node"), F.col("node").alias("to"))
    back = back.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")
    both = there.union(back).distinct().join(coded.toDF("to", "code"), "to")
    packed = both.groupBy("node", F.pmod(F.xxhash64("to"), F.lit(PARTS))).agg(F.collect_list(F.struct("to", "code")).alias("x"))
    return packed.select("node", F.col("x.to").alias("ids"), F.col("x.code").alias("codes"))


def merged(parts: DataFrame, keep: int) -> DataFrame:
    """One row per ``id`` with the best neighbours of all its rows. Those behind which it looked, ``node``, are seen."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in whole_groups(batches, "id"):
            table = table.combine_chunks()
            own, ids = np.unique(table["id"].to_numpy(), return_inverse=True)
            column = {k: table[k].combine_chunks() for k in ("near", "score", "seen", "code", "node")}
            sizes = pa.compute.list_value_length(column["near"]).to_numpy(zero_copy_only=False)
            old = pa.compute.is_valid(column["code"]).to_numpy(zero_copy_only=False)
            seen = np.zeros(int(sizes.sum()), bool)
            seen[np.repeat(old, sizes)] = column["seen"].flatten().to_numpy(zero_copy_only=False).astype(bool)
            rows, near = np.repeat(ids, sizes), column["near"].flatten().to_numpy(zero_copy_only=False)
            looked = ids[~old] , column["node"].filter(pa.array(~old)).to_numpy(zero_copy_only=False).astype(np.int64)
            behind = np.isin(_pair(rows, near), _pair(*looked))
            score = column["score"].flatten().to_numpy(zero_copy_only=False)
            rows, near, score, seen = best(rows, near, score, seen | behind, keep)
            sizes = np.bincount(rows, minlength=len(own))
            code = np.empty(len(own), object)
            code[ids[old]] = column["code"].filter(pa.array(old)).to_pylist()
            yield {"id": own, "code": code, "near": lists(near, sizes, pa.int64()), "score": lists(score, sizes, pa.float32()), "seen": lists(seen, sizes, pa.bool_())}

    return map_arrow(parts.repartition("id").sortWithinPartitions("id"), merge, STATE)


def step(state: DataFrame, near: DataFrame, width: int, keep: int) -> DataFrame:
    """Each row looks behind its ``width`` best neighbours not seen yet and keeps the ``keep`` best of all it knows."""

    def open_best(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["near"]).to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            ids, score = (batch[k].flatten().to_numpy(zero_copy_only=False) for k in ("near", "score"))
            seen = batch["seen"].flatten().to_numpy(zero_copy_only=False).astype(bool)
            unseen = np.flatnonzero(~seen)  # lists are in order of their scores
            rank = np.arange(len(unseen)) - np.searchsorted(rows[unseen], rows[unseen])
            chosen = unseen[rank < width]
            least = np.full(len(sizes), -np.inf, np.float32)
            full = sizes >= keep
            least[full] = score[np.cumsum(sizes)[full] - 1]
            code = np.array(batch["code"].to_pylist(), object)
            own = batch["id"].to_numpy()
            yield {"id": own[rows[chosen]], "node": ids[chosen], "code": code[rows[chosen]], "least": least[rows[chosen]]}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                sizes = pa.compute.list_value_length(batch["ids"]).to_numpy()
                rows = np.repeat(np.arange(len(sizes)), sizes)
                ids, own = batch["ids"].flatten().to_numpy(), batch["id"].to_numpy()
                query = codes(batch["code"])
                score = np.einsum("ij,ij->i", query[rows], codes(batch["codes"].flatten()))
                good = (score > batch["least"].to_numpy()[rows]) & (ids != own[rows])
                yield {"id": own, "node": batch["node"], "near": lists(ids[good], np.bincount(rows[good], minlength=len(own)), pa.int64()), "score": lists(score[good], np.bincount(rows[good], minlength=len(own)), pa.float32())}

    opened = map_arrow(state, open_best, "id long, node long, code binary, least float").join(near, "node")
    found = map_arrow(opened, look, "id long, node long, near array<long>, score array<float>")
    parts = state.withColumn("node", F.lit(None).cast("long")).unionByName(found, allowMissingColumns=True)
    return merged(parts, keep)


def _pair(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One number for a row of a batch and an id; equal pairs only by equal row and id for ids below 2 ** 40."""
    return rows.astype(np.int64) << 40 ^ ids


def encoded(vectors: DataFrame, largest: float) -> DataFrame:
    """``(id, code)``: components as shares of the vector's largest one, in two bytes each, and then their scale.

    Scales are smaller only where products would overflow.
    """
    factor = min(1.0, LARGEST / largest) if largest else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["vector"]).astype(np.float64)
                unit = np.abs(rows).max(axis=1, keepdims=True) / 32767
                shares, scales = np.rint(rows / unit).astype(np.int16), (unit * factor).astype(np.float32)
                code = np.concatenate([shares, scales.view(np.int16)], axis=1)
                yield {"id": batch["id"], "code": [row.tobytes() for row in code]}

    return map_arrow(vectors.select("id", "vector"), run, "id long, code binary")


def build_graph(coded: DataFrame) -> DataFrame:
    """The neighbour graph of all rows of ``(id, code)``, by NN-descent."""
    graph = stored(first_graph(coded, coded.count()), "graph")
    for _ in range(DESCENT_STEPS):
        graph = stored(step(graph, adjacency(graph, coded), DESCENT_WIDTH, NEIGHBOURS), "graph")
    return graph


def search(graph: DataFrame, coded: DataFrame, queries: DataFrame) -> DataFrame:
    """Greedy search for ``queries``, rows of the graph: ``id`` with its best candidates ``near``, best first."""
    near = stored(adjacency(graph, coded), "adjacency")
    state = stored(graph.join(queries, "id", "left_semi").withColumn("seen", F.transform("near", lambda x: F.lit(False))), "search")
    for _ in range(SEARCH_STEPS):
        state = stored(step(state, near, SEARCH_WIDTH, BEAM), "search")
    return state.select("id", "near")


def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Inner products of the vectors ``x`` and ``y`` in double precision."""
    for batch in batches:
        if batch.num_rows:
            x, y = (matrix(batch[k]).astype(np.float64) for k in ("x", "y"))
            yield {"id": batch["id"], "copies": batch["copies"], "score": np.einsum("ij,ij->i", x, y)}


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For the rows that ``is_query`` selects by ``vec_id``, the ``k`` other rows with the largest inner products.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller ``vec_id``; fewer rows if there are
    fewer candidates. Vectors that are null or zero or hold null or non-finite components take no part. Equal vectors
    are one node of the graph, and all of them are candidates. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    rows = rows.where(usable(F.col("vector")))
    # Of equal vectors no more than the k + 1 with the smallest ids can be among the nearest of any query.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("rank", rank).where(F.col("rank") <= k + 1)
    distinct = few.groupBy("vector").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    largest = distinct.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if largest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    coded = stored(encoded(distinct, largest), "codes")
    asked = rows.where(is_query(F.col("vec_id"))).join(distinct.select("vector", "id"), "vector")
    asked = stored(asked.select(F.col("vec_id").alias("query_id"), "id"), "queries")
    found = search(build_graph(coded), coded, asked.select("id").distinct())
    shortlist = found.select("id", F.explode(F.concat(F.array("id"), "near")).alias("to"))
    pairs = shortlist.join(distinct.select("id", F.col("vector").alias("x")), "id")
    pairs = pairs.join(distinct.select(F.col("id").alias("to"), F.col("vector").alias("y"), "copies"), "to")
    scored = map_arrow(pairs.select("id", "x", "y", "copies"), exact, "id long, copies array<long>, score double")
    scored = scored.select("id", "score", F.explode("copies").alias("vec_id"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    scored = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = asked.join(scored, "id").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("place")
    answers = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")


def nearest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest(embeddings(spark, data_dir), lambda vec_id: vec_id % 20 == 0)
