"""SimHash near-duplicates: exact pairs of close fingerprints from vantage-point trees.

Fingerprints at most ``most_bits`` apart agree, on one of several blocks of bits, up to a small radius. For each block
a vantage-point tree splits fingerprints by their distance on it to a vantage point. By the triangle inequality, a
fingerprint's partners lie in the branches whose bound is within the radius of its own distance, so it is looked up
only in the shards that its ball overlaps. In a shard, the tree goes on until few fingerprints are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, stored
from shopstream.llm.components import connected_components, join_labels

SEED = 42
SHARD_FINGERPRINTS = 8192
#: Fingerprints that the driver gets at most to place the vantage points that make shards.
SAMPLE = 1 << 18
LEAF = 256
CHUNK = 1 << 22  # comparisons at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over shingles of lower-cased words, repeats included; each bit is set if over half the hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of the whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield {"doc_id": batch["doc_id"], "fp": found.view(np.int64)}

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fp long")


def block_masks(most_bits: int) -> tuple[list[np.uint64], int]:
    """Blocks of bits, and the distance within which close fingerprints agree on at least one of them."""
    blocks = most_bits // 2 + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])], most_bits // blocks


def distance(values: np.ndarray, to: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ to) & mask).astype(np.int16)


def split_point(values: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves the values best; None if they are all alike on the block."""
    best = None
    for to in values[:: max(1, len(values) // 4)][:4]:
        counts = np.bincount(distance(values, to, mask))
        inside = np.cumsum(counts)[:-1]
        if len(inside):
            bound = int(np.abs(inside - len(values) / 2).argmin())
            spread = abs(int(inside[bound]) - len(values) / 2)
            if best is None or spread < best[0]:
                best = (spread, to, bound)
    return best and best[1:]


@dataclass
class Tree:
    """A node with its branches, or a leaf with the number of its shard."""

    shard: int = -1
    to: np.uint64 = np.uint64(0)
    bound: int = 0
    inner: Tree | None = None
    outer: Tree | None = None

    def route(self, values: np.ndarray, rows: np.ndarray, mask: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Shards with the rows that belong there (radius 0) or may have partners there."""
        if self.inner is None:
            yield self.shard, rows
        elif len(rows):
            d = distance(values[rows], self.to, mask)
            yield from self.inner.route(values, rows[d - radius <= self.bound], mask, radius)
            yield from self.outer.route(values, rows[d + radius > self.bound], mask, radius)


def build_tree(sample: np.ndarray, mask: np.uint64, leaf: float, shards: list[int]) -> Tree:
    """Split a sample until its parts stand for one shard each. ``shards`` counts the shards of all trees."""
    split = split_point(sample, mask) if len(sample) > leaf else None
    if split is None:
        shards[0] += 1
        return Tree(shard=shards[0] - 1)
    to, bound = split
    inside = distance(sample, to, mask) <= bound
    parts = [build_tree(part, mask, leaf, shards) for part in (sample[inside], sample[~inside])]
    return Tree(to=to, bound=bound, inner=parts[0], outer=parts[1])


def join_close(values: np.ndarray, items: np.ndarray, asked: np.ndarray, mask: np.uint64, radius: int, most_bits: int, labels: np.ndarray) -> np.ndarray:
    """Merge the components of all rows of ``items`` and ``asked`` that are close, by a vantage-point tree."""
    if not len(items) or not len(asked):
        return labels
    split = split_point(values[items], mask) if len(items) > LEAF else None
    if split is None:
        step = max(1, CHUNK // len(items))
        for at in range(0, len(asked), step):
            part = asked[at : at + step]
            near = np.bitwise_count(values[part][:, None] ^ values[items][None]) <= most_bits
            a, b = np.nonzero(near)
            labels = join_labels(labels, part[a], items[b])
        return labels
    to, bound = split
    d, e = distance(values[items], to, mask), distance(values[asked], to, mask)
    labels = join_close(values, items[d <= bound], asked[e - radius <= bound], mask, radius, most_bits, labels)
    return join_close(values, items[d > bound], asked[e + radius > bound], mask, radius, most_bits, labels)


def close_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` at most ``most_bits`` apart, without listing all pairs."""
    spark = distinct.sparkSession
    masks, radius = block_masks(most_bits)
    total = distinct.count()
    share = F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE / 2 / max(1, total))
    sample = np.array([r.fp for r in distinct.where(share).limit(SAMPLE).collect()], np.int64)
    sample.sort()
    np.random.default_rng(0).shuffle(sample)
    shards, leaf = [0], max(8, len(sample) * SHARD_FINGERPRINTS / max(1, total))
    trees = spark.sparkContext.broadcast([build_tree(sample.view(np.uint64), mask, leaf, shards) for mask in masks])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            rows = np.arange(len(values))
            for block, (mask, tree) in enumerate(zip(masks, trees.value)):
                own = dict(tree.route(values, rows, mask, 0))
                for shard, asked in tree.route(values, rows, mask, radius):
                    if len(asked):
                        home = own.get(shard, rows[:0])
                        guests = np.setdiff1d(asked, home, assume_unique=True)
                        sent = {"home": values[home].tobytes(), "guests": values[guests].tobytes()}
                        yield {k: [v] for k, v in {"block": block, "shard": shard, **sent}.items()}

    def search(table: pa.Table) -> pa.Table:
        mask = masks[table["block"][0].as_py()]
        home, guests = (np.frombuffer(b"".join(table[k].to_pylist()), np.uint64) for k in ("home", "guests"))
        values, rows = np.concatenate([home, guests]), np.arange(len(home) + len(guests))
        labels = join_close(values, rows[: len(home)], rows, mask, radius, most_bits, rows.copy())
        linked = labels != rows
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[labels[linked]]})

    dealt = map_arrow(distinct.select("fp"), deal, "block int, shard int, home binary, guests binary")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest ``doc_id`` reachable over close fingerprints.

    Null, empty and blank texts have fingerprint 0 and link like any other. Texts with fewer words than a shingle are
    one shingle. Rows with equal texts fall into one component, whatever their ids. Other columns are ignored. An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct, most_bits)).toDF("fp", "root")
    rooted = stored(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    first = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "first-documents")
    named = stored(rooted.join(first, "root").select("fp", "component_id"), "components")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over four-word shingles differ in at most 4 bits."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=4, most_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
