"""Removal of long passages that occur more than once anywhere in a corpus, exact to the byte.

A passage is a string of ``size`` bytes. Each passage has an anchor: its short substring with the smallest hash. Equal
passages have equal anchors at equal places, so only passages whose anchor occurs again can occur again; all others are
left out early. Passages with the same anchor lie in one stretch of text. Where a whole stretch occurs again, so do all
its passages, and one copy stands for all. An anchor that many different stretches share, such as a common line, is
replaced by longer ones, which tell them apart. What is left is sorted by suffixes, which brings equal passages together.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, slices, stored, whole_groups
from shopstream.llm.suffixes import sorted_suffixes

#: Long anchors are seldom shared by passages that differ.
ANCHOR_BYTES = 128
#: Different stretches with the same anchor that are compared in one task, at most.
CROWD = 500
BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (BASE, inverse))


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every string of ``size`` bytes, equal for equal strings wherever they are."""
    powers, inverses = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])
    found = (sums[size:] - sums[:-size]) * inverses[: len(data) - size + 1]
    found = (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, values[-1])).reshape(-1, width)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], np.minimum.accumulate(rows, axis=1).ravel()[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, size: int, anchor_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first passage and number of passages of each stretch.

    The anchor of a passage is chosen by the upper half of its hash; the first of equals is taken.
    """
    hashes = string_hashes(data, anchor_bytes)
    keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_least(keys, size - anchor_bytes + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashes[place[starts]], starts, np.diff(np.append(starts, len(place)))


def find_stretches(pieces: DataFrame, size: int, anchor_bytes: int) -> DataFrame:
    """A row per stretch of ``doc_id, start, piece``: ``doc_id, anchor, context`` (hash of its bytes), ``start, passages``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, 256):
            out = {k: [] for k in ("doc_id", "anchor", "context", "start", "passages")}
            for doc_id, first, raw in zip(*(batch[k].to_pylist() for k in ("doc_id", "start", "piece"))):
                if len(raw) >= size:
                    anchor, start, n = stretches(np.frombuffer(raw, np.uint8), size, anchor_bytes)
                    out["doc_id"] += [doc_id] * len(start)
                    out["anchor"] += anchor.view(np.int64).tolist()
                    out["start"] += (start + first).tolist()
                    out["passages"] += n.tolist()
                    for a, b in zip(start.tolist(), (start + n + size - 1).tolist()):
                        out["context"].append(int.from_bytes(hashlib.blake2b(raw[a:b], digest_size=8).digest(), "little", signed=True))
            yield out

    schema = "doc_id long, anchor long, context long, start int, passages int"
    return map_arrow(pieces.select("doc_id", "start", "piece"), run, schema)


def repeated_starts(pieces: list[bytes], size: int) -> np.ndarray:
    """For every place of the joined pieces whether the string of ``size`` bytes there starts again at another place.

    Strings that cross the end of a piece don't count. Strings whose hash occurs once can't occur again; the bytes of all
    others are sorted by suffixes, which makes equal strings neighbours.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    again, likely = np.zeros(len(data), bool), np.ones(len(data), bool)
    for end in np.cumsum([len(p) for p in pieces]).tolist():
        likely[end - size + 1 : end] = False
    starts = np.flatnonzero(likely)
    _, which, times = np.unique(string_hashes(data, size)[starts], return_inverse=True, return_counts=True)
    likely[starts[times[which] == 1]] = False
    starts = np.flatnonzero(likely)
    if not len(starts):
        return again
    change = np.zeros(len(data) + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]))
    left = data[kept].tobytes()
    order = np.array(sorted_suffixes(left))
    order = order[likely[kept[order]]]
    places = order.tolist()
    same = np.array([left[x : x + size] == left[y : y + size] for x, y in zip(places, places[1:])], bool)
    again[kept[order]] = np.append(same, False) | np.append(False, same)
    return again


def compare_passages(pieces: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, passages``: runs of passages that occur again among stretches with the same anchor."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in whole_groups(batches, "anchor"):
            anchors, doc_ids, starts = (table[k].to_numpy() for k in ("anchor", "doc_id", "start"))
            pieces = table["piece"].to_pylist()
            out = {k: [] for k in ("doc_id", "start", "passages")}
            edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])).tolist()
            for a, b in zip(edges, edges[1:]):
                again = repeated_starts(pieces[a:b], size)
                # A piece ends with places that start no passage, so runs don't go on into the next piece.
                change = np.flatnonzero(np.diff(again, prepend=False, append=False))
                begin, end = change[::2], change[1::2]
                offsets = np.cumsum([0, *map(len, pieces[a:b])])
                piece = np.searchsorted(offsets, begin, side="right") - 1
                out["doc_id"].append(doc_ids[a:b][piece])
                out["start"].append(starts[a:b][piece] + begin - offsets[piece])
                out["passages"].append(end - begin)
            yield {k: np.concatenate(v) for k, v in out.items()}

    return map_arrow(pieces.repartition("anchor").sortWithinPartitions("anchor"), match, "doc_id long, start int, passages int")


def join_counts(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a stored table whose keys are in ``counts``, with ``times``, the number of rows that have them.

    Keys of over a thousandth of all rows, fewer than a thousand, are sent to the rows. Only the others are dealt out by
    their keys, so that no task gets all rows of a frequent one.
    """
    bound = rows.count() // 1000
    frequent = F.broadcast(counts.where(F.col("times") > bound))
    others = rows.join(frequent, keys, "left_anti").join(counts.where(F.col("times") <= bound), keys)
    return rows.join(frequent, keys).unionByName(others)


def group_stretches(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur again as a whole, and the bytes of those that may share passages with different ones.

    The latter, ``anchor, doc_id, start, piece``, have to be compared with those that have the same ``anchor``, which are
    ``CROWD`` at most. Where there are more, their passages get longer anchors, in the end the passages themselves, which
    only equal ones share. Of equal stretches one is compared.
    """
    whole, single = [], []
    texts = docs.select("doc_id", F.lit(0).alias("start"), F.col("text").cast("binary").alias("piece"))
    for anchor_bytes in (ANCHOR_BYTES, size - (size - ANCHOR_BYTES) // 16, size):
        found = stored(find_stretches(texts, size, anchor_bytes), "stretches")
        one = F.min(F.struct("doc_id", "start", "passages")).alias("one")
        contexts = stored(found.groupBy("anchor", "context").agg(F.count("*").alias("times"), one), "contexts")
        whole.append(join_counts(found, contexts.where("times > 1").drop("one"), ["anchor", "context"]))
        shared = stored(contexts.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "anchors")
        copies = join_counts(contexts.select("anchor", "one.*"), shared, ["anchor"])
        # Stretches of one text start at different passages, so each lies in one piece of it.
        inside = f"c.doc_id = t.doc_id AND c.start BETWEEN t.start AND t.start + length(piece) - {size}"
        cut = f"substring(piece, c.start - t.start + 1, passages + {size - 1}) AS piece"
        pieces = texts.alias("t").join(copies.alias("c").hint("merge"), F.expr(inside))
        pieces = stored(pieces.selectExpr("anchor", "times", "c.doc_id", "c.start", cut), "pieces")
        crowded = (F.col("times") > CROWD) & F.lit(anchor_bytes < size)
        single.append(pieces.where(~crowded))
        if shared.where(crowded).isEmpty():
            break
        texts = pieces.where(crowded).select("doc_id", "start", "piece")
    return functools.reduce(DataFrame.unionByName, whole), functools.reduce(DataFrame.unionByName, single)


def remove_repeated(docs: DataFrame, size: int = 400) -> DataFrame:
    """Remove every byte of a passage of ``size`` bytes that also starts anywhere else, in any document or the same.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, the remaining bytes. Texts count as UTF-8 bytes, null as
    empty; passages don't cross documents; overlapping ones count. ``doc_id`` must be unique and not null. Texts
    shorter than a passage stay whole. Other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    whole, single = group_stretches(docs, size)
    passages = compare_passages(single, size)
    parts = whole.select("doc_id", "start", "passages").union(passages)
    parts = stored(parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages")).alias("parts")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, 256):
            out = {k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
            for doc_id, text, repeats in zip(*(batch[k].to_pylist() for k in ("doc_id", "text", "parts"))):
                raw = text.encode("utf-8", "replace")
                change = np.zeros(len(raw) + 1, np.int64)
                for p in repeats or []:
                    change[p["start"]] += 1
                    change[p["start"] + p["passages"] + size - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                out["doc_id"].append(doc_id)
                out["n_bytes"].append(len(raw))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()))
                out["kept"].append(np.frombuffer(raw, np.uint8)[~gone].tobytes() if repeats else raw)
            yield out

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_arrow(docs.join(parts, "doc_id", "left"), cut, schema)


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 400 bytes from all documents."""
    found = remove_repeated(documents(spark, data_dir), 400).withColumn("kept_sha256", F.sha2("kept", 256))
    # A cut may fall inside a character, whose remaining bytes are then shown by a replacement character.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
