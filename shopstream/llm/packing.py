"""Best-fit packing of documents into training sequences by length patterns.

Only the histogram of piece lengths reaches the driver: at most one count for each length up to the sequence length.
There, patterns of a few lengths that fill a sequence are enumerated, non-negative least squares fits how often each
is used, the fit is rounded down, and best fit packs what is left. The plan names, for runs of pieces of one length,
their sequences and places, and Spark hands it out to the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, running_start, slices, stored
from shopstream.llm.word_encoder import word_encoder

MAX_PATTERN = 6
PATTERNS = 30_000
FIT_ROUNDS = 150


def enumerate_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of up to MAX_PATTERN lengths that fill a sequence exactly, as rows padded with 0.

    All but the last length of a pattern are drawn as often as they occur; the last is what fills the sequence, if
    any piece has that length.
    """
    size = len(counts) - 1
    draw = np.random.default_rng(0).choice(size + 1, (PATTERNS * 4, MAX_PATTERN - 1), p=counts / counts.sum())
    found = []
    for k in range(1, MAX_PATTERN):
        rest = size - draw[:, :k].sum(axis=1)
        fits = (rest > 0) & (counts[np.maximum(rest, 0)] > 0)
        pattern = np.zeros((fits.sum(), MAX_PATTERN), np.int64)
        pattern[:, :k], pattern[:, k] = draw[fits, :k], rest[fits]
        found.append(-np.sort(-pattern, axis=1))
    return np.unique(np.concatenate(found), axis=0)[::-1][: PATTERNS * MAX_PATTERN]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose use of each length comes near its count (multiplicative updates)."""
    used = (patterns > 0).astype(float)

    def gather(by_length: np.ndarray) -> np.ndarray:
        return (by_length[patterns] * used).sum(axis=1)

    repeats = np.full(len(patterns), counts.sum() / max(1, used.sum()))
    goal = gather(counts.astype(float))
    for _ in range(FIT_ROUNDS):
        use = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(counts))
        repeats *= goal / np.maximum(gather(use), 1e-9)
    return repeats


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack by best fit, longest first. Sequences with equal contents are handled as one, so work follows the lengths."""
    size = len(counts) - 1
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(content: tuple[int, ...], n: int) -> None:
        room = size - sum(content)
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append((content, n))

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                content, n, room = (), left, size
            each = min(room // length, left)
            use = min(n, left // each)
            put(content + (length,) * each, use)
            if content and n > use:
                put(content, n - use)
            left -= use * each
    return [x for group in open_by_room.values() for x in group]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats, which together use every piece of the histogram once."""
    left = counts.astype(np.int64).copy()
    full, left[-1], left[0] = int(left[-1]), 0, 0
    plan = [((len(counts) - 1,), full)] if full else []
    if left.any() and len(patterns := enumerate_patterns(left)):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            if not repeats[at]:
                break
            lengths, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            if n := min(int(repeats[at]), int((left[lengths] // times).min())):
                left[lengths] -= n * times
                plan.append((tuple(int(x) for x in np.repeat(lengths, times)), n))
    return plan + best_fit(left)


def seats(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns: length, first rank among pieces of that length, sequence of that piece, place in the sequence."""
    next_rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, n in plan:
        place = 0
        for length in lengths:
            rows.append((length, next_rank[length], sequence, place))
            next_rank[length] += n
            place += length
        sequence += n
    found = np.array(rows, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Cut each document's ids, its end id included, into pieces of ``size``; only the last may be shorter.

    ``part`` and ``nth`` number the pieces of one length: ``nth`` counts within the task, ``part`` is the task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part, seen = word_encoder(definition.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, 512):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part_ids = ids[at : at + 4 * size]
                    length = len(part_ids) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part_ids), part, seen[length]))
                    seen[length] += 1
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"), zip(*rows)))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), cut, schema)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` ids, gapless from 0. Only longer documents are cut.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text
    gives one piece with the end id alone. Repeated rows are packed each. Null ids are kept. Other columns are
    ignored. An empty table gives no rows.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, end_id, size), "pieces")
    by_part = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # a row for each length up to size
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(seats(plan_sequences(counts)))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = plan.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            column = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("length", "nth", "before")}
            rank = column["nth"] + column["before"]
            row = table[np.searchsorted(keys, column["length"] << 44 | rank, side="right") - 1]
            kept = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield kept | {"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 3]}

    before = running_start(by_part, "n", ["length"], "part").drop("n").withColumnRenamed("start", "before")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_arrow(pieces.join(before, ["length", "part"]), seat, schema)


def packed_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 ids."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
