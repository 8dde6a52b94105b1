"""Token ids of a corpus as compressed shards: static range asymmetric numeral system (rANS) coding.

A shard holds whole documents in ascending ``doc_id`` order. All blocks of a shard share one frequency table and are
otherwise independent. In a block, ids are dealt to interleaved lanes, which numpy codes side by side. Checkpoints in
a block hold the lanes' states and the place in the stream, so its segments can be decoded in parallel; each segment
has a checksum of its ids.

Shards are rows of a Parquet dataset: ``part`` (position of the file in the order), ``shard`` (order in the part),
``first`` (ids of the part before the shard), ``n_ids``, ``doc_ids``, ``lengths``, ``frequencies`` and ``blocks``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, new_path, running_start, slices
from shopstream.llm.word_encoder import word_encoder

SCALE = 20  # frequencies of a table add up to 2 ** SCALE
LOW = np.uint64(1 << 31)  # lane states stay in [LOW, LOW << 32)
LANES = 2048
SEGMENT_STEPS = 128
BLOCK_IDS = 8 * LANES * SEGMENT_STEPS
SHARD_IDS = 1 << 21
SHARD_SCHEMA = (
    "part int, shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "frequencies binary, blocks array<binary>"
)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Frequencies of all ids up to the largest, scaled to 2 ** SCALE, at least 1 for every id that occurs."""
    counts = np.bincount(ids).astype(np.int64)
    present = counts > 0
    scaled = np.where(present, 1 + counts * ((1 << SCALE) - present.sum()) // counts.sum(), 0)
    scaled[scaled.argmax()] += (1 << SCALE) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Header (ids, segments), then for each segment its checksum and place in the stream, lane states, stream."""
    starts = np.cumsum(frequencies) - frequencies
    steps = range(0, len(ids), LANES)
    state = np.full(LANES, LOW, np.uint64)
    limit = frequencies << np.uint64(31 - SCALE + 32)
    words, states, places, written = [], [], [], 0
    for step in reversed(range(len(steps))):
        part = ids[steps[step] : steps[step] + LANES]
        x, f = state[: len(part)], frequencies[part]
        full = x >= limit[part]
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x = np.where(full, x >> np.uint64(32), x)
        high = x // f
        state[: len(part)] = (high << np.uint64(SCALE)) + (x - high * f) + starts[part]
        if step % SEGMENT_STEPS == 0:
            states.append(state.tobytes())
            places.append(written)
    size = LANES * SEGMENT_STEPS
    sums = [zlib.crc32(ids[at : at + size].astype("<u4").tobytes()) for at in range(0, len(ids), size)]
    header = [len(ids), len(sums), *sums, *(written - np.array(places[::-1], np.int64))]
    return b"".join([np.array(header, "<u4").tobytes(), *states[::-1], *(w.tobytes() for w in reversed(words))])


def segment_count(block: bytes) -> int:
    return int(np.frombuffer(block, "<u4", 2)[1])


def decoding_table(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum(frequencies) - frequencies
    return np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64)), frequencies, starts


def decode_segment(block: bytes, segment: int, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of one segment, read from its checkpoint on. Raises ValueError if they don't match the checksum."""
    symbols, frequencies, starts = table
    n, segments = map(int, np.frombuffer(block, "<u4", 2))
    sums, places = np.frombuffer(block, "<u4", 2 * segments, 8).reshape(2, -1)
    at = 8 + 8 * segments
    state = np.frombuffer(block, np.uint64, LANES, at + 8 * LANES * segment).copy()
    words = np.frombuffer(block, np.uint32, -1, at + 8 * LANES * segments)
    place, size = int(places[segment]), LANES * SEGMENT_STEPS
    out = np.empty(min(size, n - size * segment), np.uint32)
    for step in range(0, len(out), LANES):
        x = state[: len(out) - step]
        slot = x & np.uint64((1 << SCALE) - 1)
        out[step : step + LANES] = found = symbols[slot]
        x = frequencies[found] * (x >> np.uint64(SCALE)) + slot - starts[found]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << np.uint64(32)) | words[place : place + len(low)]
        place += len(low)
        state[: len(x)] = x
    if zlib.crc32(out.tobytes()) != sums[segment]:
        raise ValueError(f"segment {segment} is damaged: its ids do not match the checksum")
    return out


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Tokenize whole texts, end each document with ``end_id`` and write shards in ascending ``doc_id`` order.

    A null text counts as empty. A null ``doc_id`` comes first. Repeated ids and texts are all written. Other columns
    are ignored. An empty table gives a dataset without shards. A document longer than ``shard_ids`` has a shard of
    its own; others fill shards up to that number of ids.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part = word_encoder(definition.value), TaskContext.get().partitionId()
        shard, first, held, doc_ids, texts = 0, 0, 0, [], []

        def row() -> dict:
            ids = np.frombuffer(b"".join(texts), "<u4")
            table = frequency_table(ids)
            blocks = [encode_block(ids[at : at + BLOCK_IDS], table) for at in range(0, len(ids), BLOCK_IDS)]
            one = {"part": part, "shard": shard, "first": first, "n_ids": len(ids), "doc_ids": doc_ids, "blocks": blocks}
            one |= {"lengths": [len(t) // 4 for t in texts], "frequencies": zlib.compress(table.astype("<u4").tobytes(), 1)}
            return {name: [value] for name, value in one.items()}

        for batch in slices(batches, 512):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                size = len(ids) // 4 + 1
                if texts and held + size > shard_ids:
                    yield row()
                    shard, first, held, doc_ids, texts = shard + 1, first + held, 0, [], []
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += size
        if texts:
            yield row()

    # A range partition's number is its place in the order, so the rows need no further sorting.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )
    map_arrow(ordered.sortWithinPartitions("doc_id"), encode, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian uint32."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, 1):
            (row,) = batch.to_pylist()
            table = decoding_table(np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.uint64))
            ids = b"".join(decode_segment(b, k, table).tobytes() for b in row["blocks"] for k in range(segment_count(b)))
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield {
                "part": np.full(len(ends), row["part"], np.int32),
                "doc_id": row["doc_ids"],
                "place": starts + row["first"],
                "ids": [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
            }

    # One row per part: there are at most as many as shuffle partitions, so this is small to sum and to broadcast.
    parts = running_start(shards.groupBy("part").agg(F.sum("n_ids").alias("n")), "n", [], "part").drop("n")
    rows = map_arrow(shards, decode, "part int, doc_id long, place long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("place")).alias("start"), "ids")


def token_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards, read them back and describe each document's ids."""
    path = new_path(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(documents(spark, data_dir), path, tokenizer, end_id=2)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_shards(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
