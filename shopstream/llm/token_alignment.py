"""Alignment of the tokens of two tokenizers, with corpus-wide counts of the token pairs that end together.

Both tokenizers cut a text into tokens that cover all its bytes. Where tokens of both end at one byte, they are linked,
and the text up to there forms a group. A first pass tokenizes the texts and stores the ids. Their distinct linked pairs
get a minimal perfect hash, which makes a dense vector of counts; each task adds up one vector, and a tree of tasks adds
up the vectors. A second pass aligns the stored ids again and looks up each link's count.

Of two linked tokens one ends with all bytes of the other. So distinct pairs are no more than the bytes of both
vocabularies together, however large the corpus is, and hash and counts are small enough for the driver and for a
broadcast.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopstream.llm.common import documents, map_arrow, sized_slices, stored
from shopstream.llm.minimal_hash import MinimalHash
from shopstream.llm.word_encoder import WordEncoder

TEXT_BYTES = 1 << 19
ID_BYTES = 1 << 19
#: Words whose ids a worker remembers; it holds two vocabularies besides.
CACHED_WORDS = 100_000
#: Vectors of counts that one task adds up at a time.
FAN_IN = 16


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level tokenizer of the ``tokenizers`` library; special tokens' strings in a text are plain text."""

    def __init__(self, definition: bytes):
        self.encoder = WordEncoder(definition.decode())
        self.encoder.tokenizer.encode_special_tokens = True
        vocabulary, byte = self.encoder.tokenizer.get_vocab(with_added_tokens=True), byte_of_character()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.encoder.young) > CACHED_WORDS:
            self.encoder.old, self.encoder.young = self.encoder.young, {}
        return [np.frombuffer(ids, "<u4") for ids in self.encoder.encode([" " + t for t in texts])]


class PieceTokens:
    """A sentencepiece model, which puts a space before the text itself."""

    def __init__(self, definition: bytes):
        self.pieces = SentencePieceProcessor(model_proto=definition)
        self.bytes = [self._bytes(i) for i in range(self.pieces.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, "<u4") for ids in self.pieces.encode(texts, num_threads=1)]


@functools.lru_cache(maxsize=4)
def tokens_of(name: str, definition: bytes) -> ByteTokens | PieceTokens:
    if name.endswith(".model"):
        return PieceTokens(definition)
    if (json.loads(definition)["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{name} is not a byte-level tokenizer, so its tokens have no place among a text's bytes")
    return ByteTokens(definition)


class Aligned:
    """The tokens of several texts side by side. ``cut`` marks tokens that end where one of the other side ends."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        self.ids, self.starts, ends = [], [], []
        for side, size in zip("ab", sizes):
            parts = batch[side].to_pylist()
            self.ids.append(np.frombuffer(b"".join(parts), "<u4").astype(np.int64))
            self.starts.append(np.cumsum([0, *(len(p) // 4 for p in parts)]))
            ends.append(np.cumsum(size[self.ids[-1]]))
        self.cut = []
        for own, other in (ends, ends[::-1]):
            here = np.zeros(int(own[-1]) + 1 if len(own) else 1, bool)
            here[other] = True
            self.cut.append(here[own])
        a, b = (ids[cut] for ids, cut in zip(self.ids, self.cut))
        self.linked_b, self.pairs = b, a << 32 | b

    def link_starts(self) -> np.ndarray:
        """For each text its first link, and at last the number of links."""
        return np.append(0, np.cumsum(self.cut[0]))[self.starts[0]]

    def groups(self, written: list[str], first_b: int) -> list[str]:
        """Each text's groups, as ``a,a|b;a|b,b``. ``written`` has every id within a group, then at its end."""
        ends = [np.flatnonzero(cut) + 1 for cut in self.cut]
        group = [np.cumsum(cut) - cut for cut in self.cut]
        place_a = np.arange(len(self.ids[0])) + np.append(0, ends[1])[group[0]]
        place_b = np.arange(len(self.ids[1])) + ends[0][group[1]]
        codes = np.empty(len(place_a) + len(place_b), np.int64)
        codes[place_a] = 2 * self.ids[0] + self.cut[0]
        codes[place_b] = first_b + 2 * self.ids[1] + self.cut[1]
        parts = list(map(written.__getitem__, codes.tolist()))
        at = (self.starts[0] + self.starts[1]).tolist()
        return ["".join(parts[x:y])[:-1] for x, y in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def written_ids(n_a: int, n_b: int) -> list[str]:
    return [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks]


def tree_sum(vectors: DataFrame, parts: int) -> DataFrame:
    """Add up the vectors ``counts`` of a table with at most ``parts`` partitions to one, each task adding up a few."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = None
        for batch in batches:
            for counts in batch["counts"]:
                vector = np.frombuffer(counts.as_buffer(), np.int64)
                total = vector.copy() if total is None else total + vector
        if total is not None:
            yield {"counts": [total.tobytes()]}

    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = map_arrow(vectors.repartition(parts), add, "counts binary")
    return vectors


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Link the tokens of two tokenizers in every text.

    Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and links, ``n_best`` (links
    whose pair is the most frequent in the corpus for its B id, ties included), ``count_sum`` (of the links' pairs) and
    ``groups``: ids as ``a1,a2|b1;a3|b2,b3``. Texts get a space before them. A text that is null or empty, or that one
    of the tokenizers does not give back byte for byte, has no tokens: zeros and an empty text. Repeated rows each
    count, null ids are kept, other columns are ignored, and an empty table gives no rows.
    """
    spark, names = docs.sparkSession, [os.path.basename(f) for f in (file_a, file_b)]
    contents = []
    for file in (file_a, file_b):
        with open(file, "rb") as f:
            contents.append(f.read())
    definitions = spark.sparkContext.broadcast(contents)
    vocabularies = [tokens_of(*x).bytes for x in zip(names, contents)]
    sizes = tuple(np.array([len(t) for t in v], np.int64) for v in vocabularies)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        both = [tokens_of(*x) for x in zip(names, definitions.value)]
        for batch in sized_slices(batches, "text", TEXT_BYTES):
            texts = [t or "" for t in batch["text"].to_pylist()]
            whole, columns = [bool(t) for t in texts], []
            for tokens in both:
                found = tokens.encode(texts)
                given = [b"".join(map(tokens.bytes.__getitem__, ids.tolist())) for ids in found]
                whole = [w and g == b" " + t.encode("utf-8", "replace") for w, g, t in zip(whole, given, texts)]
                columns.append(found)
            a, b = ([ids.tobytes() if w else b"" for ids, w in zip(found, whole)] for found in columns)
            yield {"doc_id": batch["doc_id"], "a": a, "b": b}

    tokens = stored(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, a binary, b binary"), "tokens")

    def distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_of.cache_clear()  # the workers go on without the tokenizers
        for batch in sized_slices(batches, "a", ID_BYTES):
            yield {"pair": np.unique(Aligned(batch, sizes).pairs)}

    pairs = map_arrow(tokens.select("a", "b"), distinct_pairs, "pair long").distinct()
    table = MinimalHash(np.sort(pairs.toArrow()["pair"].to_numpy()))
    hashed = spark.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(len(hashed.value), np.int64)
        for batch in sized_slices(batches, "a", ID_BYTES):
            total += np.bincount(hashed.value.places(Aligned(batch, sizes).pairs), minlength=len(total))
        if total.any():
            yield {"counts": [total.tobytes()]}

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = map_arrow(tokens.select("a", "b").coalesce(parts), count, "counts binary")
    counts = np.zeros(len(table), np.int64)
    for row in tree_sum(vectors, parts).collect():  # one row, or none without links
        counts += np.frombuffer(row.counts, np.int64)
    best = np.zeros(len(sizes[1]), np.int64)
    np.maximum.at(best, table.keys & 0xFFFFFFFF, counts)
    known = spark.sparkContext.broadcast((counts, best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        written, (counts, best) = written_ids(*map(len, sizes)), known.value
        for batch in sized_slices(batches, "a", ID_BYTES):
            aligned = Aligned(batch, sizes)
            of_link = counts[hashed.value.places(aligned.pairs)]
            links = aligned.link_starts()
            sums = [np.diff(np.append(0, np.cumsum(x))[links]) for x in (of_link == best[aligned.linked_b], of_link)]
            n_links = np.diff(links)
            yield {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(aligned.starts[0]),
                "n_b": np.diff(aligned.starts[1]),
                "n_groups": n_links,  # each group ends with its link
                "n_links": n_links,
                "n_best": sums[0],
                "count_sum": sums[1],
                "groups": aligned.groups(written, 2 * len(sizes[0])),
            }

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return map_arrow(tokens, look_up, schema)


def token_alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and of a sentencepiece vocabulary in all documents."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(documents(spark, data_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
