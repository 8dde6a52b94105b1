"""Phrases whose words occur together far more often than apart, by relational set mining (SETM).

The occurrences of frequent words are stored, sorted by piece of text and position. Longer phrases come from the stored
occurrences of the length before: two that lie in the same piece, one position apart, overlap in all words but two and
are merged into one. Phrases are counted by grouping; occurrences of frequent phrases are kept for the next length.

In the tables of occurrences a word is a 64-bit hash of its bytes and language. Every word is compared with its hash
when words are counted; if two share one, all are hashed anew in another way, so counts are exact.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, sized_slices, stored
from shopstream.llm.minimal_hash import mix

#: Characters that end a piece of text, and those that part words within it.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"
#: Bases of the word hash. They are tried in turn until no two words of the corpus share a hash.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5, 0x2545F4914F6CDD1D)
TEXT_BYTES = 1 << 19
OCCURRENCE_BYTES = 1 << 21
#: Bits of the table that tells frequent phrases from others: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27
RANKED_PARTS = 32
GAP = 0  # stands between words that are not neighbours

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@functools.lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found, out=found)


class Words:
    """All words of a batch of texts: hashes ``ids``, the ``piece`` of each, and where they lie in the lower-cased bytes."""

    def __init__(self, batch: pa.RecordBatch, base: int):
        text = pc.fill_null(batch["text"], "").cast(pa.large_binary())
        _, offsets, data = text.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
        first = int(self.offsets[0])
        self.offsets = self.offsets - first
        self.data = LOWER[np.frombuffer(data or b"", np.uint8)[first : first + int(self.offsets[-1])]]
        ends_piece = np.isin(self.data, np.frombuffer(PIECE_ENDS, np.uint8))
        inside = ~(ends_piece | np.isin(self.data, np.frombuffer(WORD_ENDS, np.uint8)))
        joined = inside[1:] & inside[:-1]  # whether a byte goes on with the word of the byte before
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        joined[edges - 1] = False
        self.start = np.flatnonzero(inside & ~np.append(False, joined)[: len(inside)])
        self.end = np.flatnonzero(inside & ~np.append(joined, False)[: len(inside)]) + 1
        self.doc = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.piece = np.cumsum(ends_piece)[self.start] + self.doc
        size = 1 << max(20, len(self.data).bit_length())
        sums = np.append(np.uint64(0), np.cumsum((self.data + np.uint64(1)) * powers(base, size)[: len(self.data)]))
        hashes = (sums[self.end] - sums[self.start]) * powers(pow(base, -1, 1 << 64), size)[self.start]
        self.langs = ["und" if lang is None else lang for lang in batch["lang"].to_pylist()]
        salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(self.langs)}
        of_doc = np.array([salts[x] for x in self.langs], np.uint64)
        self.ids = mix(hashes, 0) ^ of_doc[self.doc]
        self.ids[self.ids == GAP] = 1

    def text(self, word: int) -> str:
        return self.data[self.start[word] : self.end[word]].tobytes().decode("utf-8", "replace")


def count_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """``w1, lang, word, n`` of every word, and the base of the hash ``w1``, which no two words share."""
    for base in BASES:

        def count(batches: Iterator[pa.RecordBatch], base: int = base, size: int = TEXT_BYTES) -> Iterator[dict]:
            for batch in sized_slices(batches, "text", size):
                words = Words(batch, base)
                ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
                doc = words.doc[first].tolist()
                yield {
                    "w1": ids.view(np.int64),
                    "lang": [words.langs[i] for i in doc],
                    "word": [words.text(i) for i in first.tolist()],
                    "n": n,
                }

        parts = map_arrow(docs, count, "w1 long, lang string, word string, n long")
        exact = parts.groupBy("lang", "word", "w1").agg(F.sum("n").alias("n"))
        found = stored(exact.select("w1", "lang", "word", "n"), "words")
        if found.groupBy("w1").count().where("count > 1").isEmpty():
            return found, base
    raise ValueError("some words share a hash under every base")


def phrase_keys(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, from those of its words."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mix(key ^ column.view(np.uint64), 1)
    return key


def bit_table(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit for the hash of every phrase. Tasks fill parts of the table, which have a fixed size in all."""
    names, size = [f"w{k + 1}" for k in range(length)], FILTER_BITS
    block = size >> 8

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            slot = (phrase_keys([batch[n].to_numpy() for n in names]) % np.uint64(size)).astype(np.int64)
            yield {"block": slot // block, "slot": slot % block}

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(block, bool)
        bits[table["slot"].to_numpy()] = True
        return pa.table({"block": table["block"][:1], "bits": [np.packbits(bits).tobytes()]})

    taken = map_arrow(phrases.select(names), slots, "block int, slot int").distinct()
    bits = np.zeros((size // block, block // 8), np.uint8)
    for row in taken.groupBy("block").applyInArrow(fill, "block int, bits binary").collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_only(columns: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Which phrases may be frequent: all that are, and few others."""
    slot = (phrase_keys(columns) % np.uint64(8 * len(bits))).astype(np.int64)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An Arrow column whose row i holds ``values[starts[i]:starts[i + 1]]``."""
    ends = pa.py_buffer((8 * starts).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, ends, pa.py_buffer(values.tobytes())])


def joined_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of such a column, and where each row starts."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] // 8
    values = np.frombuffer(data or b"", np.int64, int(ends[-1]))
    return values[ends[0] :], ends - ends[0]


def word_occurrences(docs: DataFrame, words: DataFrame, base: int) -> DataFrame:
    """A row for each text: its frequent words ``w1`` in order, with a gap after every word that its neighbour doesn't follow."""
    bits = docs.sparkSession.sparkContext.broadcast(bit_table(words, 1))

    def find(batches: Iterator[pa.RecordBatch], size: int = TEXT_BYTES) -> Iterator[dict]:
        for batch in sized_slices(batches, "text", size):
            found = Words(batch, base)
            kept = np.flatnonzero(frequent_only([found.ids.view(np.int64)], bits.value))
            place = kept + found.piece[kept]  # neighbours in a piece are 1 apart, others more
            at = np.arange(len(kept)) + np.cumsum(np.diff(place, prepend=place[:1]) > 1)
            out = np.full(int(at[-1]) + 2 if len(at) else 0, GAP, np.int64)
            out[at] = found.ids.view(np.int64)[kept]
            first = np.searchsorted(found.doc[kept], np.arange(batch.num_rows + 1))
            yield {"w1": binary_rows(out, np.append(at, len(out))[first])}

    return stored(map_arrow(docs, find, "w1 binary"), "word-occurrences")


def joined_neighbours(batch: pa.RecordBatch, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Merge every phrase with the one that starts a position later in the same piece; gaps where there is none.

    The occurrences are sorted, so the one to merge with is the next. Each text ends with a gap.
    """
    columns = [joined_rows(batch[f"w{k + 1}"]) for k in range(length)]
    starts, columns = columns[0][1], [values for values, _ in columns]
    after = np.append(columns[-1][1:], GAP)[: len(columns[-1])]
    fits = (columns[0] != GAP) & (after != GAP)
    return [np.where(fits, c, GAP) for c in (*columns, after)], starts


def count_phrases(occurrences: DataFrame, length: int, least: int) -> DataFrame:
    """``w1 .. wn, n`` of all phrases one word longer than the stored ones that occur at least ``least`` times."""
    names = [f"w{k + 1}" for k in range(length + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in sized_slices(batches, "w1", OCCURRENCE_BYTES):
            columns, _ = joined_neighbours(batch, length)
            columns = [c[columns[0] != GAP] for c in columns]
            order = np.argsort(phrase_keys(columns))
            columns = [c[order] for c in columns]
            new = np.zeros(max(0, len(order) - 1), bool)
            for c in columns:
                new |= c[1:] != c[:-1]
            first = np.flatnonzero(np.append(True, new)[: len(order)])
            yield {**{n: c[first] for n, c in zip(names, columns)}, "n": np.diff(np.append(first, len(order)))}

    found = map_arrow(occurrences, count, ", ".join(f"{n} long" for n in [*names, "n"]))
    return stored(found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def phrase_occurrences(occurrences: DataFrame, length: int, phrases: DataFrame) -> DataFrame:
    """The occurrences of the frequent phrases one word longer than the stored ones, in order."""
    bits = occurrences.sparkSession.sparkContext.broadcast(bit_table(phrases, length + 1))
    names = [f"w{k + 1}" for k in range(length + 1)]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in sized_slices(batches, "w1", OCCURRENCE_BYTES):
            columns, starts = joined_neighbours(batch, length)
            kept = (columns[0] != GAP) & frequent_only(columns, bits.value)
            kept_or_edge = kept | np.append(False, kept)[:-1]  # one gap ends a run of neighbours
            starts = np.append(0, np.cumsum(kept_or_edge))[starts]
            yield {n: binary_rows(np.where(kept, c, GAP)[kept_or_edge], starts) for n, c in zip(names, columns)}

    return stored(map_arrow(occurrences, extend, ", ".join(f"{n} binary" for n in names)), "phrase-occurrences")


def whole_number(name: str) -> Column:
    return F.col(name).cast("decimal(16,0)")


def with_cuts(tables: list[DataFrame], length: int) -> DataFrame:
    """Phrases of a length with ``l``, ``r`` and ``score`` of their lowest-scoring cut, the first of equals."""
    scored, cuts = tables[length - 1].withColumnRenamed("n", "a"), []
    for k in range(1, length):
        left = tables[k - 1].select(*[f"w{i + 1}" for i in range(k)], F.col("n").alias(f"l{k}"))
        right = tables[length - k - 1].select(*[F.col(f"w{i + 1}").alias(f"w{i + k + 1}") for i in range(length - k)], F.col("n").alias(f"r{k}"))
        scored = scored.join(left, [f"w{i + 1}" for i in range(k)]).join(right, [f"w{i + 1}" for i in range(k, length)])
        scored = scored.withColumns({"_a2": whole_number("a") * whole_number("a") * 1_000_000, "_lr": whole_number(f"l{k}") * whole_number(f"r{k}")})
        scored = scored.withColumn(f"s{k}", F.expr("_a2 div _lr"))
        cuts.append(F.struct(F.col(f"s{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    least = cuts[0] if len(cuts) == 1 else F.least(*cuts)
    names = [f"w{i + 1}" for i in range(length)]
    return scored.withColumn("cut", least).select(*names, "a", "cut.l", "cut.r", "cut.score")


def without_covered(phrases: DataFrame, length: int, longer: list[DataFrame], percent: int) -> DataFrame:
    """Drop phrases that lie inside a longer one which occurs at least ``percent`` percent as often."""
    names, inside = [f"w{i + 1}" for i in range(length)], []
    for more, table in enumerate(longer, 1):
        for k in range(more + 1):
            inside.append(table.select(*[F.col(f"w{i + k + 1}").alias(f"w{i + 1}") for i in range(length)], "n"))
    if not inside:
        return phrases
    most = inside[0]
    for other in inside[1:]:
        most = most.union(other)
    joined = phrases.join(most.groupBy(*names).agg(F.max("n").alias("_most")), names, "left")
    return joined.where(F.col("_most").isNull() | (F.col("_most") * 100 < F.col("a") * percent)).drop("_most")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and pieces into words at spaces and tabs.
    Phrases have 2 to ``longest`` words and occur ``a >= least`` times, overlaps included. Of the ways to cut a phrase in
    two, with ``l`` and ``r`` occurrences of its parts, the lowest of ``1000000 * a * a / (l * r)``, rounded down, is its
    score. Phrases inside a longer one that occurs at least ``covered_percent`` as often are left out. ``n`` counts all
    words of the language. Equal scores are ranked by ``a``, then by phrase. A null text is empty, a null language is
    ``und``, repeated rows count each, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select("text", "lang")
    words, base = count_words(docs)
    frequent = stored(words.where(F.col("n") >= least), "frequent-words")
    tables = [frequent.select("w1", "n")]
    occurrences = word_occurrences(docs, frequent, base)
    for length in range(1, longest):
        if length > 1:
            occurrences = phrase_occurrences(occurrences, length - 1, tables[-1])
        tables.append(count_phrases(occurrences, length, least))

    found = None
    for length in range(2, longest + 1):
        kept = without_covered(with_cuts(tables, length), length, tables[length:], covered_percent)
        for i in range(1, length + 1):
            name = frequent.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"), *(["lang"] if i == 1 else []))
            kept = kept.join(name, f"w{i}")
        phrase = F.concat_ws(" ", *[f"word{i}" for i in range(1, length + 1)]).alias("phrase")
        kept = kept.select("lang", phrase, "a", "l", "r", "score")
        found = kept if found is None else found.union(kept)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in parts first, so that one task gets no more than the best of each part.
    for keys in (["lang", "part"], ["lang"]):
        found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of 2 to 3 words in each language of the documents."""
    return mine_phrases(documents(spark, data_dir))
