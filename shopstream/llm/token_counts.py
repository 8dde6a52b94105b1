"""Token counts of whole texts, each distinct text being encoded once and remembered in a stored cache.

A text is known by the SHA-256 digest of its content, and a tokenizer by a digest of its definition and of the version
of the library that reads it. The cache is a folder with a Parquet dataset for each tokenizer, holding the digest and
the count of every text counted so far. A run looks its digests up, encodes one copy of every text that is missing and
appends what it counted. A run that fails leaves a smaller cache, never a wrong one.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents, map_arrow, new_path, slices, stored
from shopstream.llm.word_encoder import word_encoder
from shopstream.operators.joins import splittable_join

CACHE_SCHEMA = "digest binary, n_tokens long"


def tokenizer_version(name: str, definition: bytes) -> str:
    """A digest that changes with a tokenizer's definition and with the library that reads it."""
    if name.endswith(".model"):
        import sentencepiece as library
    else:
        import tokenizers as library
    return hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + definition).hexdigest()


@functools.lru_cache(maxsize=2)
def counter(name: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens: sentencepiece reads ``.model`` files, tokenizers the others."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    encoder = word_encoder(definition.decode())
    return lambda texts: [len(ids) // 4 for ids in encoder.encode(texts)]


def normalised(text: Column) -> Column:
    """The content that is counted: the text itself, null being empty. Anything more could change the count."""
    return F.coalesce(text, F.lit(""))


def cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """All counts stored for one tokenizer; none if nothing was counted yet. Runs at the same time may store a text twice."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def missing_texts(docs: DataFrame, digests: DataFrame, cache: DataFrame) -> DataFrame:
    """``digest, text`` of every distinct text that the cache lacks. ``digests`` holds those of ``docs``, once each.

    Texts are heavy and digests are light, so the texts are filtered by whichever is fewer, those missing or those
    known. With a full or an empty cache that list is short enough for Spark to broadcast, and only the texts to be
    encoded are shuffled.
    """
    known = stored(digests.join(cache, "digest", "left_semi"), "known-texts")
    missing = stored(digests.join(known, "digest", "left_anti"), "missing-texts")
    if missing.count() <= known.count():
        texts = splittable_join(docs, missing, "digest", "left_semi")
    else:
        texts = splittable_join(docs, known, "digest", "left_anti")
    return texts.select("digest", "text").dropDuplicates(["digest"])


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes`` (UTF-8) and ``n_tokens`` of every row, counting whole texts without added special tokens.

    ``cache_path`` is a folder of the cache, made on first use, that runs share. A null or empty text has no tokens.
    Repeated rows each get a row, null ids are kept, other columns are ignored, and an empty table gives no rows.
    """
    spark, name = docs.sparkSession, os.path.basename(tokenizer_file)
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    path = f"{cache_path}/{tokenizer_version(name, content)}"
    definition = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count = counter(name, definition.value)
        for batch in slices(batches, 512):
            yield {"digest": batch["digest"], "n_tokens": count(batch["text"].to_pylist())}

    text = normalised(F.col("text"))
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    digests = stored(rows.select("digest").distinct(), "distinct-digests")
    missing = missing_texts(keyed, digests, cached_counts(spark, path))
    map_arrow(missing, encode, CACHE_SCHEMA).write.mode("append").parquet(path)
    needed = cached_counts(spark, path).join(digests, "digest", "left_semi")
    counts = needed.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    return splittable_join(rows, counts, "digest", "inner").select("doc_id", "n_bytes", "n_tokens")


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents, starting from an empty cache, and mark those with more than 512."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, data_dir), tokenizer, new_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
