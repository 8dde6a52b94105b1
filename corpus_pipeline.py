"""From raw documents to packed training sequences, in stages that each write a table for the next.

Every stage but the last returns the columns of the documents it got. Null texts count as empty; rows may repeat, ids may
be null or repeat, and further columns may have any name: rows are told apart by a key of their own, and columns that a
stage adds for its work stay outside the documents. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import language, mixing, packing, personal_data, simhash
from shopstream.llm.common import documents, stored

SOURCE_WEIGHTS = [3, 1, 2]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``key`` and ``doc``: each row as a whole with a number of its own, written once so that it stays the same."""
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, null texts included, and those that fit none of the languages of the labelled ones.

    Documents without a language are judged like all others. Equal rows are kept or dropped together.
    """
    accepted = language.identify(F.col("text"), language.fit(docs), spark)["accepted"]
    return docs.where(accepted)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the first in the table, of each group with close SimHash fingerprints.

    Of repeated rows one stays. Texts without words, null ones included, are one group.
    """
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"), shingle_words=4, most_bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(first, "key", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew. Every row stays; null texts stay null."""
    known = docs.select(F.struct("*").alias("doc")).withColumn("known", personal_data.known_spans(F.col("doc.text")))
    known = known.withColumn("proposed", personal_data.proposals(F.col("doc.text"), F.col("known")))
    model = personal_data.fit(known.select("proposed"))
    spans = personal_data.with_selected(F.col("known"), F.col("proposed"), model)
    clean = known.withColumn("spans", spans).withColumn("text", personal_data.redact(F.col("doc.text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their weights; a document taken twice is in the table twice.

    Repeated rows are documents of their own. Documents without a source are one source. Those without words get as many
    copies as their source takes of all its documents.
    """
    rows = with_row_keys(docs)
    mixed = mixing.mix(rows.select(F.col("key").alias("doc_id"), "doc.text", "doc.source"), SOURCE_WEIGHTS)
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias("key"), F.sequence(F.lit(1), "copies").alias("copies"))
    return rows.join(taken, "key").select("doc", F.explode("copies")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the ids of all documents into sequences of 4096. Every row is packed, a null text as its end id alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
