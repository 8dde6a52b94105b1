"""Mixing sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length. From these counts, a bounded knapsack chooses how many documents of
each length a source gives, so that their words add up to its budget; seeded hashes choose which ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.common import documents, running_start, stored

#: A source's budget is filled roughly down to this many words; the knapsack fits the rest exactly.
EXACT_WORDS = 1 << 16
HASH_BUCKETS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, have the weights in turn. They share ``share`` of all words by weight.
    No target exceeds ``most`` times the source's size; the excess goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    each = F.array(*[F.lit(float(w)) for w in weights])
    t = totals.withColumn("weight", F.element_at(each, (F.row_number().over(in_order) - 1) % len(weights) + 1))
    t = t.withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight. A source is capped if, with all before it capped, its
    # share of what is left would be too much.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    t = t.withColumn("level", left / weight_left)
    t = t.withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
    level = F.min(F.when(F.col("free"), F.struct((F.col("cap") / F.col("weight")).alias("at"), "level"))).over(everything)
    share_of_rest = F.coalesce(level["level"] * F.col("weight"), F.col("cap"))
    return t.select("source", "source_size", F.least(F.col("cap"), share_of_rest).alias("target"))


def fit_subset(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near below ``budget`` as can be."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((take * sizes).sum())
    order = np.argsort(-sizes, kind="stable")
    for i in order:  # longest first, down to what the knapsack can fit
        if left <= EXACT_WORDS:
            break
        n = min(int(counts[i] - take[i]), (left - EXACT_WORDS // 2) // max(1, int(sizes[i])))
        if sizes[i] and n > 0:
            take[i] += n
            left -= n * int(sizes[i])
    # Bounded knapsack: reached_by[w] is the item with which a sum of w words was first reached. Counts are split
    # into powers of two, so that items are few.
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    reached_by = np.full(left + 1, -1)
    items: list[tuple[int, int]] = []
    for i in order:
        size, spare, n = int(sizes[i]), int(counts[i] - take[i]), 1
        while size and spare and size * min(n, spare) <= left and not reached[left]:
            n = min(n, spare)
            new = np.flatnonzero(reached[: left + 1 - n * size]) + n * size
            new = new[~reached[new]]
            reached[new], reached_by[new] = True, len(items)
            items.append((i, n))
            spare, n = spare - n, 2 * n
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = items[reached_by[at]]
        take[i] += n
        at -= n * int(sizes[i])
    return take


def plan_source(counts: pd.DataFrame) -> pd.DataFrame:
    """For each length of a source: ``copies`` that all its documents get, ``more`` documents that get another."""
    target, total = float(counts["target"].iloc[0]), int(counts["source_size"].iloc[0])
    copies = int(target // total) if total else 0
    sizes, n = counts["size"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    more = fit_subset(sizes, n, int(round(target - copies * total))) if total else np.zeros(len(n), np.int64)
    return counts[["source", "size"]].assign(copies=copies, more=more)


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 42
) -> DataFrame:
    """Choose how often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``: ``copies`` is 0 or more, at most ``most`` rounded
    up. Null text has no words; such documents are never needed and get the copies that their whole source gets.
    Null is a source of its own. Repeated rows count each; rows equal in ``doc_id`` may get different copies. Other
    columns are ignored. An empty table gives no rows. The same rows and seed give the same mix.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("order"))
    sized = stored(sized.withColumn("bucket", F.pmod("order", F.lit(HASH_BUCKETS)).cast("int")), "sizes")
    by_bucket = stored(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "size-counts")
    by_size = by_bucket.groupBy("source", "size").agg(F.sum("n").alias("n"))
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "targets")

    def same(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
        """Join in which null sources are equal."""
        key = [F.coalesce(F.concat(F.lit("="), left["source"]), F.lit("")) == right["key"]]
        right = right.drop("source")
        return left.join(right, key + [left[n] == right[n] for n in names]).drop("key", *[right[n] for n in names])

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    plan = same(by_size, keyed(targets), []).groupBy("source").applyInPandas(
        plan_source, "source string, size long, copies int, more long"
    )
    # A document's rank in its source and length is its rank in a hash bucket after those of the buckets before.
    starts = running_start(by_bucket, "n", ["source", "size"], "bucket").drop("n")
    starts = same(starts, keyed(plan), ["size"])
    starts = stored(same(starts, keyed(targets), []), "mix-plan")
    ranked = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("order", "doc_id"))
    chosen = same(sized.withColumn("rank", ranked), keyed(starts), ["size", "bucket"])
    copies = F.col("copies") + (F.col("start") + F.col("rank") <= F.col("more")).cast("int")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 3, 1, 2 in turn to 150% of their words."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix(documents(spark, data_dir), [3, 1, 2]).select("doc_id", "size", "source_size", "target", taken)
