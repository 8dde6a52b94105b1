"""Keyword search over a day's sale details: matching, BM25 ranking, paging
and facets.

A line matches when its product-name tokens include every keyword token.
Corpus statistics (document count, mean length, per-token document counts)
come from one aggregate over the day, used as a scalar subquery, so scoring
needs no join against the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import contains_all_tokens, keyword_tokens, share_pct, to_date, tokens
from shopstream.operators.ranking import rank_rows, rows_of_ranks
from shopstream.operators.sales import SALE_DETAIL_COLUMNS

BM25_K1 = 1.2
BM25_B = 0.75

def day_sales(sales: DataFrame, day) -> DataFrame:
    """Sale details of one day (``dt``), with their name tokens."""
    return sales.where(F.col("dt") == F.lit(to_date(day))).withColumn("_tokens", tokens("sku_name"))


def keyword_hits(sales: DataFrame, day, keyword: str | None) -> DataFrame:
    """The day's sale details whose name holds every token of ``keyword``;
    a keyword without tokens, or a null name, matches nothing."""
    q = keyword_tokens(keyword)
    return day_sales(sales, day).where(contains_all_tokens("_tokens", q))


def bm25_scored_hits(sales: DataFrame, day, keyword: str | None,
                     k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Keyword hits with a BM25 ``score`` over the day's named sale details."""
    q = keyword_tokens(keyword)
    terms = sales.sparkSession.range(1).select(q).first()[0]  # the keyword's few tokens as plain values
    docs = day_sales(sales, day).where(F.col("sku_name").isNotNull())
    stats = docs.agg(F.struct(
        F.count("*").cast("double").alias("docs"), F.avg(F.size("_tokens")).alias("mean_length"),
        *[F.count_if(F.array_contains("_tokens", t)).cast("double").alias(f"with_{i}")
          for i, t in enumerate(terms)])).scalar()
    score = F.lit(0.0)
    for i, t in enumerate(terms):
        n_t = F.col(f"_stats.with_{i}")
        idf = F.log(F.lit(1.0) + (F.col("_stats.docs") - n_t + F.lit(0.5)) / (n_t + F.lit(0.5)))
        f = (F.size("_tokens") - F.size(F.array_remove("_tokens", t))).cast("double")
        length = F.size("_tokens").cast("double") / F.col("_stats.mean_length")
        score += idf * f * F.lit(k1 + 1.0) / (f + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * length))
    hits = docs.where(contains_all_tokens("_tokens", q)).withColumn("_stats", stats)
    return hits.withColumn("score", score).drop("_stats")


def relevance_order() -> list[Column]:
    """Score descending, ties by line id ascending (binary order)."""
    return [F.desc("score"), F.asc("order_detail_id")]


def rank_by_relevance(sales: DataFrame, day, keyword: str | None) -> DataFrame:
    """Every hit with its score and rank (score descending, ties by line id)."""
    ranked = rank_rows(bm25_scored_hits(sales, day, keyword), relevance_order())
    return ranked.select("order_detail_id", "score", "rank")


def paginate(sales: DataFrame, day, keyword: str | None, page: int = 1, size: int = 10) -> DataFrame:
    """One page of ranked hits, pages counted from 1; a page past the end is
    empty. Raises ``ValueError`` for a page or size below 1."""
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page}, size={size}")
    first = (page - 1) * size
    hits = bm25_scored_hits(sales, day, keyword)
    rows = rows_of_ranks(hits, "score", [F.asc("order_detail_id")], first + 1, first + size)
    return rows.select("rank", *SALE_DETAIL_COLUMNS)


def hit_total(hits: DataFrame) -> DataFrame:
    """Number of matching sale-detail lines; one row."""
    return hits.agg(F.count("*").alias("total"))


def top_terms(df: DataFrame, column: str, n: int, count_name: str = "hits") -> DataFrame:
    """The ``n`` most frequent non-null values of ``column``, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc(column)).limit(n)


def gender_facet(hits: DataFrame, n: int = 2) -> DataFrame:
    return top_terms(hits, "user_gender", n)


def age_facet(hits: DataFrame, n: int = 120) -> DataFrame:
    return top_terms(hits, "user_age", n)


def search_stats(hits: DataFrame) -> DataFrame:
    """Hit total with gender and age-band shares, in one pass over the hits.
    Unknown genders and ages stay in the denominator."""
    age = F.col("user_age")
    counts = hits.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("user_gender") == "M").alias("_m"),
        F.count_if(F.col("user_gender") == "F").alias("_f"),
        F.count_if(age < 20).alias("_a1"),
        F.count_if((age >= 20) & (age <= 29)).alias("_a2"),
        F.count_if(age >= 30).alias("_a3"))
    total = F.col("total")
    return counts.select(
        "total", share_pct(F.col("_m"), total).alias("male_pct"), share_pct(F.col("_f"), total).alias("female_pct"),
        share_pct(F.col("_a1"), total).alias("age_lt20_pct"), share_pct(F.col("_a2"), total).alias("age_20_29_pct"),
        share_pct(F.col("_a3"), total).alias("age_ge30_pct"))


def _option(name: str, value: str) -> Column:
    return F.struct(F.lit(name).alias("name"), F.col(value).alias("value"))


def search_response(sales: DataFrame, day, keyword: str | None, page: int = 1, size: int = 10) -> DataFrame:
    """The full search answer as one row: ``total``, ``stat`` (gender and age
    shares as titled option lists) and ``detail`` (one ranked page of sale
    details, in rank order). Facets cover all hits, not just the page."""
    hits = keyword_hits(sales, day, keyword)
    page_rows = paginate(sales, day, keyword, page, size)
    detail = page_rows.agg(F.array_sort(F.collect_list(F.struct(*page_rows.columns)))).scalar()
    stats = search_stats(hits)
    stat = F.array(
        F.struct(F.lit("gender").alias("title"),
                 F.array(_option("male", "male_pct"), _option("female", "female_pct")).alias("options")),
        F.struct(F.lit("age").alias("title"),
                 F.array(_option("<20", "age_lt20_pct"), _option("20-29", "age_20_29_pct"),
                         _option(">=30", "age_ge30_pct")).alias("options")))
    return stats.select("total", stat.alias("stat"), detail.alias("detail"))
