"""Batch queries answering keyword searches over one day's sale details.

The searched rows are the sale-detail table (lines joined to their order
within 600 s, with buyer attributes). Defaults: day 2024-03-05, keyword
'phone', first page of 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import search as ops
from shopstream.plans.sales import SALE_DETAIL_SQL, sale_detail_rows
from shopstream.plans.sqlparts import DEFAULT_DAY

DEFAULT_KEYWORD = "phone"

# Tokenizer of the reference SQL: one token per Han character or per run of
# other letters and digits, after lower-casing.
SQL_TOKEN_PATTERN = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+"


def _sales(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return sale_detail_rows(spark, data_dir, day=day)


def match_keyword_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                        keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A day's sale details whose product name holds every keyword token."""
    return ops.keyword_hits(_sales(spark, data_dir, day), day, keyword).select("order_detail_id", "sku_name")


def _search_sql(body: str, keyword: str = DEFAULT_KEYWORD) -> str:
    return f"""
WITH sd AS ({SALE_DETAIL_SQL}),
docs AS (SELECT *, regexp_extract_all(lower(sku_name), '{SQL_TOKEN_PATTERN}') AS tok
         FROM sd WHERE dt = DATE '{DEFAULT_DAY}' AND sku_name IS NOT NULL),
q AS (SELECT list_distinct(regexp_extract_all(lower('{keyword}'), '{SQL_TOKEN_PATTERN}')) AS qt),
hits AS (SELECT docs.* FROM docs, q WHERE len(qt) > 0 AND list_has_all(tok, qt)),
terms AS (SELECT unnest(qt) AS t FROM q),
stats AS (SELECT count(*) AS n_docs, avg(len(tok)) AS avgdl FROM docs),
doc_freq AS (SELECT t, count(*) AS n FROM terms, docs WHERE list_contains(tok, t) GROUP BY t),
scored AS (
  SELECT h.order_detail_id,
    sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(h.tok) / avgdl))) AS score
  FROM (SELECT hits.*, t, len(list_filter(tok, lambda x: x = t)) AS f FROM hits, terms) h
  JOIN doc_freq USING (t), stats
  GROUP BY h.order_detail_id),
ranked AS (SELECT order_detail_id, score,
  CAST(row_number() OVER (ORDER BY score DESC, order_detail_id) AS INTEGER) AS rank FROM scored)
{body}
"""


MATCH_KEYWORD_SQL = _search_sql("SELECT order_detail_id, sku_name FROM hits")


def rank_by_relevance_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                            keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every hit with its BM25 score and rank."""
    return ops.rank_by_relevance(_sales(spark, data_dir, day), day, keyword)


RANK_BY_RELEVANCE_SQL = _search_sql("SELECT * FROM ranked")


def paginate_hits_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                        keyword: str = DEFAULT_KEYWORD, page: int = 1, size: int = 10) -> DataFrame:
    """One page of ranked hits with all sale-detail columns."""
    return ops.paginate(_sales(spark, data_dir, day), day, keyword, page, size)


PAGINATE_HITS_SQL = _search_sql("""
SELECT r.rank, h.order_detail_id, h.order_id, h.order_status, h.create_time, h.user_id, h.sku_id, h.user_gender,
       h.user_age, h.user_level, h.sku_price, h.sku_name, h.dt
FROM ranked r JOIN hits h USING (order_detail_id) WHERE r.rank BETWEEN 1 AND 10
""")


def hit_total_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                    keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Number of a day's sale-detail lines matching the keyword."""
    return ops.hit_total(ops.keyword_hits(_sales(spark, data_dir, day), day, keyword))


HIT_TOTAL_SQL = _search_sql("SELECT count(*) AS total FROM hits")


def gender_facet_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits per buyer gender, the two most frequent."""
    return ops.gender_facet(ops.keyword_hits(_sales(spark, data_dir, day), day, keyword))


GENDER_FACET_SQL = _search_sql("""
SELECT user_gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY 1
ORDER BY hits DESC, user_gender LIMIT 2
""")


def age_facet_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                    keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits per buyer age, the 120 most frequent."""
    return ops.age_facet(ops.keyword_hits(_sales(spark, data_dir, day), day, keyword))


AGE_FACET_SQL = _search_sql("""
SELECT user_age, count(*) AS hits FROM hits WHERE user_age IS NOT NULL GROUP BY 1
ORDER BY hits DESC, user_age LIMIT 120
""")


def sale_detail_search_stats_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hit total with gender and age-band shares."""
    return ops.search_stats(ops.keyword_hits(_sales(spark, data_dir, day), day, keyword))


def _pct(cond: str) -> str:
    return (f"CASE WHEN count(*) = 0 THEN 0.0 ELSE "
            f"floor(count(*) FILTER (WHERE {cond}) * 1000.0 / count(*) + 0.5) / 10 END")


SALE_DETAIL_SEARCH_STATS_SQL = _search_sql(f"""
SELECT count(*) AS total, {_pct("user_gender = 'M'")} AS male_pct, {_pct("user_gender = 'F'")} AS female_pct,
  {_pct('user_age < 20')} AS age_lt20_pct, {_pct('user_age BETWEEN 20 AND 29')} AS age_20_29_pct,
  {_pct('user_age >= 30')} AS age_ge30_pct
FROM hits
""")


def sale_detail_search_query(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                             keyword: str = DEFAULT_KEYWORD, page: int = 1, size: int = 10) -> DataFrame:
    """The nested search response: total, share statistics and one page."""
    return ops.search_response(_sales(spark, data_dir, day), day, keyword, page, size)
