"""Keyword search: matching, BM25 ranking, pages, facets and shares."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions import contains_all_tokens, keyword_tokens, share_pct, tokens
from shopstream.operators import search as ops
from shopstream.plans import search as plans
from tests.oracle import assert_same

CASES = [
    (plans.match_keyword_query, plans.MATCH_KEYWORD_SQL),
    (plans.rank_by_relevance_query, plans.RANK_BY_RELEVANCE_SQL),
    (plans.paginate_hits_query, plans.PAGINATE_HITS_SQL),
    (plans.hit_total_query, plans.HIT_TOTAL_SQL),
    (plans.gender_facet_query, plans.GENDER_FACET_SQL),
    (plans.age_facet_query, plans.AGE_FACET_SQL),
    (plans.sale_detail_search_stats_query, plans.SALE_DETAIL_SEARCH_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("keyword,hit", [("手机 小米", True), ("PLAY", True), ("pla", False), ("小米 电视", False),
                                         ("", False), ("  play  手机 play", True)])
def test_token_match(spark, keyword, hit):
    df = spark.createDataFrame([("小米Play 手机",)], "name string")
    got = df.select(contains_all_tokens(tokens("name"), keyword_tokens(keyword))).first()[0]
    assert got is hit


def test_full_width_letters_differ(spark):
    df = spark.createDataFrame([("Maple Keyboard Ｐｌｕｓ",)], "name string")
    assert df.select(contains_all_tokens(tokens("name"), keyword_tokens("plus"))).first()[0] is False
    assert df.select(contains_all_tokens(tokens("name"), keyword_tokens("ＰＬＵＳ"))).first()[0] is True


def _sales(spark, n):
    rows = [(f"d{i:02d}", "o1", "1001", "2024-03-05 10:00:00", "u1", "s1", "M", 25, "1", None,
             "red phone" if i % 2 else "phone case phone", dt.date(2024, 3, 5)) for i in range(n)]
    return spark.createDataFrame(rows, "order_detail_id string, order_id string, order_status string, "
                                 "create_time string, user_id string, sku_id string, user_gender string, "
                                 "user_age int, user_level string, sku_price decimal(18,2), sku_name string, dt date")


def test_pages_partition_hits(spark):
    sales = _sales(spark, 25)
    pages = [ops.paginate(sales, "2024-03-05", "phone", p, 10).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    ids = [r.order_detail_id for p in pages for r in p]
    assert len(set(ids)) == 25
    assert [r.rank for p in pages for r in p] == list(range(1, 26))
    ranked = ops.rank_by_relevance(sales, "2024-03-05", "phone").orderBy("rank").collect()
    assert [r.order_detail_id for r in ranked] == ids
    with pytest.raises(ValueError):
        ops.paginate(sales, "2024-03-05", "phone", 0, 10)


def test_distributed_rank_matches_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 101).alias("score"), F.col("id").cast("string").alias("order_detail_id"))
    from shopstream.operators.ranking import rank_rows
    got = [r.order_detail_id for r in rank_rows(df, ops.relevance_order()).orderBy("rank").collect()]
    want = [r.order_detail_id for r in df.orderBy(*ops.relevance_order()).collect()]
    assert got == want


@pytest.mark.parametrize("part,total,expected", [(23, 80, 28.8), (57, 80, 71.3), (5, 5, 100.0), (0, 0, 0.0)])
def test_share_rounds_half_up(spark, part, total, expected):
    assert spark.range(1).select(share_pct(F.lit(part), F.lit(total))).first()[0] == expected


def test_response_shape(spark, sf_medium):
    row = plans.sale_detail_search_query(spark, sf_medium).first()
    assert row.total > 0 and len(row.detail) == min(10, row.total)
    assert [s.title for s in row.stat] == ["gender", "age"]
    assert [d.rank for d in row.detail] == list(range(1, len(row.detail) + 1))


def test_deep_pages_follow_the_global_order(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        n, size = 60_000, 20
        sales = spark.range(n).select(
            F.format_string("d%06d", F.col("id") * 7919 % n).alias("order_detail_id"),
            *[F.lit("x").alias(c) for c in ("order_id", "order_status", "create_time", "user_id", "sku_id",
                                            "user_gender", "user_level")],
            F.lit(30).alias("user_age"), F.lit(None).cast("decimal(18,2)").alias("sku_price"),
            F.when(F.col("id") % 3 == 0, "phone").otherwise("phone case").alias("sku_name"),
            F.lit(dt.date(2024, 3, 5)).alias("dt"))
        short = sorted(f"d{i * 7919 % n:06d}" for i in range(0, n, 3))
        longer = sorted(f"d{i * 7919 % n:06d}" for i in range(n) if i % 3)
        for page in (1, 601, 1501, 2500):
            rows = ops.paginate(sales, "2024-03-05", "phone", page, size).orderBy("rank").collect()
            first = (page - 1) * size
            assert [r.order_detail_id for r in rows] == (short + longer)[first:first + size]
            assert [r["rank"] for r in rows] == list(range(first + 1, first + size + 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
