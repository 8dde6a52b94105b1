"""Sale-detail join, enrichment and breakdowns against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.operators import sales as ops
from shopstream.operators.joins import splittable_join
from shopstream.plans import sales as plans
from tests.oracle import assert_same

CASES = [
    (plans.sale_detail_batch, plans.SALE_DETAIL_SQL),
    (plans.backfill_sale_detail_rows, plans.BACKFILL_SALE_DETAIL_SQL),
    (plans.decode_order_lines_query, plans.DECODE_ORDER_LINES_SQL),
    (plans.decode_users_query, plans.DECODE_USERS_SQL),
    (plans.user_dimension_batch, plans.USER_DIMENSION_SQL),
    (plans.reconcile_orders_query, plans.RECONCILE_ORDERS_SQL),
    (plans.join_order_lines_query, plans.JOIN_ORDER_LINES_SQL),
    (plans.enrich_with_users_query, plans.ENRICH_WITH_USERS_SQL),
    (plans.add_user_age_query, plans.ADD_USER_AGE_SQL),
    (plans.order_line_match_rate_query, plans.ORDER_LINE_MATCH_RATE_SQL),
    (plans.sku_sales_by_day_query, plans.SKU_SALES_BY_DAY_SQL),
    (plans.top_skus_query, plans.TOP_SKUS_SQL),
    (plans.sales_by_gender_age_band_query, plans.SALES_BY_GENDER_AGE_BAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def _ts(seconds):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_join_bounds_are_inclusive(spark):
    headers = spark.createDataFrame([("o1", _ts(1000), 0)], "id string, arrival_ts timestamp, seq long")
    lines = spark.createDataFrame(
        [("l1", "o1", _ts(700)), ("l2", "o1", _ts(1600)), ("l3", "o1", _ts(1601)), ("l4", "o9", _ts(1000))],
        "id string, order_id string, arrival_ts timestamp")
    got = sorted((r.order_detail_id, r.gap_s) for r in ops.join_order_lines(headers, lines).collect())
    assert got == [("l1", -300.0), ("l2", 600.0)]


def test_age_is_days_over_365(spark):
    users = spark.createDataFrame([("u1", "2004-01-07"), ("u2", "2004-01-08"), ("u3", "0000-00-00"), ("u4", None)],
                                  "id string, birthday string")
    got = {r.id: r.user_age for r in ops.users_with_age(users, "2024-01-02").collect()}
    assert got == {"u1": 20, "u2": 19, "u3": None, "u4": None}


def test_unknown_user_keeps_sale(spark):
    sales = spark.createDataFrame([("s1", "u9", dt.date(2024, 3, 5))], "order_detail_id string, user_id string, dt date")
    users = spark.createDataFrame([("u1", "F", "2", "1990-01-01")],
                                  "id string, gender string, user_level string, birthday string")
    row = ops.enrich_sales(sales, users).first()
    assert (row.order_detail_id, row.user_gender, row.user_level, row.user_age) == ("s1", None, None, None)


def test_band_lines_sum_to_sale_rows(spark, sf_medium):
    per_day = {r.dt: r[1] for r in plans.sale_detail_batch(spark, sf_medium).groupBy("dt").count().collect()}
    bands = {r.dt: r[1] for r in plans.sales_by_gender_age_band_query(spark, sf_medium)
             .groupBy("dt").agg(F.sum("lines")).collect()}
    assert per_day == bands and per_day


def test_hot_buyer_is_split_over_tasks(spark, tmp_path):
    # One made-up account holds half of the sales; others are cold or unknown.
    spark.range(200_000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("u"), (F.col("id") % 50).cast("string"))).alias("user_id"),
        F.col("id").alias("sale"), F.sha2(F.col("id").cast("string"), 256).alias("note")).repartition(16) \
        .write.parquet(str(tmp_path / "sales"))
    sales = spark.read.parquet(str(tmp_path / "sales"))
    users = spark.createDataFrame([("hot", "F"), ("u1", "M"), ("u3", None)], "user_id string, g string") \
        .groupBy("user_id").agg(F.max("g").alias("g"))
    want = sales.join(users, "user_id", "left")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = splittable_join(sales, users, "user_id").withColumn("task", F.spark_partition_id()).persist()
        assert got.where("user_id = 'hot'").select("task").distinct().count() > 3
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert got.drop("task").exceptAll(want).isEmpty() and want.exceptAll(got.drop("task")).isEmpty()
    got.unpersist()
