"""Streaming jobs agree with their batch results over several micro-batches
and leave their tables unchanged when restarted or replayed."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shopstream.plans import activity as activity_plans
from shopstream.plans import alerts as alert_plans
from shopstream.sources.schemas import ORDER_INFO
from shopstream.sources.sinks import read_upserted, stream_version, upsert_by_key
from shopstream.sources.tables import read_table
from shopstream.streaming import activity, alerts
from shopstream.streaming.runner import AVAILABLE_NOW, last_watermark_ms, run_to_completion
from tests.oracle import spark_rows, sorted_rows

SPLITS = 4


@pytest.fixture(scope="module")
def split_source(spark, sf_small, tmp_path_factory):
    """The sf0.001 inputs rewritten as several files each, landed one after
    another in arrival order, so a file stream reads them in several
    micro-batches as they would have arrived."""
    folder = str(tmp_path_factory.mktemp("split-source"))
    for name in ("startup_log", "event_log", "order_info", "order_detail", "user_info"):
        df = read_table(spark, sf_small, name)
        part = F.ntile(SPLITS).over(Window.orderBy("arrival_ts", "seq"))
        staged = df.withColumn("_part", part).persist()
        for i in range(1, SPLITS + 1):
            (staged.where(F.col("_part") == i).drop("_part").coalesce(1)
                   .write.mode("append").parquet(os.path.join(folder, f"{name}.parquet")))
            time.sleep(1.1)
        staged.unpersist()
    return folder


def _same(df_a, df_b):
    assert df_a.columns == df_b.columns
    assert sorted_rows(spark_rows(df_a)) == sorted_rows(spark_rows(df_b))


def test_daily_active_stream_equals_batch(spark, split_source, tmp_path):
    table, hourly, ckpt = str(tmp_path / "active"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    query = activity.start_daily_active(spark, split_source, table, ckpt, AVAILABLE_NOW, hourly_path=hourly,
                                        max_files_per_trigger=1)
    run_to_completion(query)
    assert query.lastProgress["batchId"] >= SPLITS - 1
    # The stream alone stores every startup that was not too late for it.
    expected = activity_plans.first_startup_per_day_query(spark, split_source)
    alone = activity.read_daily_active(spark, table)
    assert alone.count() > 0.9 * expected.count()
    assert alone.join(expected, ["log_date", "mid"], "left_anti").isEmpty()
    activity.backfill_daily_active(spark, split_source, table, "2024-03-01", "2024-03-12", hourly_path=hourly)
    got = activity.read_daily_active(spark, table)
    _same(got.select(*expected.columns), expected)
    hourly_expected = expected.groupBy("log_date", "log_hour").agg(F.count("*").alias("devices"))
    _same(activity.read_hourly_active(spark, hourly), hourly_expected)
    # A restart from the checkpoint finds nothing new and changes nothing.
    before = sorted_rows(spark_rows(activity.read_daily_active(spark, table)))
    run_to_completion(activity.start_daily_active(spark, split_source, table, ckpt, AVAILABLE_NOW,
                                                  hourly_path=hourly, max_files_per_trigger=1))
    assert sorted_rows(spark_rows(activity.read_daily_active(spark, table))) == before


def test_alert_stream_equals_batch(spark, split_source, tmp_path):
    # Events arrive up to three days after their time; with a lateness bound
    # covering that, the stream sees every event before its windows close.
    table = str(tmp_path / "alerts")
    query = run_to_completion(alerts.start_coupon_alerts(spark, split_source, table, str(tmp_path / "ckpt"),
                                                         AVAILABLE_NOW, lateness="4 days",
                                                         max_files_per_trigger=1))
    alerts.flush_open_windows(spark, split_source, table, last_watermark_ms(query),
                              query.lastProgress["batchId"] + 1)
    _same(alerts.read_alerts(spark, table), alert_plans.coupon_alerts_batch(spark, split_source))


def test_replayed_batch_leaves_table_unchanged(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, seq long, v string")
    upsert_by_key(rows, table, stream_version(0))
    upsert_by_key(rows.withColumn("seq", F.col("seq") + 10), table, stream_version(1))
    before = sorted(spark.read.parquet(table).collect())
    upsert_by_key(rows.withColumn("seq", F.col("seq") + 10), table, stream_version(1))
    assert sorted(spark.read.parquet(table).collect()) == before
    merged = read_upserted(spark, table, "id string, seq long, v string", ["id"], ["seq"]).orderBy("id").collect()
    assert [(r.id, r.seq) for r in merged] == [("a", 11), ("b", 12)]


def _order_rows(spark, rows):
    # Order headers made up for the test: (id, total_amount, create_time, seq).
    arrival = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
    full = [{"id": i, "total_amount": a, "create_time": t, "seq": q, "consignee_tel": None, "arrival_ts": arrival}
            for i, a, t, q in rows]
    return spark.createDataFrame([{f.name: r.get(f.name) for f in ORDER_INFO.fields} for r in full], ORDER_INFO)
