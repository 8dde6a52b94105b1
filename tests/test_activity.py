"""Daily-active queries against their reference SQL and hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity as act
from shopstream.plans import activity as plans
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (plans.first_startup_per_day_query, plans.FIRST_STARTUP_PER_DAY_SQL),
    (plans.dau_total_query, plans.DAU_TOTAL_SQL),
    (plans.dau_by_hour_query, plans.DAU_BY_HOUR_SQL),
    (plans.exclude_seen_devices_query, plans.EXCLUDE_SEEN_DEVICES_SQL),
    (plans.merge_seen_devices_query, plans.MERGE_SEEN_DEVICES_SQL),
    (plans.new_devices_query, plans.NEW_DEVICES_SQL),
    (plans.new_accounts_by_day_query, plans.NEW_ACCOUNTS_BY_DAY_SQL),
    (plans.launches_by_day_query, plans.LAUNCHES_BY_DAY_SQL),
    (plans.hourly_active_accounts_query, plans.HOURLY_ACTIVE_ACCOUNTS_SQL),
    (plans.cumulative_dau_query, plans.CUMULATIVE_DAU_SQL),
    (plans.dau_by_segment_query, plans.DAU_BY_SEGMENT_SQL),
    (plans.decode_startup_logs_query, plans.DECODE_STARTUP_LOGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_hours_sum_to_total(spark, sf_medium):
    total = plans.dau_total_query(spark, sf_medium).first()["dau"]
    hours = plans.dau_by_hour_query(spark, sf_medium).agg(F.sum("dau")).first()[0]
    cumulative = plans.cumulative_dau_query(spark, sf_medium).where("log_hour = '23'").first()["cumulative"]
    assert total == hours == cumulative > 0


def test_approx_dau_within_bound(spark, sf_medium):
    est = {(r.log_date.isoformat(), r.log_hour): r.est_devices
           for r in plans.approx_dau_by_hour_query(spark, sf_medium).collect()}
    _, exact = duckdb_rows(sf_medium, plans.APPROX_DAU_BY_HOUR_EXACT_SQL)
    assert len(est) == len(exact)
    for day, hour, n in exact:
        assert abs(est[(day.isoformat(), hour)] - n) <= max(0.05 * n, 2)


def test_first_startup_keeps_earliest_per_day(spark):
    # One device arriving out of order; copies of a row are equal.
    rows = [("m1", "u1", 50_000, 1), ("m1", "u2", 10_000, 2), ("m1", "u2", 10_000, 2),
            ("m1", "u3", 80_000_000, 3), ("m1", "u4", 86_400_000, 4), (None, "u5", 5, 5)]
    df = spark.createDataFrame(rows, "mid string, uid string, ts long, seq long") \
        .select("mid", "uid", F.lit("a").alias("appid"), F.lit(None).cast("string").alias("area"),
                F.lit("ios").alias("os"), F.lit(None).cast("string").alias("ch"), F.lit("v").alias("vs"),
                "ts", "seq")
    got = sorted((r.log_date.isoformat(), r.ts, r.uid) for r in act.first_startup_per_day(df).collect())
    assert got == [("1970-01-01", 10_000, "u2"), ("1970-01-02", 86_400_000, "u4")]


def test_empty_day_counts_zero(spark, sf_small):
    assert plans.dau_total_query(spark, sf_small, day="1999-01-01").first()["dau"] == 0
    rows = plans.hourly_active_accounts_query(spark, sf_small, day="1999-01-01").collect()
    assert len(rows) == 24 and all(r.accounts == 0 for r in rows)
