"""Physical-plan properties of the batch queries: no Cartesian products or
nested-loop joins, no Python evaluation, and day filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopstream.plans import activity, alerts, reports, sales, search

BATCH_QUERIES = [
    activity.first_startup_per_day_query, activity.dau_total_query, activity.dau_by_hour_query,
    activity.exclude_seen_devices_query, activity.merge_seen_devices_query, activity.new_devices_query,
    activity.new_accounts_by_day_query, activity.launches_by_day_query, activity.hourly_active_accounts_query,
    activity.cumulative_dau_query, activity.dau_by_segment_query, activity.approx_dau_by_hour_query,
    activity.decode_startup_logs_query,
    alerts.device_profiles_query, alerts.coupon_abuse_windows_query, alerts.suppress_alerts_query,
    alerts.coupon_alerts_batch, alerts.alerts_by_area_day_query, alerts.device_account_sharing_query,
    alerts.coupon_item_counts_query, alerts.approx_top_coupon_items_query,
    
    
    
    
    
    
    reports.realtime_total_query, reports.realtime_hour_dau_query, reports.daily_summary_query,
    reports.day_over_day_query,
    sales.sale_detail_batch, sales.backfill_sale_detail_rows, sales.decode_order_lines_query,
    sales.decode_users_query, sales.user_dimension_batch, sales.reconcile_orders_query,
    sales.join_order_lines_query, sales.enrich_with_users_query, sales.add_user_age_query,
    sales.order_line_match_rate_query, sales.sku_sales_by_day_query, sales.top_skus_query,
    sales.sales_by_gender_age_band_query,
    search.match_keyword_query, search.rank_by_relevance_query, search.paginate_hits_query,
    search.hit_total_query, search.gender_facet_query, search.age_facet_query,
    search.sale_detail_search_stats_query, search.sale_detail_search_query,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_cartesian_or_python(spark, sf_small, query):
    text = plan_text(query(spark, sf_small), "extended")
    for node in FORBIDDEN:
        assert node not in text, node


@pytest.mark.parametrize("query", [activity.dau_total_query, activity.dau_by_hour_query,
                                   activity.hourly_active_accounts_query, reports.realtime_hour_dau_query])
def test_day_filter_reaches_the_scan(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(activity.dau_total_query(spark, sf_small))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in text


@pytest.mark.parametrize("query", [reports.realtime_hour_dau_query, activity.dau_by_hour_query,
                                   activity.cumulative_dau_query])
def test_active_hours_need_two_columns(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in text and "SortAggregate" not in text
