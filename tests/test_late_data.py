"""Backfills and refreshes repair tables after late data, and tables without
rows can be read. All input rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shopstream.sources.schemas import TABLE_SCHEMAS
from shopstream.streaming import activity, alerts
from shopstream.streaming.runner import AVAILABLE_NOW, run_to_completion

NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
NOON_MS = int(NOON.timestamp() * 1000)


def _land(spark, folder, table, rows):
    """Add rows to an input table; missing fields are null."""
    schema = TABLE_SCHEMAS[table]
    full = [{f.name: {"arrival_ts": NOON, **row}.get(f.name) for f in schema.fields} for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _event(seq, uid, evid="coupon", second=0):
    return {"mid": "m1", "uid": uid, "evid": evid, "itemid": "i1", "ts": NOON_MS + second * 1000, "seq": seq}


def test_late_events_add_and_remove_alerts(spark, tmp_path):
    source, table = str(tmp_path), str(tmp_path / "alerts")
    day = ("2024-03-05", "2024-03-05")
    _land(spark, source, "event_log", [_event(1, "a"), _event(2, "b")])
    assert alerts.backfill_coupon_alerts(spark, source, table, *day).isEmpty()
    assert alerts.read_alerts(spark, table).isEmpty()
    _land(spark, source, "event_log", [_event(3, "c", second=5)])
    alerts.backfill_coupon_alerts(spark, source, table, *day)
    stored = alerts.read_alerts(spark, table).collect()
    assert stored and all(r.uids == ["a", "b", "c"] for r in stored)
    alerts.backfill_coupon_alerts(spark, source, table, "2024-03-06", "2024-03-07")
    assert alerts.read_alerts(spark, table).count() == len(stored)
    _land(spark, source, "event_log", [_event(4, "a", "clickItem", 2)])
    alerts.backfill_coupon_alerts(spark, source, table, *day)
    assert all(r.ts <= NOON_MS + 2000 or "clickItem" not in r.events for r in alerts.read_alerts(spark, table).collect())
    assert alerts.read_alerts(spark, table).count() < len(stored)


def test_active_backfill_replaces_its_days(spark, tmp_path):
    source, table = str(tmp_path), str(tmp_path / "active")
    _land(spark, source, "startup_log", [{"mid": "m1", "ts": NOON_MS, "seq": 1},
                                         {"mid": "m2", "ts": NOON_MS + 86_400_000, "seq": 2}])
    run_to_completion(activity.start_daily_active(spark, source, table, str(tmp_path / "c"), AVAILABLE_NOW))
    other = str(tmp_path / "other")
    _land(spark, other, "startup_log", [{"mid": "m3", "ts": NOON_MS, "seq": 3}])
    activity.backfill_daily_active(spark, other, table, "2024-03-05", "2024-03-05")
    assert sorted(r.mid for r in activity.read_daily_active(spark, table).collect()) == ["m2", "m3"]
