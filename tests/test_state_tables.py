"""Tables that streams keep up to date: any arrival order, restarts, repeated rows and compaction leave the same rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from shopstream.operators.ranking import rows_of_ranks
from shopstream.plans import activity, alerts, changes
from shopstream.sources import sinks
from shopstream.sources.tables import read_table
from shopstream.streaming import alerts as alert_jobs
from shopstream.streaming import accounts, devices, history, replay, sessions
from shopstream.streaming.runner import AVAILABLE_NOW, run_to_completion
from tests.oracle import assert_same, duckdb_rows, norm, spark_rows


@pytest.fixture(scope="module")
def shuffled(spark, sf_odd, tmp_path_factory):
    """Both logs in three files of mixed times, each with some rows of the others again."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    for name in ("startup_log", "event_log"):
        rows = read_table(spark, sf_odd, name)
        order = F.pmod(F.xxhash64("seq"), F.lit(10))
        for part in range(3):
            chosen = (order % 3 == part) | (order == 9)
            rows.where(chosen).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
            time.sleep(1.1)
    return folder


def test_sessions_in_any_order(spark, sf_odd, shuffled, tmp_path):
    table, checkpoint = str(tmp_path / "sessions"), str(tmp_path / "checkpoint")
    for _ in range(2):  # the second run is a restart that finds nothing new
        query = sessions.start_device_sessions(spark, shuffled, table, checkpoint, AVAILABLE_NOW, max_files_per_trigger=1)
        run_to_completion(query)
        assert_same(sessions.read_device_sessions(spark, table), sf_odd, activity.DEVICE_SESSIONS_SQL)


def test_late_row_joins_sessions(spark):
    # Made-up rows: (log, seq, mid, ts in seconds, uid); the gap is 100 seconds.
    early = [("startup", 1, "a", 0, "u"), ("event", 1, "a", 100, None), ("event", 2, "a", 290, "v"), ("event", 3, "b", 290, None)]

    def found(rows):
        made = spark.createDataFrame([(*r[:3], r[3] * 1000, r[4]) for r in rows], "log string, seq long, mid string, ts long, uid string")
        slots = sessions.with_slots(made, 100)
        joined = sessions.join_slots(sessions.count_slots(slots), slots.where("uid is not null"), 100)
        return sorted((r.mid, r.start_ts // 1000, r.end_ts // 1000, r.startups, r.events, r.accounts) for r in joined.collect())

    assert found(early) == [("a", 0, 100, 1, 1, 1), ("a", 290, 290, 0, 1, 1), ("b", 290, 290, 0, 1, 0)]
    assert found([*early, ("event", 4, "a", 195, "u")]) == [("a", 0, 290, 1, 3, 2), ("b", 290, 290, 0, 1, 0)]


def test_registry_in_any_order(spark, sf_odd, shuffled, tmp_path):
    table = str(tmp_path / "devices")
    query = devices.start_device_registry(spark, shuffled, table, str(tmp_path / "checkpoint"), AVAILABLE_NOW, max_files_per_trigger=1)
    run_to_completion(query)
    devices.load_startup_archive(read_table(spark, sf_odd, "startup_history"), table)
    assert_same(devices.read_device_registry(spark, table), sf_odd, activity.DEVICE_REGISTRY_SQL)
    devices.compact_registry(spark, table)
    registry = devices.read_device_registry(spark, table)
    assert_same(registry, sf_odd, activity.DEVICE_REGISTRY_SQL)
    assert spark.read.parquet(table).count() == registry.count()
    by_day = f"SELECT first_day AS day, count(*) AS new_devices FROM ({activity.DEVICE_REGISTRY_SQL}) GROUP BY 1"
    assert_same(devices.new_devices_by_day(registry), sf_odd, by_day)


def test_alert_state_holds_panes(spark, sf_odd, shuffled, tmp_path):
    """The stream keeps a row for each device and pane, not one for each window of an event."""
    table = str(tmp_path / "alerts")
    run = dict(table_path=table, checkpoint=str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW, lateness="60 days", max_files_per_trigger=1)
    query = run_to_completion(alert_jobs.start_coupon_alerts(spark, shuffled, **run))
    events = read_table(spark, sf_odd, "event_log").where("mid is not null and evid in ('coupon', 'clickItem')")
    panes = events.select("mid", F.floor(F.col("ts") / 10_000)).distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == panes
    run_to_completion(alert_jobs.start_coupon_alerts(spark, shuffled, **run))
    alert_jobs.flush_open_windows(spark, shuffled, table, None, 100)
    assert_same(alert_jobs.read_alerts(spark, table), sf_odd, alerts.COUPON_ALERTS_SQL)


def test_windows_are_complete_when_panes_close_late(spark, tmp_path):
    """Panes closed by several batches give the windows that all panes give at once. Devices and accounts are made up."""
    rows = [("a", p, [f"u{p % 4}"], p in (70, 71)) for p in range(0, 160, 3)] + [("b", 5, ["x", "y"], False), ("b", 33, ["z"], False)]
    panes = spark.createDataFrame(rows, "mid string, pane long, uids array<string>, viewed boolean").persist()
    expected = {tuple(r) for r in alert_jobs.flagged_pane_windows(panes, None, 1_600_000).where("window_end <= 1600000").collect()}
    found, table = [], str(tmp_path / "alerts")
    for batch, (lo, hi) in enumerate([(0, 20), (20, 40), (40, 90), (90, 160)]):
        for _ in range(2):  # each batch is tried again
            part = panes.where((F.col("pane") >= lo) & (F.col("pane") < hi))
            flagged = alert_jobs.newly_flagged(spark, part, table, sinks.stream_version(batch), 300, 10, 3)
            again = [tuple(r) for r in flagged.collect()]
        found += again
    until = alert_jobs.closed_until(spark, table)
    assert len(found) == len(set(found)) and set(found) == {x for x in expected if x[1] <= until} and ("b", 340_000) in expected


@pytest.fixture(scope="module")
def mixed_changes(spark, sf_odd, tmp_path_factory):
    """The change log in three files of mixed times, some records being in two. One with unusable rows is made up."""
    folder = str(tmp_path_factory.mktemp("mixed-changes"))
    rows, order = read_table(spark, sf_odd, "shop_changes"), F.pmod(F.xxhash64("change_id"), F.lit(10))
    time_ = rows.agg(F.max("executed_at")).first()[0]
    images = [None, "{", '{"login_name": "x"}']
    rows = rows.union(spark.createDataFrame([(10**9, "shop", "user_info", "ROWDATA", "INSERT", time_, images)] * 2, rows.schema))
    for part in range(3):
        rows.where((order % 3 == part) | (order == 9)).coalesce(1).write.mode("append").parquet(f"{folder}/shop_changes.parquet")
        time.sleep(1.1)
    return folder


def test_mirror_in_any_order(spark, sf_odd, mixed_changes, tmp_path):
    table = str(tmp_path / "tables")
    for _ in range(2):
        run_to_completion(history.start_mirror(spark, mixed_changes, table, str(tmp_path / "rejects"), str(tmp_path / "checkpoint"),
                                               trigger=AVAILABLE_NOW, max_files_per_trigger=1))
        assert_same(history.read_mirror(spark, table), sf_odd, changes.MIRROR_SQL)
        history.compact_mirror(spark, table)
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert sorted(r.pos for r in rejects.collect()) == [0, 1, 2]


def test_user_history_in_any_order(spark, sf_odd, mixed_changes, tmp_path):
    table = str(tmp_path / "users")
    run_to_completion(history.start_user_history(spark, mixed_changes, table, str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW,
                                                 max_files_per_trigger=1))
    assert_same(history.read_user_history(spark, table), sf_odd, changes.USER_HISTORY_SQL)
    history.compact_user_history(spark, table)
    assert_same(history.read_user_history(spark, table), sf_odd, changes.USER_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf_medium", "sf_odd"])
def test_rolling_accounts_are_within_the_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = duckdb_rows(data_dir, activity.ROLLING_ACCOUNTS_EXACT_SQL)
    expected = {norm(r[0]): r[1:] for r in exact}
    found = {r[0]: r[1:] for r in spark_rows(replay.approx_rolling_accounts_replay(spark, data_dir))}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) <= max(0.05 * b, 2) for hour in found for a, b in zip(found[hour], expected[hour]))


@pytest.mark.parametrize("scores", [1, 7, 100_000])
def test_rows_of_ranks(spark, scores):
    """Pages at any depth hold the rows that a full sort gives, with many ties and with none."""
    rows = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(scores)) / 3).alias("score")).persist()
    ranked = [r.id for r in rows.orderBy(F.desc("score"), "id").collect()]
    for first, last in ((1, 10), (2491, 2520), (4995, 5004), (6000, 6010)):
        found = rows_of_ranks(rows, "score", [F.asc("id")], first, last).orderBy("rank").collect()
        assert [(r.rank, r.id) for r in found] == list(enumerate(ranked, 1))[first - 1 : last]
