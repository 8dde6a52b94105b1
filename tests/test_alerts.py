"""Coupon-abuse windows, alerts, sharing and rings."""

from __future__ import annotations

import pytest

from shopstream.operators import alerts as ops
from shopstream.plans import alerts as plans
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (plans.device_profiles_query, plans.DEVICE_PROFILES_SQL),
    (plans.coupon_abuse_windows_query, plans.COUPON_ABUSE_WINDOWS_SQL),
    (plans.suppress_alerts_query, plans.SUPPRESS_ALERTS_SQL),
    (plans.coupon_alerts_batch, plans.COUPON_ALERTS_SQL),
    (plans.alerts_by_area_day_query, plans.ALERTS_BY_AREA_DAY_SQL),
    (plans.device_account_sharing_query, plans.DEVICE_ACCOUNT_SHARING_SQL),
    (plans.coupon_item_counts_query, plans.COUPON_ITEM_COUNTS_SQL),
    (plans.approx_top_coupon_items_query, plans.APPROX_TOP_COUPON_ITEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


EVENT_DDL = "mid string, uid string, evid string, itemid string, ts long, seq long, area string"


def _events(spark, rows):
    return spark.createDataFrame([(m, u, e, i, s * 1000, n, "north") for n, (m, u, e, i, s) in enumerate(rows)],
                                 EVENT_DDL)


BASE = [("d1", "a", "coupon", "7", 1), ("d1", "b", "coupon", "8", 61), ("d1", "c", "coupon", "7", 121)]


def test_three_accounts_flag_eighteen_windows(spark):
    windows = ops.flagged_windows(_events(spark, BASE)).collect()
    ends = sorted(r.window_end for r in windows)
    assert len(ends) == 18 and ends[0] == 130_000 and ends[-1] == 300_000
    alerts = sorted(r.ts for r in ops.suppress_alerts(ops.flagged_windows(_events(spark, BASE))).collect())
    assert alerts == [170_000, 230_000, 290_000, 300_000]
    full = ops.coupon_alerts(_events(spark, BASE)).orderBy("ts").collect()
    assert [r.uids for r in full] == [["a", "b", "c"]] * 4
    assert full[0].item_ids == ["7", "8"] and full[0].events == ["coupon"] * 3


def test_early_view_cancels(spark):
    assert ops.flagged_windows(_events(spark, BASE + [("d1", "a", "clickItem", "1", 30)])).count() == 0


def test_late_view_cuts_windows(spark):
    ends = sorted(r.window_end for r in
                  ops.flagged_windows(_events(spark, BASE + [("d1", "a", "clickItem", "1", 200)])).collect())
    assert len(ends) == 8 and ends[0] == 130_000 and ends[-1] == 200_000


def test_null_account_and_other_actions_do_not_count(spark):
    rows = [("d1", "a", "coupon", "1", 1), ("d1", "b", "coupon", "1", 2), ("d1", None, "coupon", "1", 3),
            ("d1", "c", "addCart", "1", 4), ("d1", "c", "Coupon", "1", 5)]
    assert ops.flagged_windows(_events(spark, rows)).count() == 0


def _components(edges, devices):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in devices:
        find(("d", m))
    for m, u in edges:
        parent[find(("d", m))] = find(("a", u))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        mids = sorted((n[1] for n in members if n[0] == "d"), key=lambda s: s.encode("utf-8"))
        accounts = sum(1 for n in members if n[0] == "a")
        for m in mids:
            out[m] = (mids[0], len(mids), accounts)
    return out


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_rings_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, edges = duckdb_rows(data_dir, "SELECT DISTINCT mid, uid FROM event_log WHERE evid = 'coupon' "
                                     "AND mid IS NOT NULL AND uid IS NOT NULL")
    _, devices = duckdb_rows(data_dir, "SELECT DISTINCT mid FROM event_log WHERE evid = 'coupon' AND mid IS NOT NULL")
    expected = _components(edges, [d[0] for d in devices])
    got = {r.mid: (r.ring_id, r.ring_devices, r.ring_accounts)
           for r in plans.account_device_rings_query(spark, data_dir).collect()}
    assert got == expected


def test_rings_exclude_devices(spark):
    rows = [("d1", "a", "coupon", "1", 1), ("d2", "a", "coupon", "1", 2), ("d3", "b", "coupon", "1", 3),
            ("d2", "b", "coupon", "1", 4), ("d4", None, "coupon", "1", 5)]
    got = {r.mid: (r.ring_id, r.ring_devices, r.ring_accounts)
           for r in ops.account_device_rings(spark, _events(spark, rows)).collect()}
    assert got == {"d1": ("d1", 3, 2), "d2": ("d1", 3, 2), "d3": ("d1", 3, 2), "d4": ("d4", 1, 0)}
    got = {r.mid: r.ring_id for r in ops.account_device_rings(spark, _events(spark, rows), ["d2"]).collect()}
    assert got == {"d1": "d1", "d3": "d3", "d4": "d4"}


def test_rings_converge_on_a_long_chain(spark):
    # A chain d00 - a00 - d01 - a01 - ... - d40: one ring, found without a round limit.
    rows = []
    for i in range(40):
        rows.append((f"d{i:02d}", f"a{i:02d}", "coupon", "1", 2 * i))
        rows.append((f"d{i + 1:02d}", f"a{i:02d}", "coupon", "1", 2 * i + 1))
    got = {r.mid: (r.ring_id, r.ring_devices, r.ring_accounts)
           for r in ops.account_device_rings(spark, _events(spark, rows)).collect()}
    assert len(got) == 41 and set(got.values()) == {("d00", 41, 40)}
