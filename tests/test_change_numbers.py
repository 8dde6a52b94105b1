"""Change records keep their order and lose no row, however large their ids are."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shopstream.sources.schemas import CHANGE_LOG
from shopstream.streaming import replay

AT = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
LARGEST = 2**63 - 1


def _order(id_, user, amount="5.00"):
    return "order_info", {"id": id_, "user_id": user, "total_amount": amount, "create_time": "2024-03-05 12:00:00"}


def _store(spark, folder, table, records):
    """``records``: (change id, (table, image), ...), all inserts of the shop database."""
    rows = [(change, "shop", images[0][0], "ROWDATA", "INSERT", AT, [json.dumps(image) for _, image in images])
            for change, *images in records]
    spark.createDataFrame(rows, CHANGE_LOG).write.parquet(f"{folder}/{table}.parquet")


@pytest.fixture
def orders_by_change(spark, tmp_path):
    _store(spark, tmp_path, "change_log", [(LARGEST, _order("1", "late"), _order("1", "last")),
                                           (LARGEST - 1, _order("1", "early"), _order("2", "only"))])
    return str(tmp_path)


def test_router_takes_large_change_ids(spark, orders_by_change):
    got = replay.route_db_changes_replay(spark, orders_by_change).collect()
    assert sorted((r.change_id, r.pos, r.id) for r in got) == [
        (LARGEST - 1, 0, "1"), (LARGEST - 1, 1, "2"), (LARGEST, 0, "1"), (LARGEST, 1, "1")]


def test_last_inserted_order_wins_with_large_change_ids(spark, orders_by_change):
    got = replay.changes_to_orders_replay(spark, orders_by_change).collect()
    assert sorted((r.id, r.user_id) for r in got) == [("1", "last"), ("2", "only")]


def test_sale_details_with_large_change_ids(spark, tmp_path):
    line = {"id": "7", "order_id": "1", "sku_id": "3", "order_price": "2.50"}
    _store(spark, tmp_path, "shop_changes", [
        (LARGEST - 3, _order("1", "u")), (LARGEST - 2, ("order_detail", line)),
        (LARGEST, ("user_info", {"id": "u", "gender": "F"})), (LARGEST - 1, ("user_info", {"id": "u", "gender": "M"}))])
    got = replay.changes_to_sale_detail_replay(spark, str(tmp_path)).collect()
    assert [(r.order_detail_id, r.order_id, r.user_gender) for r in got] == [("7", "1", "F")]
