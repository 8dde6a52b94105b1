"""Groupings of large tables use more tasks the more rows there are."""

from __future__ import annotations

import pytest

from shopstream.operators import spread
from shopstream.plans import sales
from shopstream.streaming import replay
from tests.oracle import assert_same


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)


def _shuffles_into_enough(frame, rows, capsys):
    frame.explain()
    return f", {-(-rows // 20)})" in capsys.readouterr().out


def test_a_large_job_gets_a_session_with_enough_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(spread.session_for(spark, 100 * spread.ROWS_PER_TASK).conf.get("spark.sql.shuffle.partitions")) == 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_stored_sales_are_spread(spark, sf_small, few_rows_a_task, capsys):
    stored = replay.stream_sale_detail_replay(spark, sf_small)
    assert _shuffles_into_enough(stored, stored.count(), capsys)
    assert_same(stored, sf_small, sales.SALE_DETAIL_SQL)
