"""Counts of received, rejected and kept rows: any arrival order, files read again and repeated batches leave the same counts."""

from __future__ import annotations

import time

import pytest

from shopstream.plans import activity
from shopstream.streaming import counts
from tests.oracle import norm

KEPT_SQL = {"daily_active": activity.STREAM_DAILY_ACTIVE_SQL}


def test_earlier_row_takes_the_place_of_a_later_one(spark, tmp_path):
    # Made-up startups of one device on one day, the later arrival first.
    def startup(day, seq):
        made = f"'a' mid, '1' uid, '' appid, '' area, '' os, '' ch, 'startup' type, '' vs, 1000L ts, timestamp'2024-03-0{day} 00:00:00' arrival_ts"
        return spark.sql(f"SELECT {made}, {seq}L seq")

    table = str(tmp_path / "counts")
    for batch, rows in enumerate([startup(2, 5), startup(1, 9), startup(1, 9), startup(3, 1)]):
        counts.store_batch_counts(rows, "daily_active", table, counts.stream_version(batch))
    found = {r.arrival_day.day: tuple(r)[2:] for r in counts.read_filter_counts(spark, table, "daily_active").collect()}
    assert found == {1: (2, 1, 0, 0, 1), 2: (1, 0, 0, 1, 0), 3: (1, 0, 0, 1, 0)}
