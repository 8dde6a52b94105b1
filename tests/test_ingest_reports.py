"""Collector routing, change routing, input reports and dashboard reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shopstream.plans import reports


def test_realtime_hour_dispatch(spark, sf_small):
    rows = reports.realtime_hour(spark, sf_small, "dau").collect()
    maps = reports.realtime_hour(spark, sf_small, "order_amount", as_maps=True).first()
    assert len(rows) == 24 and len(maps.today) == 24 and len(maps.yesterday) == 24
    with pytest.raises(ValueError):
        reports.realtime_hour(spark, sf_small, "visits")
