"""Order table, rejects and revenue queries against their reference SQL."""

from __future__ import annotations

import pytest

from shopstream.functions import mask_phone_middle, mask_phone_prefix
from shopstream.operators import decode


def test_masks(spark):
    # Phone numbers made up for the test.
    df = spark.createDataFrame([("13812345678",), ("12345",), (None,), ("1234567",)], "tel string")
    got = [(r[0], r[1]) for r in df.select(mask_phone_prefix("tel"), mask_phone_middle("tel")).collect()]
    assert got == [("*******5678", "138****5678"), ("*******", "123****"), (None, None), ("*******", "123****")]


def test_reject_reasons(spark):
    rows = [(None, "1.00", "2024-03-05 10:00:00", 1), ("a", "abc", None, 2), ("b", "1,299.00", "x", 3),
            ("c", "", "2024-03-05 10:00:00", 4), ("d", "12.5", "2024/03/05 10:00:00", 5),
            ("e", "12.50", "0000-00-00 00:00:00", 6), ("f", "12.50", "2024-02-30 10:00:00", 7),
            ("g", "-3", "2024-03-05 23:59:59", 8), ("h", None, "2024-03-05 23:59:59", 9)]
    df = spark.createDataFrame(rows, "id string, total_amount string, create_time string, seq long")
    got = {r.seq: r.reason for r in decode.order_rejects(df).collect()}
    assert got == {1: "missing_id", 2: "bad_amount", 3: "bad_amount", 4: "bad_amount", 5: "bad_time",
                   6: "bad_time", 7: "bad_time", 9: "bad_amount"}
