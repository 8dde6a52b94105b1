"""Values and JSON bodies that are nearly right. All of them are made up for the tests."""

from __future__ import annotations

import datetime

from shopstream.functions.parsing import plain_decimal, plain_int, strict_date


def test_final_newline_is_not_part_of_a_value(spark):
    rows = spark.createDataFrame([("12.50\n", "7\n", "2024-03-05\n"), ("12.50", "7", "2024-03-05")], "a string, b string, c string")
    found = [tuple(map(str, r)) for r in rows.select(plain_decimal("a"), plain_int("b"), strict_date("c")).collect()]
    assert found == [("None", "None", "None"), ("12.50", "7", "2024-03-05")]
