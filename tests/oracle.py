"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["startup_log", "startup_history", "event_log", "log_lines", "change_log", "order_info", "order_detail", "user_info",
          "provinces", "shop_changes", "collector_log"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 4):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 4):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def sorted_rows(rows):
    return sorted(rows, key=repr)


def assert_same(df, data_dir: str, sql: str, digits: int = 4, check_columns: bool = True):
    """Assert that ``df`` holds exactly the rows of ``sql``, in any order."""
    cols, expected = duckdb_rows(data_dir, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = sorted_rows(spark_rows(df, digits))
    exp = sorted_rows([tuple(norm(x, digits) for x in r) for r in expected])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got_n = [tuple(float(x) if isinstance(x, int) and not isinstance(x, bool) else x for x in r) for r in got]
    exp_n = [tuple(float(x) if isinstance(x, int) and not isinstance(x, bool) else x for x in r) for r in exp]
    for g, e in zip(got_n, exp_n):
        assert g == e, f"\n got {g}\n exp {e}"
