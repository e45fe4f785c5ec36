"""Shared test helpers: DuckDB views over the stored tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("visit_actions", "visit_log_lines", "product_info", "city_info",
               "ad_click_records", "word_lines", "number_lines", "user_json_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, expected: list[tuple], ordered: bool = False):
    got = spark_rows(df)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == \
            [tuple(_norm(x) for x in r) for r in expected]
    else:
        a, b = normalize(got), normalize(expected)
        assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        assert not diff, f"first differences: {diff}"
