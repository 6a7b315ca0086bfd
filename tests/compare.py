"""Compare a Spark result with rows computed another way (DuckDB or Python)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "shipment_lines", "shipment_feed", "city_weather", "weather_pulls",
    "geocode_responses", "history_responses", "open_orders",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol: float = 1e-9):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _same(u, v, tol), f"row {i} col {j}: {u!r} != {v!r}\n  actual {x}\n  expected {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
