"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "locations", "forecast_fetches", "admin_region", "city", "weather_detail",
    "events", "customer", "nation",
)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def run_sql(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def multiset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_rows, sql_rows, digits=6, ordered=False, label=""):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in sql_rows]
    if ordered:
        na = [tuple(_norm(v, digits) for v in r) for r in a]
        nb = [tuple(_norm(v, digits) for v in r) for r in b]
        assert na == nb, f"{label}: ordered rows differ; first diff at " + str(
            next((i, x, y) for i, (x, y) in enumerate(zip(na, nb)) if x != y) if len(na) == len(nb) else (len(na), len(nb))
        )
        return
    ma, mb = multiset(a, digits), multiset(b, digits)
    if ma != mb:
        only_a = list((ma - mb).elements())[:5]
        only_b = list((mb - ma).elements())[:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only spark {only_a}; only sql {only_b}")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
