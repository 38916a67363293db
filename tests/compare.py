"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("catalog_pages", "sales_sheet_rows", "stock_counts", "product_lookups", "run_history")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, rel: float):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if rel == 0:
            return v + 0.0
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df, rel: float = 0.0):
    return [tuple(_norm(v, rel) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, rel: float = 0.0):
    return [tuple(_norm(v, rel) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5):
    """Multiset difference both ways (empty lists mean equal)."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
