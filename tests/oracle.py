"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

RETAIL_TABLES = ("product", "product_feed", "shopper", "shop_order", "order_items")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per retail table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RETAIL_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize(df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, normalize(cur.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    """Spark and DuckDB give the same columns and the same rows (as a multiset, or in
    order when ``ordered``). Returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} duckdb {d_cols}"
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}"
        )
    return len(s_rows)
