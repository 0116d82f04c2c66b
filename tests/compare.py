"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "shop_orders", "order_items", "customers", "sellers", "products", "product_translation",
    "payments", "reviews", "geolocation",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, source_dir: str, sql: str, digits: int = 6) -> None:
    """Multiset equality of rows (floats rounded to ``digits``), columns by name."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(source_dir, sql)
    assert list(scols) == list(dcols), f"columns differ: {scols} vs {dcols}"
    s = Counter(tuple(_norm(v, digits) for v in r) for r in srows)
    d = Counter(tuple(_norm(v, digits) for v in r) for r in drows)
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} rows only in DuckDB, e.g. {list(only_d)[:3]}"
    )
