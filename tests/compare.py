"""Comparing a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = (
    "raw_geolocation", "raw_customers", "raw_sellers", "raw_products", "category_translation",
    "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "review_lines",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def canon(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    return ("str", str(v))


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    a = Counter(tuple(canon(v) for v in r) for r in spark_rows)
    b = Counter(tuple(canon(v) for v in r) for r in ref_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert a == b, f"rows differ: {len(spark_rows)} vs {len(ref_rows)}; spark only {only_a}; reference only {only_b}"
