"""Sources and sinks round trips, the warehouse refresh and its invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling import entrypoints as E
from starling.plans.pipeline import Pipeline
from starling.plans.warehouse import WAREHOUSE_TABLES, WarehouseLoad
from tests.compare import assert_same_rows


def same(a, b):
    assert_same_rows(a.columns, a.collect(), b.columns, b.collect())


def test_csv_round_trip(spark, odd_dir):
    same(E.csv_round_trip(spark, odd_dir), E.clean_orders(spark, odd_dir))


def test_csv_reads_tokens_bom_and_quotes(spark, tmp_path):
    p = tmp_path / "t.csv"
    # Made-up extract: a byte-order mark, CRLF ends, a doubled quote and missing-value tokens.
    p.write_bytes('﻿a,b\r\n"x ""y""",NA\r\n,z\r\n'.encode("utf-8"))
    from starling.sources.csv import csv_scan
    rows = [tuple(r) for r in csv_scan(spark, str(p)).collect()]
    assert rows == [('x "y"', None), (None, "z")]


def test_text_round_trip(spark, odd_dir):
    back = E.review_text_round_trip(spark, odd_dir)
    want = E.clean_reviews(spark, odd_dir).orderBy("line_no").collect()
    got = back.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [r.value for r in got] == [r.value for r in want]


def test_register_cleaned_extracts(spark, small_dir):
    got = {r.table_name: (r.row_count, r.column_count)
           for r in E.register_cleaned_extracts(spark, small_dir).collect()}
    for s in ("geolocation", "customers", "orders", "order_items"):
        df = getattr(E, f"clean_{s}")(spark, small_dir)
        assert got[s] == (df.count(), len(df.columns))


def test_staging_table_replace(spark, small_dir):
    same(E.staging_table_replace(spark, small_dir), E.stage_geolocation(spark, small_dir))


def test_declared_tables(spark):
    cols = E.create_warehouse_tables(spark, "unused")
    tables = {(r.database.split("_")[0], r.table_name) for r in cols.collect()}
    assert len([t for t in tables if t[0] == "staging"]) == 8
    assert len([t for t in tables if t[0] == "warehouse"]) == 11


def test_refresh_refuses_to_write_where_it_reads(spark, small_dir, tmp_path):
    b = Pipeline(spark, small_dir, work_dir=str(tmp_path / "b"))
    first = b.warehouse.tables()
    with pytest.raises(ValueError):
        WarehouseLoad(spark, b.staged_tables(), b.warehouse.output, dt.datetime(2019, 8, 1),
                      previous=first)


def test_reload_changes_nothing(spark, small_dir):
    rows = E.reload_unchanged_sources(spark, small_dir).collect()
    assert {r.table_name for r in rows} == set(WAREHOUSE_TABLES)
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in rows)


def test_warehouse_keys_resolve(spark, odd_dir):
    b = E.warehouse_build(spark, odd_dir)
    fact = b.table("item_sale_fact")
    life = b.table("item_lifecycle_fact")
    assert fact.count() == fact.select("order_id", "order_item_id").distinct().count()
    assert life.select("order_id", "order_item_id").exceptAll(
        fact.select("order_id", "order_item_id")).count() == 0
    checks = [("product_key", "all_product_dim"), ("durable_product_key", "current_product_dim"),
              ("customer_key", "all_customer_dim"), ("durable_customer_key", "current_customer_dim"),
              ("seller_key", "seller_dim"), ("sale_indicator_key", "sale_indicator_dim")]
    for col, dim in checks:
        assert fact.join(b.table(dim).select(col), col, "left_anti").count() == 0, col
    drops = {r.reason: r.item_count for r in E.fact_drop_reasons(spark, odd_dir).collect()}
    assert b.staged("order_items").count() == fact.count() + sum(drops.values())


def test_reject_counts_add_up(spark, odd_dir):
    for r in E.cleaning_reject_counts(spark, odd_dir).collect():
        assert r.input_rows == r.kept_rows + r.dropped_rows + r.duplicate_rows
    rejects = E.clean_orders_rejects(spark, odd_dir).count()
    b = E.warehouse_build(spark, odd_dir)
    from starling.plans.cleaning import clean_orders_passed
    assert b.raw("raw_orders").count() == rejects + clean_orders_passed(
        b.raw("raw_orders"), b.as_of).count()


def test_fact_pages(spark, small_dir):
    pages = E.fact_load_pages(spark, small_dir)
    n = pages.count()
    assert pages.agg(F.max("page_no")).first()[0] == (n - 1) // 10_000 + 1
    assert pages.select("order_id", "order_item_id").distinct().count() == n


def test_approximations_within_bounds(spark, small_dir):
    b = E.warehouse_build(spark, small_dir)
    fact = b.table("item_sale_fact")
    exact = {r.month: r.n for r in fact.groupBy(F.trunc("purchase_date_key", "month").alias("month"))
             .agg(F.count_distinct("durable_customer_key").alias("n")).collect()}
    for r in E.approx_distinct_buyers_by_month(spark, small_dir).collect():
        assert abs(r.buyers_estimate - exact[r.month]) <= 0.05 * exact[r.month]
    items = b.staged("order_items")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    listed = {r.product_id: r.items_estimate for r in E.approx_top_products(spark, small_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(listed)
    assert all(counts[p] >= 0.005 * n and abs(v - counts[p]) <= 0.001 * n for p, v in listed.items())
