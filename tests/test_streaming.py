"""Streaming jobs: split into micro-batches, stopped and restarted from the checkpoint, they end
with exactly the batch result, nothing lost and nothing doubled."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starling.config import DEFAULT_AS_OF
from starling.plans import cleaning as C
from starling.plans.pipeline import Pipeline
from starling.streaming import jobs as S
from tests.compare import assert_same_rows


def split_table(src: str, out_dir: str, parts: int) -> list[str]:
    """Write a Parquet table as ``parts`` files in table order; returns the file paths."""
    t = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:05d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def staged_run(tmp_path, src: str, parts: int = 4):
    """Half of the files arrive, the job runs and stops; the rest arrive and it restarts."""
    all_dir = tmp_path / f"all-{uuid.uuid4().hex}"
    files = split_table(src, str(all_dir), parts)
    incoming = tmp_path / f"in-{uuid.uuid4().hex}"
    incoming.mkdir()
    half = parts // 2
    for f in files[:half]:
        os.link(f, incoming / os.path.basename(f))

    def arrive_rest():
        for f in files[half:]:
            os.link(f, incoming / os.path.basename(f))
    return str(incoming), arrive_rest


@pytest.fixture
def work(tmp_path):
    return tmp_path


def test_clean_orders_stream_restart(spark, medium_dir, work):
    src = f"{medium_dir}/raw_orders.parquet"
    incoming, rest = staged_run(work, src)
    sink, ckpt = str(work / "sink"), str(work / "ckpt")
    S.run_clean_orders(spark, incoming, sink, ckpt, DEFAULT_AS_OF, files_per_batch=1)
    rest()
    S.run_clean_orders(spark, incoming, sink, ckpt, DEFAULT_AS_OF, files_per_batch=1)
    S.run_clean_orders(spark, incoming, sink, ckpt, DEFAULT_AS_OF, files_per_batch=1)
    got = spark.read.parquet(sink)
    want = C.clean_orders(spark.read.parquet(src), DEFAULT_AS_OF)
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect())


def test_daily_orders_stream_restart(spark, medium_dir, work):
    src = f"{medium_dir}/raw_orders.parquet"
    incoming, rest = staged_run(work, src)
    sink, ckpt = str(work / "days"), str(work / "ckpt_days")
    S.run_daily_orders(spark, incoming, sink, ckpt, DEFAULT_AS_OF, files_per_batch=1)
    rest()
    S.run_daily_orders(spark, incoming, sink, ckpt, DEFAULT_AS_OF, files_per_batch=1)
    got = S.read_days(spark, sink)
    clean = C.clean_orders(spark.read.parquet(src), DEFAULT_AS_OF)
    want = clean.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"))
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect())


def test_review_lines_stream_restart(spark, medium_dir, work):
    src = f"{medium_dir}/review_lines.parquet"
    incoming, rest = staged_run(work, src)
    sink, ckpt = str(work / "lines"), str(work / "ckpt_lines")
    S.run_clean_review_lines(spark, incoming, sink, ckpt, files_per_batch=1)
    rest()
    S.run_clean_review_lines(spark, incoming, sink, ckpt, files_per_batch=1)
    got = spark.read.parquet(sink)
    want = C.clean_reviews(spark.read.parquet(src))
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect())
    assert got.select("line_no").distinct().count() == got.count()


def test_sale_fact_stream_restart(spark, small_dir, work):
    build = Pipeline(spark, small_dir, DEFAULT_AS_OF, work_dir=str(work / "build"))
    build.staged_tables()
    static = {"orders": build.staged("orders"), "order_payments": build.staged("order_payments")}
    for t in ("all_customer_dim", "all_product_dim", "seller_dim", "sale_indicator_dim"):
        static[t] = build.table(t)
    one = str(work / "items_one")
    build.staged("order_items").coalesce(1).write.parquet(one)
    incoming, rest = staged_run(work, one)
    sink, ckpt = str(work / "fact"), str(work / "ckpt_fact")
    (work / "fact" / "_temporary").mkdir(parents=True)  # left by a stopped first write
    S.run_item_sale_fact(spark, incoming, sink, ckpt, static, files_per_batch=1)
    rest()
    S.run_item_sale_fact(spark, incoming, sink, ckpt, static, files_per_batch=1)
    got = S.read_sale_facts(spark, sink)
    want = build.table("item_sale_fact")
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect())
    # A second stream over the same items into the same sink (a fresh checkpoint, as after a
    # lost checkpoint) appends nothing: the items are already in the sink.
    S.run_item_sale_fact(spark, incoming, sink, str(work / "ckpt_fact_again"), static)
    again = S.read_sale_facts(spark, sink)
    assert_same_rows(again.columns, again.collect(), want.columns, want.collect())
