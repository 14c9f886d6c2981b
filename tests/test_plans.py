"""Physical plan checks: no Python evaluation, no cartesian product, windows only where they run
over bounded, pre-aggregated rows, and results that do not depend on the input partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling import entrypoints as E
from starling.operators.scd import scd2_merge
from starling.plans import cleaning as C
from starling.plans import reports as R
from starling.plans.facts import one_order_per_id
from starling.plans.pipeline import CLEAN_SUBJECTS, Pipeline, pipeline_for
from starling.plans.runs import rows_not_in
from starling.plans.warehouse import WAREHOUSE_TABLES, WarehouseLoad
from starling.sources.colocated import bucket_count
from tests.compare import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
# Windows with no partition key are allowed only over one row per day or over a top-20 list.
GLOBAL_WINDOW_OK = {"daily_sales_running_total", "top_sellers_by_revenue"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, small_dir, tmp_path_factory):
    return Pipeline(spark, small_dir, work_dir=str(tmp_path_factory.mktemp("plans")))


def frames(spark, small_dir, build):
    out = {f"clean_{s}": build.clean_frame(s) for s in CLEAN_SUBJECTS}
    for s in ("geolocation", "products", "customers", "sellers", "orders", "order_items",
              "order_payments", "order_reviews"):
        out[f"stage_{s}"] = build.stage_frame(s)
    wh = build.warehouse
    for t in WAREHOUSE_TABLES:
        if t not in ("sale_indicator_dim",):
            out[t] = wh.frame(t)
    t = build.table
    out["monthly_sales_by_category"] = R.monthly_sales_by_category(t("item_sale_fact"),
                                                                   t("current_product_dim"))
    out["seller_scorecard"] = R.seller_scorecard(t("item_sale_fact"), t("item_lifecycle_fact"),
                                                 t("seller_dim"), build.staged("order_reviews"))
    out["category_price_stats"] = R.category_price_stats(t("item_sale_fact"), t("current_product_dim"))
    out["cohort_retention"] = R.cohort_retention(t("item_sale_fact"))
    out["daily_sales_running_total"] = R.daily_sales_running_total(t("item_sale_fact"))
    out["top_sellers_by_revenue"] = R.top_sellers_by_revenue(t("item_sale_fact"), t("seller_dim"))
    out["review_word_counts"] = R.review_word_counts(build.clean("reviews"))
    return out


def test_plans_stay_in_the_jvm_and_avoid_all_pairs(spark, small_dir, build):
    for name, df in frames(spark, small_dir, build).items():
        text = plan_text(df)
        assert not any(n in text for n in PYTHON_NODES), name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        if name not in GLOBAL_WINDOW_OK:
            for line in text.splitlines():
                if "Window [" in line:
                    assert "], [" in line and not line.rstrip().endswith("[]"), (name, line)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_geolocation.parquet")
    a = C.clean_geolocation(raw)
    b = C.clean_geolocation(raw.repartition(7, F.rand(3)))
    assert_same_rows(a.columns, a.collect(), b.columns, b.collect())
    orders = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    a = C.clean_orders(orders, "2019-07-01 00:00:00")
    b = C.clean_orders(orders.repartition(5), "2019-07-01 00:00:00")
    assert_same_rows(a.columns, a.collect(), b.columns, b.collect())


def test_written_layers_read_back_equal(spark, small_dir):
    b = E.warehouse_build(spark, small_dir)
    for s in ("customers", "order_items"):
        a, w = b.clean_frame(s), b.clean(s)
        assert_same_rows(a.columns, a.collect(), w.columns, w.collect())


def test_orders_items_and_payments_join_without_a_shuffle(spark, build, monkeypatch):
    monkeypatch.setattr("starling.sources.colocated.BUCKET_BYTES", 1 << 10)
    b = Pipeline(spark, build.source, work_dir=f"{build.work_dir}/colocated")
    t = b.staged_tables()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paid = (t["order_items"].join(one_order_per_id(t["orders"]), "order_id")
                .join(t["order_payments"], "order_id"))
        assert "Exchange" not in plan_text(paid)
        assert plan_text(paid).count("SortMergeJoin") == 2
        assert paid.count() == t["order_items"].join(t["order_payments"], "order_id").count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_bucket_fits_one_task_however_large_the_extract(spark, tmp_path):
    with open(tmp_path / "raw_order_items.parquet", "wb") as extract:
        extract.truncate(1 << 30)
    assert (1 << 30) / bucket_count(spark, str(tmp_path)) <= 16 << 20


def test_a_later_load_joins_only_the_items_that_a_fact_lacks(spark, build, tmp_path):
    first = build.warehouse.tables()
    fact = first["item_sale_fact"]
    lost = fact.agg(F.min("order_id")).first()[0]
    first["item_sale_fact"] = fact.where(F.col("order_id") != lost)
    second = WarehouseLoad(spark, build.staged_tables(), str(tmp_path), build.as_of, first)
    assert {r.order_id for r in second.table("fact_base").select("order_id").collect()} == {lost}
    assert rows_not_in(second.table("item_sale_fact"), fact).count() == 0
    assert second.table("item_sale_fact").count() == fact.count()


def test_rows_are_compared_by_digest_with_null_equal_to_null(spark):
    schema = "a string, b string"
    old = spark.createDataFrame([("1", None), ("2", "b")], schema)
    new = spark.createDataFrame([("1", None), (None, "1"), ("2", "c"), ("null", None)], schema)
    missing = rows_not_in(new, old)
    assert missing.columns == ["digest"] and missing.count() == 3


def test_cleaned_items_are_staged_without_a_shuffle(spark, build, monkeypatch):
    monkeypatch.setattr("starling.sources.colocated.BUCKET_BYTES", 1 << 10)
    b = Pipeline(spark, build.source, work_dir=f"{build.work_dir}/cleaned_by_order")
    for subject in ("order_items", "order_payments"):
        assert "Exchange hashpartitioning" not in plan_text(b.stage_frame(subject))


def test_builds_at_two_load_times_share_what_does_not_depend_on_it(spark, small_dir):
    early, late = [pipeline_for(spark, small_dir, dt.datetime(year, 1, 1)) for year in (2018, 2019)]
    for subject in ("geolocation", "products", "customers", "sellers"):
        assert early.staged(subject).inputFiles() == late.staged(subject).inputFiles()
    assert early.clean("order_items").inputFiles() == late.clean("order_items").inputFiles()
    last = [b.staged("orders").agg(F.max("order_purchase_timestamp")).first()[0]
            for b in (early, late)]
    assert last[0] <= early.as_of < last[1] <= late.as_of


def test_a_history_merge_shuffles_each_input_once(spark):
    now = dt.datetime(2019, 7, 1)
    members = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "id string, place int")
    history = scd2_merge(None, members, "id", ["place"], now, "version", "member")
    source = spark.createDataFrame([("a", 2), ("d", 1)], "id string, place int")
    gone = spark.createDataFrame([("b",), ("b",), ("d",)], "id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = scd2_merge(history, source, "id", ["place"], dt.datetime(2019, 8, 1), "version",
                            "member", expire_also=gone)
        assert plan_text(merged).count("Exchange hashpartitioning") == 3
        assert sorted(merged.select("id", "place", "current_flag").collect()) == [
            ("a", 1, "is_expired"), ("a", 2, "is_current"), ("b", 1, "is_expired"),
            ("c", 1, "is_current"), ("d", 1, "is_current")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
