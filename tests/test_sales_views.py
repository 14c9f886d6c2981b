"""Reports over the facts, compared with plain Python over the collected tables."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from starling import entrypoints as E
from starling.plans import kept_warehouse as K
from starling.plans.reports import category_sales_then_and_now, rank_score
from starling.session import new_run_dir


@pytest.fixture(params=["small", "odd"])
def source(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_products_bought_together(spark, source):
    ids = {r.durable_product_key: r.product_id
           for r in E.load_current_product_dim(spark, source).collect()}
    baskets = defaultdict(set)
    for r in E.load_item_sale_fact(spark, source).collect():
        baskets[r.order_id].add(ids[r.durable_product_key])
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    got = E.products_bought_together(spark, source).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b)
            for r in got} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert len(got) == len(pairs)
    for r in got:
        assert r.lift == pytest.approx(r.orders_together * len(baskets) / (r.orders_a * r.orders_b))


def test_customer_rfm_scores(spark, source):
    got = E.customer_rfm_scores(spark, source).collect()
    buyers = {r.durable_customer_key for r in E.load_item_sale_fact(spark, source).collect()}
    assert len(got) == len(buyers)
    for measure, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"),
                           ("revenue", "value_score")):
        values = [r[measure] for r in got]
        for r in got:
            below = sum(v < r[measure] for v in values)
            assert r[score] == 1 + 5 * below // len(got)


@pytest.mark.parametrize("values", [[], [7], [1, 1, 2], [3, 3, 3, 3, 3, 3], list(range(11))])
def test_rank_score_of_few_and_tied_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.select("v", rank_score(df, "v").alias("s")).collect()
    assert [r.s for r in got] == [1 + 5 * sum(w < r.v for w in values) // len(values) for r in got]


def test_seller_daily_backlog(spark, source):
    sellers = {r.seller_key: r.seller_id for r in E.load_seller_dim(spark, source).collect()}
    want = defaultdict(Counter)
    for r in E.load_item_lifecycle_fact(spark, source).collect():
        day = r.purchase_date_key
        while day < r.arrival_date_key:
            stage = ("awaiting_approval" if day < r.approval_date_key else
                     "awaiting_handover" if day < r.delivery_date_key else "in_transit")
            counts = want[sellers[r.seller_key], day]
            counts.update(["open_items", stage])
            counts["overdue"] += r.estimated_arrival_date_key < day
            day += dt.timedelta(days=1)
    got = E.seller_daily_backlog(spark, source)
    names = got.columns[2:]
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r.seller_id, r.snapshot_date): [r[n] for n in names] for r in rows} == {
        k: [c[n] for n in names] for k, c in want.items()}


def test_published_sales_hold_every_item_once(spark, source):
    fact = {(r.order_id, r.order_item_id): r
            for r in E.load_item_sale_fact(spark, source).collect()}
    products = {r.product_key: r for r in E.load_all_product_dim(spark, source).collect()}
    places = {r.geolocation_key: r for r in E.load_geolocation_dim(spark, source).collect()}
    customers = {r.customer_key: r for r in E.load_all_customer_dim(spark, source).collect()}
    rows = E.publish_sales_table(spark, source).collect()
    assert len(rows) == len(fact)
    for r in rows:
        f = fact[r.order_id, r.order_item_id]
        place = places.get(customers[f.customer_key].customer_geolocation_key)
        assert (r.purchase_date, r.total_amount) == (f.purchase_date_key, f.total_amount)
        assert r.product_id == products[f.product_key].product_id
        assert r.category == products[f.product_key].category
        assert (r.customer_city, r.customer_state) == (
            (place.city, place.state) if place else (None, None))
        hour = int(f.purchase_time_key[:2])
        assert r.purchase_period == ("morning" if 5 <= hour < 12 else "afternoon" if
                                     12 <= hour < 18 else "evening" if 18 <= hour < 22 else "night")


def test_one_month_is_read_alone(spark, small_dir):
    sales = E.publish_sales_table(spark, small_dir)
    folders = {f.rsplit("/", 2)[-2] for f in sales.inputFiles()}
    assert folders == {f"month={r.purchase_date:%Y-%m}" for r in sales.collect()}


def test_category_then_and_now(spark):
    fact = spark.createDataFrame([("v1", "p", 2), ("v2", "p", 3), ("w", "q", 5)],
                                 "product_key string, durable_product_key string, a int"
                                 ).selectExpr("product_key", "durable_product_key",
                                              "cast(a as decimal(12,2)) as total_amount")
    history = spark.createDataFrame([("v1", "toys"), ("v2", None), ("w", "toys")],
                                    "product_key string, category string")
    now = spark.createDataFrame([("p", None), ("q", "garden")],
                                "durable_product_key string, category string")
    got = category_sales_then_and_now(fact, history, now).collect()
    assert {r.category: tuple(map(int, r[1:])) for r in got} == {
        "toys": (2, 7, 0, 0), None: (1, 3, 2, 5), "garden": (0, 0, 1, 5)}


def test_kept_warehouse_over_three_loads(spark, small_dir):
    location = new_run_dir(spark, "kept_warehouse_test")
    assert K.latest_warehouse(spark, location) is None
    before = {}
    for run, as_of in enumerate((dt.datetime(2018, 7, 1), dt.datetime(2019, 1, 1),
                                 dt.datetime(2019, 7, 1)), 1):
        counts = E.update_warehouse(spark, small_dir, location, as_of).collect()
        assert len(counts) == 11
        fact = {(r.order_id, r.order_item_id): r for r in
                K.latest_warehouse(spark, location)["item_sale_fact"].collect()}
        assert len(fact) > len(before)
        assert all(fact[k] == r for k, r in before.items())
        before = fact
    runs = Counter(r.run for r in K.item_origins(spark, location).collect())
    assert set(runs) == {1, 2, 3} and sum(runs.values()) == len(before)
    with pytest.raises(ValueError):
        E.update_warehouse(spark, small_dir, location, dt.datetime(2019, 7, 1))
    # A load that stopped before it was logged leaves the latest state as it was.
    assert len(K.finished_loads(spark, location)) == 3
