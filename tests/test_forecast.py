"""Forecasts of category sales from made-up weekly sales whose future is known."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starling import entrypoints as E
from starling.plans.forecast import forecast_category_sales

START = dt.date(2019, 2, 4)
SALES = "durable_product_key string, purchase_date_key date"
PRODUCTS = "durable_product_key string, category string"


def _forecast(spark, weekly, products=(("p", "toys"),)):
    """``weekly`` gives the items of each product, keyed by weeks before the start."""
    rows = [(product, START - dt.timedelta(days=7 * back - i % 7))
            for product, counts in weekly.items() for back, n in counts.items() for i in range(n)]
    fact = spark.createDataFrame(rows, SALES)
    got = forecast_category_sales(fact, spark.createDataFrame(list(products), PRODUCTS), START)
    return {(r.category, r.week_start): r.forecast_items for r in got.collect()}


def test_steady_sales_go_on(spark):
    weekly = {"p": dict.fromkeys(range(1, 111), 6), "unlisted": dict.fromkeys(range(1, 111), 2)}
    got = _forecast(spark, weekly)
    weeks = [START + dt.timedelta(days=7 * i) for i in range(12)]
    assert set(got) == {(c, w) for c in ("toys", None) for w in weeks}
    for (category, _), items in got.items():
        assert items == pytest.approx(6 if category else 2)


def test_growth_and_season_go_on(spark):
    def items(back):  # Grows by one every four weeks; the fifth coming week doubles each year.
        return round((40 - back / 4) * (2 if (back - 1) % 52 in range(46, 49) else 1))
    got = _forecast(spark, {"p": {back: items(back) for back in range(1, 120)}})
    values = [got["toys", START + dt.timedelta(days=7 * i)] for i in range(12)]
    assert max(values) == max(values[3:7]) > 1.5 * values[11]
    assert values[11] > 38


def test_few_or_no_sales(spark):
    assert _forecast(spark, {}) == {}
    assert all(v == 0 for v in _forecast(spark, {"p": {70: 3}}).values())
    assert all(v > 0 and math.isfinite(v) for v in _forecast(spark, {"p": {1: 1}}).values())


def test_better_than_last_year(spark, medium_dir):
    products = {r.durable_product_key: r.category
                for r in E.load_current_product_dim(spark, medium_dir).collect()}
    forecast = {(r.category, r.week_start): r.forecast_items
                for r in E.forecast_category_sales(spark, medium_dir).collect()}
    actual, before = dict.fromkeys(forecast, 0), dict.fromkeys(forecast, 0)
    for r in E.load_item_sale_fact(spark, medium_dir).collect():
        week = r.purchase_date_key - dt.timedelta(days=r.purchase_date_key.weekday())
        for counts, key in ((actual, week), (before, week + dt.timedelta(days=364))):
            if (products.get(r.durable_product_key), key) in counts:
                counts[products.get(r.durable_product_key), key] += 1
    assert sum(forecast.values()) == pytest.approx(sum(actual.values()), rel=0.2)
    assert (sum(abs(forecast[k] - actual[k]) for k in actual)
            < 0.95 * sum(abs(before[k] - actual[k]) for k in actual))
