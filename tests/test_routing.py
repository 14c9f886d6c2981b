"""The nearest seller of each sold product."""

from __future__ import annotations

import math
import re

from starling.plans.routing import TIE_KM, nearest_product_seller
from tests.test_plans import plan_text

SELLERS, BUYERS = 12, 15


def _place(i: int) -> tuple[float, float]:
    return -30.0 + i * 7.3 % 25, -60.0 + i * 11.9 % 22


def _km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (p, x), (q, y) = [(math.radians(lat), math.radians(lng)) for lat, lng in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _jobs_result(spark):
    places = [(f"g{i}", *_place(i)) for i in range(SELLERS + BUYERS)]
    sales = [(f"o{b}", s, "p", f"s{s:02}", f"c{b}") for b in range(BUYERS) for s in range(SELLERS)]
    return nearest_product_seller(
        spark.createDataFrame(sales, "order_id string, order_item_id int, "
                              "durable_product_key string, seller_key string, customer_key string"),
        spark.createDataFrame([(f"s{s:02}", f"id{s:02}", f"g{s}") for s in range(SELLERS)],
                              "seller_key string, seller_id string, seller_geolocation_key string"),
        spark.createDataFrame([(f"c{b}", f"g{SELLERS + b}") for b in range(BUYERS)],
                              "customer_key string, customer_geolocation_key string"),
        spark.createDataFrame(places, "geolocation_key string, latitude double, longitude double"))


def test_nearest_seller_is_the_one_found_by_comparing_all(spark):
    rows = _jobs_result(spark).collect()
    assert len(rows) == SELLERS * BUYERS
    for row in rows:
        buyer = _place(SELLERS + int(row.order_id[1:]))
        ways = [_km(_place(s), buyer) for s in range(SELLERS)]
        near = min(s for s, km in enumerate(ways) if km <= min(ways) + TIE_KM)
        assert row.nearest_seller_id == f"id{near:02}"
        assert math.isclose(row.nearest_km, min(ways), abs_tol=1e-6)
        assert math.isclose(row.distance_km, ways[row.order_item_id], abs_tol=1e-6)


def test_pairs_of_cells_and_sellers_are_not_sorted(spark):
    """They are many more than the sales, so sorting them would fill the disk."""
    windows = re.findall(r"Window \[.*", plan_text(_jobs_result(spark)))
    assert len(windows) == 1 and "place#" in windows[0]
