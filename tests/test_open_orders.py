"""Orders under way: which count as open, and what is reported about them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starling.plans.cleaning import ORDER_COLUMNS, clean_orders, unfinished_orders
from starling.plans.reports import open_orders

AS_OF = dt.datetime(2019, 7, 1)
# Made-up orders: id, customer, status, purchase, approval, carrier, delivery, estimate.
ORDERS = [
    ("transit", "c1", "shipped", "2019-06-01 10:00:00", "2019-06-02 00:00:00",
     "2019-06-11 23:00:00", None, "2019-06-21 00:00:00"),
    ("handover", "c2", "Invoiced ", "2019-06-01 10:00:00", "2019-06-29 00:00:00", "NA", "", "2019-07-09 00:00:00"),
    ("approval", "c3", "created", "2019-06-30 23:59:59", None, None, None, "2019-07-09 00:00:00"),
    ("skipped", "c4", "shipped", "2019-06-01 10:00:00", None, "2019-06-30 00:00:00", None, "2019-07-09 00:00:00"),
    ("twice", "c6", "created", "2019-06-01 10:00:00", None, None, None, "2019-07-09 00:00:00"),
    ("twice", "c5", "created", "2019-06-01 10:00:00", None, None, None, "2019-07-09 00:00:00"),
    # Not open: delivered, finished elsewhere, canceled, unparsable, out of order, in the future.
    ("done", "c7", "shipped", "2019-06-01 10:00:00", "2019-06-01 10:00:00", "2019-06-02 10:00:00",
     "2019-06-03 10:00:00", "2019-07-09 00:00:00"),
    ("done", "c7", "shipped", "2019-06-01 10:00:00", None, None, None, "2019-07-09 00:00:00"),
    ("canceled", "c8", "canceled", "2019-06-01 10:00:00", None, None, None, "2019-07-09 00:00:00"),
    ("bad", "c9", "created", "2019-06-01 10:00:00", "2019-02-30 00:00:00", None, None, "2019-07-09 00:00:00"),
    ("order", "c9", "shipped", "2019-06-05 10:00:00", None, "2019-06-02 00:00:00", None, "2019-07-09 00:00:00"),
    ("future", "c9", "shipped", "2019-06-05 10:00:00", None, "2019-07-02 00:00:00", None, "2019-07-09 00:00:00"),
    ("estimate", "c9", "created", "2019-06-05 10:00:00", None, None, None, "2019-06-04 00:00:00"),
]


def test_open_orders(spark):
    raw = spark.createDataFrame(ORDERS, ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    items = spark.createDataFrame(
        [("transit", 1, Decimal("10.00"), Decimal("1.50")), ("transit", 2, Decimal("5.00"), Decimal("0.00")),
         ("done", 1, Decimal("9.00"), Decimal("0.00"))],
        "order_id string, order_item_id int, price decimal(12,2), freight_value decimal(12,2)")
    got = open_orders(unfinished_orders(raw, AS_OF), clean_orders(raw, AS_OF), items, AS_OF)
    assert {tuple(r) for r in got.collect()} == {
        ("transit", "c1", "in_transit", 20, 10, 2, Decimal("16.50")),
        ("handover", "c2", "awaiting_handover", 2, 0, 0, Decimal("0.00")),
        ("approval", "c3", "awaiting_approval", 1, 0, 0, Decimal("0.00")),
        ("skipped", "c4", "in_transit", 1, 0, 0, Decimal("0.00")),
        ("twice", "c5", "awaiting_approval", 30, 0, 0, Decimal("0.00")),
    }
    assert got.count() == 5
