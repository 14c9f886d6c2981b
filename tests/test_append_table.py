"""Append-only tables: finished loads only, columns by name, and ledgers that balance."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starling.plans import facts as X
from starling.schemas import SALE_LEDGER, TableSpec
from starling.session import new_run_dir
from starling.sources import append_table
from starling.sources.append_table import AppendTable

SPEC = TableSpec("t", (("k", "int"), ("v", "string"), ("w", "double")), primary_key=("k",),
                 defaults={"v": "'none'"})


def test_columns_are_matched_by_name(spark):
    table = AppendTable(spark, new_run_dir(spark, "append_test"), SPEC)
    assert table.rows().columns == ["k", "v", "w", "load"] and table.rows().count() == 0
    assert table.append(spark.createDataFrame([("a", 1)], "v string, k bigint")) == 1
    assert table.append(spark.createDataFrame([(2,)], "k int")) == 2
    assert sorted(map(tuple, table.rows().collect())) == [(1, "a", None, 1), (2, "none", None, 2)]
    with pytest.raises(ValueError, match="other"):
        table.append(spark.createDataFrame([(3, 3)], "k int, other int"))
    assert table.append_unseen(spark.createDataFrame([(2, "x"), (3, "y")], "k int, v string")) == 3
    assert sorted(r.k for r in table.rows().collect()) == [1, 2, 3]


def test_stopped_load_stays_unseen(spark, monkeypatch):
    table = AppendTable(spark, new_run_dir(spark, "append_test"), SPEC)
    table.append(spark.createDataFrame([(1,)], "k int"))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(append_table, "enter_load", stop)
        with pytest.raises(RuntimeError):
            table.append(spark.createDataFrame([(2,)], "k int"))
    assert [r.k for r in table.rows().collect()] == [1]
    assert table.append(spark.createDataFrame([(2,)], "k int")) == 2
    assert sorted((r.k, r.load) for r in table.rows().collect()) == [(1, 1), (2, 2)]


def test_ledger_sums_to_latest_amounts(spark):
    ledger = AppendTable(spark, new_run_dir(spark, "ledger_test"), SALE_LEDGER)
    loads = [{"a": ("5.00", "1.00"), "b": ("7.00", "0.00")},
             {"a": ("6.50", "1.00"), "c": ("1.00", "1.00")},
             {"a": ("5.00", "2.00"), "b": ("7.00", "0.00"), "c": ("1.00", "1.00")}]
    sizes = []
    for load in [*loads, loads[-1]]:
        items = spark.createDataFrame(
            [(k, 1, Decimal(p), Decimal(f)) for k, (p, f) in load.items()],
            "order_id string, order_item_id int, price decimal(12,2), freight_value decimal(12,2)")
        ledger.append(X.sale_entries(items, ledger.rows()))
        sizes.append(ledger.rows().count())
    assert sizes == [2, 5, 7, 7]
    sums = {}
    for r in ledger.rows().collect():
        assert r.total_amount == r.price + r.freight_value
        old = sums.get(r.order_id, (0, 0))
        sums[r.order_id] = (old[0] + r.price, old[1] + r.freight_value)
    assert sums == {k: tuple(map(Decimal, v)) for k, v in loads[-1].items()}
