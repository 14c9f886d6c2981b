"""Ranks of values and tables read page by page."""

from __future__ import annotations

from collections import Counter

import pytest

from starling.operators.paging import read_page, value_ranks, write_pages


@pytest.mark.parametrize("values", [[], [None], [5], [1] * 95 + [0, 2, 2, None], list(range(50))])
def test_value_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    present = [v for v in values if v is not None]
    got = {r.v: (r.rows, r.rows_below) for r in value_ranks(df, "v").collect()}
    assert got == {v: (n, sum(w < v for w in present)) for v, n in Counter(present).items()}


def test_pages_are_read_alone(spark, tmp_path):
    df = spark.range(95, -1, -1).toDF("id").repartition(7)
    folder = str(tmp_path / "pages")
    assert write_pages(df, ["id"], 10, folder).count() == 96
    assert [r.id for r in read_page(spark, folder, 3).collect()] == list(range(20, 30))
    assert [r.id for r in read_page(spark, folder, 10).collect()] == list(range(90, 96))
    assert read_page(spark, folder, 11).count() == 0
    plan = read_page(spark, folder, 3)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page_no,3)" in plan
