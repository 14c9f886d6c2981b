"""Tables in buckets: a load rewrites only what it changes and equals a full rewrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starling.operators.quality import Constraint, constraint_report
from starling.plans import dimensions as D
from starling.plans.warehouse import HISTORIES
from starling.session import new_run_dir
from starling.sources.buckets import BUCKETS, merge_buckets, read_buckets

T1, T2, T3 = (dt.datetime(2019, month, 1) for month in (7, 8, 9))


def _products(spark, weights):
    return spark.createDataFrame(
        [(f"p{k}", "toys", 1, float(w), 1.0, 1.0, 1.0) for k, w in weights.items()],
        "product_id string, product_category_name string, product_photos_qty int, "
        "product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double")


def test_history_rewrites_changed_buckets_only(spark):
    folder = new_run_dir(spark, "buckets_test")
    weights = dict.fromkeys(range(300), 1)
    kept, history, folders, rewritten = None, None, {}, []
    loads = [(T1, weights), (T2, weights | {5: 2, 900: 1}), (T3, weights | {5: 2, 900: 1})]
    for number, (as_of, load) in enumerate(loads):
        staged = _products(spark, load)
        current = D.current_product_dim(None, staged, T1)
        history = D.all_product_dim(history, staged, current, as_of)
        merged = D.all_product_dim(kept, staged, current, as_of)
        changed = (F.col("effective_at") == F.lit(as_of).cast("timestamp_ntz")) | (
            F.col("expired_at") == F.lit(as_of).cast("timestamp_ntz"))
        before, folders = folders, merge_buckets(
            spark, folders, merged, changed, HISTORIES["all_product_dim"], f"{folder}/{number}")
        kept = read_buckets(spark, folders)
        assert sorted(map(tuple, kept.select(*history.columns).collect())) == sorted(
            map(tuple, history.collect()))
        moved = {k for k in folders if folders[k] != before.get(k)}
        rewritten.append(len(moved))
    # The second load closes one version and opens two; the third changes nothing.
    assert len(folders) <= BUCKETS and rewritten[0] > 50
    assert 1 <= rewritten[1] <= 3 and rewritten[2] == 0


def test_key_checks_count_repeats_and_nulls(spark):
    rows = [(1, "a", "x"), (1, "a", None), (1, None, "x"), (None, None, "y"), (2, "a", "x")]
    tables = {"t": spark.createDataFrame(rows, "a int, b string, c string"),
              "none": spark.createDataFrame([], "a int")}
    checks = (Constraint("t", "pk", ("a", "b")), Constraint("t", "unique", ("c",)),
              Constraint("t", "pk", ("a",)), Constraint("none", "pk", ("a",)),
              Constraint("t", "not_null", ("c",)))
    found = constraint_report(tables, checks).collect()
    assert [(r.column_list, r.violations) for r in found] == [
        ("a,b", 3), ("c", 2), ("a", 3), ("a", 0), ("c", 1)]
