"""Staging rules and multi-load behaviour of the dimensions and facts, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starling.config import CURRENT, EXPIRED
from starling.operators.scd import scd1_merge, scd2_merge
from starling.plans import dimensions as D
from starling.plans import staging as S

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def test_one_order_per_customer_and_one_payment_per_order(spark):
    stamps = [dt.datetime(2018, 1, 1)] * 5
    orders = spark.createDataFrame(
        [("o2", "c1", "delivered", *stamps), ("o1", "c1", "delivered", *stamps)],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    staged = S.stage_orders(orders, customers).collect()
    assert [r.order_id for r in staged] == ["o1"]
    pays = spark.createDataFrame([("o1", 2, "voucher", 1, Decimal("5")), ("o1", 1, "boleto", 1, Decimal("10"))],
                                 "order_id string, payment_sequential int, payment_type string, "
                                 "payment_installments int, payment_value decimal(12,2)")
    p = S.stage_order_payments(pays, orders.select("order_id")).collect()
    assert [(r.order_id, r.payment_sequential) for r in p] == [("o1", 1)]


def test_dedup_before_parent_check(spark):
    clean = spark.createDataFrame(
        [("c1", "u1", "99999", "A", "X"), ("c1", "u2", "01046", "A", "X")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string")
    geo = spark.createDataFrame([("01046",)], "geolocation_zip_code_prefix string")
    # The survivor (smallest unique id) has an unknown zip, so the id is lost.
    assert S.stage_customers(clean, geo).count() == 0


def _src(spark, rows):
    return spark.createDataFrame(rows, "k string, a string")


def test_scd1_merge(spark):
    first = scd1_merge(None, _src(spark, [("1", "x"), ("2", "y"), ("3", "z")]), "k", ["a"], T1,
                       "key", "t")
    second = scd1_merge(first, _src(spark, [("1", "x"), ("2", "Y"), ("4", None)]), "k", ["a"],
                        T2, "key", "t")
    f = {r.k: r for r in first.collect()}
    s = {r.k: r for r in second.collect()}
    assert s["1"].asDict() == f["1"].asDict()                      # unchanged
    assert (s["2"].key, s["2"].a, s["2"].created_at, s["2"].modified_at) == (f["2"].key, "Y", T1, T2)
    assert s["3"].asDict() == f["3"].asDict()                      # absent: kept
    assert (s["4"].created_at, s["4"].modified_at, s["4"].a) == (T2, T2, None)
    third = scd1_merge(second, _src(spark, [("2", None)]), "k", ["a"], T3, "key", "t")
    assert {r.k: r.modified_at for r in third.collect()}["2"] == T3   # a change to NULL counts


def test_scd2_merge_a_b_a(spark):
    h = None
    for t, v in [(T1, "A"), (T2, "B"), (T3, "A")]:
        src = spark.createDataFrame([("1", "d1", v)], "k string, dk string, a string")
        h = scd2_merge(h, src, "k", ["a"], t, "vk", "t", carried=["dk"])
        h = spark.createDataFrame(h.collect(), h.schema)
    rows = h.collect()
    assert len({r.vk for r in rows}) == 3
    assert [r.current_flag for r in rows].count(CURRENT) == 1
    assert {r.dk for r in rows} == {"d1"}
    cur = [r for r in rows if r.current_flag == CURRENT][0]
    assert (cur.a, cur.effective_at) == ("A", T3)
    assert sorted((r.effective_at, r.expired_at) for r in rows if r.current_flag == EXPIRED) == [
        (T1, T2), (T2, T3)]


def _geo(spark, rows):
    return spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                       "geolocation_lng double, geolocation_city string, "
                                       "geolocation_state string")


def test_unknown_zip_keeps_seller_and_drops_person(spark):
    geo_dim = D.geolocation_dim(None, _geo(spark, [("01046", 1.0, 2.0, "A", "X")]), T1)
    sellers = spark.createDataFrame([("s1", "A", "X", "99999")],
                                    "seller_id string, seller_city string, seller_state string, "
                                    "seller_zip_code_prefix string")
    sd = D.seller_dim(None, sellers, geo_dim, T1).collect()
    assert len(sd) == 1 and sd[0].seller_geolocation_key is None
    cust = spark.createDataFrame([("c1", "u1", "A", "X", "99999")],
                                 "customer_id string, customer_unique_id string, customer_city string, "
                                 "customer_state string, customer_zip_code_prefix string")
    assert D.current_customer_dim(None, cust, geo_dim, T1).count() == 0


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, customer_unique_id string, "
                                       "customer_city string, customer_state string, "
                                       "customer_zip_code_prefix string")


def _customer_load(spark, prev, customers, geo_dim, t):
    cur_prev, hist_prev = prev
    cur = D.current_customer_dim(cur_prev, customers, geo_dim, t)
    cur = spark.createDataFrame(cur.collect(), cur.schema)
    hist = D.all_customer_dim(hist_prev, customers, cur, geo_dim, t)
    return cur, spark.createDataFrame(hist.collect(), hist.schema)


def test_person_moves_to_a_new_id(spark):
    geo_dim = D.geolocation_dim(None, _geo(spark, [("00001", 1.0, 1.0, "X", "X"),
                                                   ("00002", 2.0, 2.0, "Y", "Y")]), T1)
    geo_dim = spark.createDataFrame(geo_dim.collect(), geo_dim.schema)
    s1 = _customers(spark, [("c1", "u1", "X", "X", "00001")])
    s2 = _customers(spark, [("c2", "u1", "Y", "Y", "00002")])
    state = _customer_load(spark, (None, None), s1, geo_dim, T1)
    cur, hist = _customer_load(spark, state, s2, geo_dim, T2)
    rows = {r.customer_id: r for r in hist.collect()}
    assert rows["c1"].current_flag == EXPIRED and rows["c1"].expired_at == T2
    assert rows["c2"].current_flag == CURRENT
    assert rows["c1"].durable_customer_key == rows["c2"].durable_customer_key


def test_two_ids_two_places_reload_changes_nothing(spark):
    geo_dim = D.geolocation_dim(None, _geo(spark, [("00001", 1.0, 1.0, "X", "X"),
                                                   ("00002", 2.0, 2.0, "Y", "Y")]), T1)
    geo_dim = spark.createDataFrame(geo_dim.collect(), geo_dim.schema)
    s = _customers(spark, [("c1", "u1", "X", "X", "00001"), ("c2", "u1", "Y", "Y", "00002")])
    state = _customer_load(spark, (None, None), s, geo_dim, T1)
    first = sorted(tuple(r) for r in state[1].collect())
    _, hist = _customer_load(spark, state, s, geo_dim, T2)
    assert sorted(tuple(r) for r in hist.collect()) == first
    assert sum(1 for r in first if r[-1] == CURRENT) == 2


def test_history_checks_count_overlapping_pairs(spark):
    from starling.plans.profiling import history_checks
    open_end = dt.datetime(9999, 12, 31, 23, 59, 59)
    # Made-up histories: member a has three mutually overlapping versions (3 pairs), member b
    # two touching versions (no overlap), member c two current versions, member d a current
    # version that is closed.
    rows = [("a", "da", T1, open_end, "is_current"), ("a", "da", T1, T3, "is_expired"),
            ("a", "da", T2, T3, "is_expired"), ("b", "db", T1, T2, "is_expired"),
            ("b", "db", T2, open_end, "is_current"), ("c", "dc", T1, open_end, "is_current"),
            ("c", "dx", T3, open_end, "is_current"), ("d", "dd", T1, T2, "is_current")]
    h = spark.createDataFrame(rows, "k string, dk string, effective_at timestamp_ntz, "
                                    "expired_at timestamp_ntz, current_flag string")
    got = {r.check_name: r.violations for r in history_checks(h, "t", "k", "dk").collect()}
    assert got == {"one_current": 1, "overlap": 4, "order": 0, "durable_stable": 1, "flag": 1}


def test_changed_source_is_read_again(spark, small_dir, medium_dir, tmp_path):
    """A second call sees the rows that the raw table has by then; reports come with the tables."""
    import shutil

    from starling import entrypoints as E
    source = tmp_path / "extracts"
    # File contents only: the extracts may be read-only.
    shutil.copytree(small_dir, source, copy_function=shutil.copyfile)
    source.chmod(0o755)
    before = E.clean_sellers(spark, str(source)).count()
    raw = spark.read.parquet(f"{small_dir}/raw_sellers.parquet").limit(2)
    raw.toPandas().to_parquet(source / "raw_sellers.parquet")
    assert E.clean_sellers(spark, str(source)).count() <= 2 < before
    build = E.warehouse_build(spark, str(source))
    assert build.report("geolocation").count() == 1
    payments = E.warehouse_build(spark, medium_dir).report("order_payments")
    assert "pix" in {r[0] for r in payments.collect()}


def test_rejected_order_keeps_its_raw_id(spark):
    import datetime as dt

    from starling.plans.cleaning import ORDER_COLUMNS, clean_orders_rejects
    raw = spark.createDataFrame([("NA",) + (None,) * (len(ORDER_COLUMNS) - 1)],
                                ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    assert [tuple(r) for r in clean_orders_rejects(raw, dt.datetime(2019, 7, 1)).collect()] == [
        ("NA", "missing")]
