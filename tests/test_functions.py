"""Literal cases of the column functions and the row rules of the cleaning jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starling.functions import calendar, parse, text
from starling.functions.keys import surrogate_key
from starling.plans import cleaning as C
from starling.plans import dimensions as D


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_token(spark):
    assert one_col(spark, ["\t AbC ", " X "], text.normalize_token) == ["abc", "x"]


def test_normalize_city(spark):
    got = one_col(spark, [" são  PAULO ", "Mogi-Guaçu", "santa bárbara d'oeste", "rio 2", "123", None],
                  text.normalize_city)
    assert got == ["Sao Paulo", "Mogiguacu", "Santa Barbara Doeste", "Rio ", "", None]


def test_ascii_fold_special_letters(spark):
    assert one_col(spark, ["Straße Ødegård Łódź Æ"], text.ascii_fold) == ["Strasse Odegard Lodz AE"]


def test_normalize_state(spark):
    assert one_col(spark, [" sp. ", "s p", "C.X.", None], text.normalize_state) == ["SP", "S P", "CX", None]


def test_normalize_zip(spark):
    assert one_col(spark, ["1046", "01046-010", "abc", " 01046 ", "1046.0"], text.normalize_zip) == [
        "01046", "01046010", "00000", "01046", "10460"]


def test_pad_zip(spark):
    assert one_col(spark, ["1046", "123456", "01046123"], text.pad_zip) == ["01046", "12345", "01046"]


def test_strip_emoji(spark):
    assert one_col(spark, ["a😀b", "中文 ok", "🤔"], text.strip_emoji) == ["ab", " ok", "🤔"]


def test_clean_reviews_lines(spark):
    # Made-up review lines for the test.
    lines = spark.createDataFrame([(1, 'bom😀 "top"'), (2, "😀"), (3, " \t "), (4, "a\r\nb"),
                                   (5, "bom😀 \"top\"")], "line_no bigint, value string")
    got = [tuple(r) for r in C.clean_reviews(lines).orderBy("line_no").collect()]
    assert got == [(1, "bom  top"), (4, "a  b"), (5, "bom  top")]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2018-1-2 3:04:05", "2018-01-02", "2018-02-30 00:00:00",
                          "2018-01-02T03:04:05", "2018-01-02 03:04:05.1", " 2018-01-02 03:04:05",
                          "2018-01-02 25:61:00", None], parse.parse_timestamp)
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5)] + [None] * 7


def test_parse_numbers(spark):
    assert one_col(spark, ["2.0", "1.5", "abc", "NaN", "-1", "1e3"], parse.parse_int) == [
        2, None, None, None, -1, 1000]
    assert one_col(spark, ["1e3", "abc", "NaN", "-23,55", "0"], parse.parse_double) == [
        1000.0, None, None, None, 0.0]
    assert one_col(spark, ["79.40", "1.299,90", "abc", "NaN", "-12.50", "0"], parse.parse_decimal) == [
        Decimal("79.40"), None, None, None, Decimal("-12.50"), Decimal("0.00")]


def test_date_and_time_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 2, 3, 4, 59),)], "t timestamp_ntz")
    r = df.select(calendar.date_key("t"), calendar.time_key("t")).first()
    assert (r[0], r[1]) == (dt.date(2018, 1, 2), "03:04:00")


def test_week_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    rows = df.select(*calendar.calendar_attributes(F.col("d"))).collect()
    assert (rows[0]["week"], rows[0]["day_of_week"]) == (0, 4)
    assert (rows[1]["week"], rows[1]["day_of_week"]) == (53, 0)


def test_period_of_day(spark):
    got = one_col(spark, [4, 5, 11, 12, 17, 18, 21, 22], calendar.period_of_day, "int")
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night"]


def test_day_lag_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    (lag,) = df.select(*calendar.milestone_lags({"a": F.col("a"), "b": F.col("b")})).first()
    assert lag == 1


def test_surrogate_key_shape_and_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("t", "x", "y")).collect()]
    assert keys[0] != keys[1]
    assert all(len(k) == 36 and k.count("-") == 4 for k in keys)


def test_calendar_sizes(spark):
    assert D.date_dim(spark).count() == 3653
    assert D.time_dim(spark).count() == 1440
    ind = D.sale_indicator_dim(spark, dt.datetime(2019, 7, 1))
    assert ind.count() == 29000
    assert ind.select("sale_indicator_key").distinct().count() == 29000


def test_clean_geolocation_picks_group_mean(spark):
    raw = spark.createDataFrame(
        [("1046", "1", "0", "A", "sp"), ("1046", "3", "0", "A", "sp"), ("1046", "100", "0", "B", "sp"),
         ("2000", "5", "5", "C", "rj"), ("2000", "6", "6", "D", "rj")],
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
        "geolocation_city string, geolocation_state string")
    rows = {r[0]: tuple(r) for r in C.clean_geolocation(raw).collect()}
    assert rows["01046"] == ("01046", "A", "SP", 2.0, 0.0)
    assert rows["02000"][1] == "C"  # a tie goes to the smaller city


def test_clean_orders_rules(spark):
    cols = ["order_id", "customer_id", "order_status", *C.ORDER_STAMPS]
    ok = ["2018-01-01 10:00:00"] * 4 + ["2018-01-20 00:00:00"]
    rows = [
        ("o1", "c1", "delivered", *ok),                                           # equal milestones
        ("o2", "c2", "delivered", *ok[:4], "2031-01-01 00:00:00"),                # future estimate
        ("o3", "c3", "delivered", *ok[:3], "NA", ok[4]),                          # missing arrival
        ("o4", "c4", "delivered", "2018-01-01 10:00:00", "2018-01-02 10:00:00",
         "2018-01-01 12:00:00", "2018-01-03 10:00:00", ok[4]),                    # carrier first
        ("o5", "c5", "lost", *ok),                                                # unknown status
        ("o6", "c6", " Shipped ", *ok),                                           # padded status
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    kept = {r.order_id: r.order_status for r in C.clean_orders(raw, dt.datetime(2019, 7, 1)).collect()}
    assert kept == {"o1": "delivered", "o2": "delivered", "o6": "shipped"}
    rejects = {r.order_id: r.reason for r in C.clean_orders_rejects(raw, dt.datetime(2019, 7, 1)).collect()}
    assert rejects == {"o3": "missing", "o4": "chronology", "o5": "status"}


def test_clean_items_and_payments(spark):
    items = spark.createDataFrame(
        [("o", "1", "p", "s", "2018-01-01 00:00:00", "0", "1.00"),
         ("o", "2", "p", "s", "2018-01-01 00:00:00", "5.00", "0"),
         ("o", "3", "p", "s", "soon", "5.00", "1.00")],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")
    got = {r.order_item_id: r.shipping_limit_date for r in C.clean_order_items(items).collect()}
    assert set(got) == {"2", "3"} and got["3"] is None
    pays = spark.createDataFrame(
        [("o1", "0", "boleto", "1", "1.00"), ("o2", "1", "boleto", "0", "1.00"),
         ("o3", "1", "pix", "1", "1.00"), ("o4", "1", " BOLETO ", "1", "1.00")],
        "order_id string, payment_sequential string, payment_type string, "
        "payment_installments string, payment_value string")
    assert sorted(r.order_id for r in C.clean_order_payments(pays).collect()) == ["o2", "o4"]
    assert [r[0] for r in C.unknown_payment_types(pays).collect()] == ["pix"]


def test_clean_products_translation(spark):
    raw = spark.createDataFrame(
        [("p1", None, "1", "10", "1", "1", "1"), ("p2", "Nova_Cat", "1", "10", "1", "1", "1"),
         ("p3", " CASA ", "1", "0", "1", "1", "1")],
        "product_id string, product_category_name string, product_photos_qty string, "
        "product_weight_g string, product_length_cm string, product_height_cm string, "
        "product_width_cm string")
    tr = spark.createDataFrame([("casa", "home")], "product_category_name string, "
                                                   "product_category_name_english string")
    got = {r.product_id: r.product_category_name for r in C.clean_products(raw, tr).collect()}
    assert got == {"p2": None, "p3": "home"}


def test_small_operators(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from starling.functions.calendar import date_time_keys, time_attributes
    from starling.functions.parse import cast_numeric
    from starling.operators.projections import conform_schema, drop_rename_columns, sort_rows
    from starling.plans.facts import total_amount

    df = spark.createDataFrame([("2.0", "x", "1"), ("abc", "y", "2")], "a string, b string, c string")
    assert [r[0] for r in df.select(cast_numeric("a", "int")).collect()] == [2, None]
    schema = StructType([StructField("c", IntegerType()), StructField("b", StringType())])
    assert conform_schema(df, schema).columns == ["c", "b"]
    assert drop_rename_columns(df, ["a"], {"b": "bb"}).columns == ["bb", "c"]
    assert [r.b for r in sort_rows(df, [F.col("b").desc()]).collect()] == ["y", "x"]
    ts = spark.createDataFrame([(dt.datetime(2018, 1, 2, 3, 4, 5),)], "t timestamp_ntz")
    assert tuple(ts.select(*date_time_keys("t", "purchase")).first()) == (dt.date(2018, 1, 2), "03:04:00")
    assert tuple(spark.range(1).select(*time_attributes(F.lit(725))).first()) == (12, 5, "afternoon")
    m = spark.createDataFrame([(Decimal("1.10"), Decimal("2.25"))], "p decimal(12,2), f decimal(12,2)")
    assert m.select(total_amount(F.col("p"), F.col("f"))).first()[0] == Decimal("3.35")


def test_free_standing_accents_are_deleted(spark):
    assert one_col(spark, ["estrela d\u00b4oeste"], text.normalize_city) == ["Estrela Doeste"]


def test_only_plain_numbers_parse(spark):
    from starling.functions.parse import parse_double
    cells = ["2d", "2f", "0x10p0", "Infinity", "1e999", "1e3", " -2.5 "]
    assert one_col(spark, cells, parse_double) == [None, None, None, None, None, 1000.0, -2.5]


def test_literals_ignore_the_time_zone(spark):
    """The same wall time in a process whose machine runs on another zone."""
    import os
    import subprocess
    import sys
    code = ("import datetime as d; from pyspark.sql import SparkSession; "
            "from starling.functions.parse import timestamp_literal as t; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".getOrCreate(); "
            "print(s.range(1).select(t(d.datetime(2019, 7, 1)).cast('string')).first()[0])")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True,
                         env=os.environ | {"TZ": "America/Sao_Paulo"})
    assert out.stdout.split() == ["2019-07-01", "00:00:00"]
