"""Dimension loads.

Each load is a pure function from the previous table (``None`` on a first load) and the staged
source to the next table.  Keys are hashes of natural keys, so the same member keeps its key in
every load; a member missing from the source is never deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal
from starling.config import (
    CALENDAR_END, CALENDAR_START, CURRENT, INDICATOR_INSTALLMENTS, INDICATOR_SEQUENCES,
    ORDER_STATUSES, PAYMENT_TYPES,
)
from starling.functions.calendar import calendar_attributes, time_attributes
from starling.functions.keys import surrogate_key
from starling.operators.dedup import dedup_by_key
from starling.operators.generators import cross_domains, generate_series, int_range, union_domain
from starling.operators.joins import key_lookup
from starling.operators.scd import scd1_merge, scd2_merge

GEO_TRACKED = ("city", "state", "latitude", "longitude")
PRODUCT_TRACKED = ("category", "photos_quantity", "weight", "height", "length", "width")


def geolocation_dim(dim: DataFrame | None, geolocation: DataFrame, as_of) -> DataFrame:
    """Type 1 on the zip, tracking city, state and coordinates.  Where a zip has several staged
    rows, the smallest (city, state, latitude, longitude) is used."""
    src = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("latitude"), F.col("geolocation_lng").alias("longitude"))
    src = dedup_by_key(src, "zip_code_prefix", list(GEO_TRACKED))
    return scd1_merge(dim, src, "zip_code_prefix", GEO_TRACKED, as_of, "geolocation_key",
                      "geolocation")


def seller_dim(dim: DataFrame | None, sellers: DataFrame, geo_dim: DataFrame, as_of) -> DataFrame:
    """Type 1 on seller_id, tracking the location key; an unknown zip gives a NULL key and the
    seller stays."""
    src = key_lookup(sellers.select("seller_id", "seller_zip_code_prefix"), geo_dim,
                     ("seller_zip_code_prefix", "zip_code_prefix"),
                     {"geolocation_key": "seller_geolocation_key"}, "left")
    src = dedup_by_key(src.select("seller_id", "seller_geolocation_key"), "seller_id")
    return scd1_merge(dim, src, "seller_id", ["seller_geolocation_key"], as_of, "seller_key",
                      "seller")


def _person_rows(customers: DataFrame) -> DataFrame:
    """Each person's staged row with the lowest customer_id."""
    return dedup_by_key(
        customers.select("customer_unique_id", "customer_id", "customer_zip_code_prefix"),
        "customer_unique_id", ["customer_id", "customer_zip_code_prefix"])


def current_customer_dim(dim: DataFrame | None, customers: DataFrame, geo_dim: DataFrame, as_of
                         ) -> DataFrame:
    """Type 1 on the person (customer_unique_id), located by the zip of the person's lowest
    customer_id; a zip missing from the geolocation dimension drops the person."""
    src = key_lookup(_person_rows(customers), geo_dim,
                     ("customer_zip_code_prefix", "zip_code_prefix"),
                     {"geolocation_key": "customer_geolocation_key"}, "inner")
    src = src.select("customer_unique_id", "customer_geolocation_key")
    return scd1_merge(dim, src, "customer_unique_id", ["customer_geolocation_key"], as_of,
                      "durable_customer_key", "customer")


def _customer_versions_source(customers: DataFrame, current_dim: DataFrame, geo_dim: DataFrame
                              ) -> DataFrame:
    """Staged customer ids with their person's durable key and their own location key."""
    df = key_lookup(customers.select("customer_id", "customer_unique_id",
                                     "customer_zip_code_prefix"),
                    current_dim, ("customer_unique_id", "customer_unique_id"),
                    {"durable_customer_key": "durable_customer_key"}, "inner")
    df = key_lookup(df, geo_dim, ("customer_zip_code_prefix", "zip_code_prefix"),
                    {"geolocation_key": "customer_geolocation_key"}, "inner")
    return df.select("customer_id", "durable_customer_key", "customer_geolocation_key")


def all_customer_dim(history: DataFrame | None, customers: DataFrame, current_dim: DataFrame,
                     geo_dim: DataFrame, as_of) -> DataFrame:
    """Type 2 history of customer ids, tied to the person's durable key.

    A current row closes when its customer_id is staged with another location or person, or when
    the id is no longer staged while its person is staged at another location.  Staged ids with
    an identical current row add nothing, so an identical reload changes nothing.
    """
    src = _customer_versions_source(customers, current_dim, geo_dim)
    expire_also = None
    if history is not None:
        cur = history.where(F.col("current_flag") == CURRENT).select(
            "customer_id", "durable_customer_key", "customer_geolocation_key")
        # A person is staged at another location exactly when the smallest or the largest of
        # the staged locations differs; no version meets every location of its person.
        staged_locations = src.groupBy("durable_customer_key").agg(
            F.min("customer_geolocation_key").alias("_first"),
            F.max("customer_geolocation_key").alias("_last"))
        here = F.col("customer_geolocation_key")
        moved = cur.join(staged_locations, "durable_customer_key").where(
            ~here.eqNullSafe(F.col("_first")) | ~here.eqNullSafe(F.col("_last")))
        absent = moved.join(src.select("customer_id"), "customer_id", "left_anti")
        expire_also = absent.select("customer_id").distinct()
    return scd2_merge(history, src, "customer_id",
                      ["durable_customer_key", "customer_geolocation_key"], as_of, "customer_key",
                      "customer_version", carried=["durable_customer_key"],
                      expire_also=expire_also)


def _product_source(products: DataFrame) -> DataFrame:
    src = products.select(
        "product_id", F.col("product_category_name").alias("category"),
        F.col("product_photos_qty").alias("photos_quantity"),
        F.col("product_weight_g").alias("weight"), F.col("product_length_cm").alias("length"),
        F.col("product_height_cm").alias("height"), F.col("product_width_cm").alias("width"))
    # Several staged rows of one product: the smallest by category, photos, weight, length,
    # height, width.
    return dedup_by_key(src, "product_id", ["category", "photos_quantity", "weight", "length",
                                            "height", "width"])


def current_product_dim(dim: DataFrame | None, products: DataFrame, as_of) -> DataFrame:
    """Type 1 on product_id, tracking category, photo count and the four sizes."""
    out = scd1_merge(dim, _product_source(products), "product_id", PRODUCT_TRACKED, as_of,
                     "durable_product_key", "product")
    return out.select("durable_product_key", "product_id", "category", "photos_quantity",
                      "height", "length", "weight", "width", "created_at", "modified_at")


def all_product_dim(history: DataFrame | None, products: DataFrame, current_dim: DataFrame, as_of
                    ) -> DataFrame:
    """Type 2 history of products on the same six attributes, carrying the durable key."""
    src = key_lookup(_product_source(products), current_dim, ("product_id", "product_id"),
                     {"durable_product_key": "durable_product_key"}, "inner")
    tracked = ["category", "photos_quantity", "weight", "height", "length", "width"]
    return scd2_merge(history, src, "product_id", tracked, as_of, "product_key",
                      "product_version", carried=["durable_product_key"])


def date_dim(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
             ) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (3,653 rows by default)."""
    days = generate_series(spark, start, end, "1 day", "date_key")
    return days.select("date_key", *calendar_attributes(F.col("date_key")))


def time_dim(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440 rows), keyed 'HH:mm:00'."""
    m = spark.range(0, 1440, numPartitions=1)
    return m.select(
        F.format_string("%02d:%02d:00", (F.col("id") / 60).cast("int"), F.col("id") % 60)
        .alias("time_key"),
        *time_attributes(F.col("id")))


def sale_indicator_dim(spark: SparkSession, as_of) -> DataFrame:
    """Junk dimension: every combination of sequence 1-29, installments 0-24, the five payment
    types and the eight statuses (29,000 rows), with deterministic keys."""
    combos = cross_domains(
        int_range(spark, *INDICATOR_SEQUENCES, "payment_sequential"),
        int_range(spark, *INDICATOR_INSTALLMENTS, "payment_installments"),
        union_domain(spark, sorted(PAYMENT_TYPES), "payment_type"),
        union_domain(spark, sorted(ORDER_STATUSES), "order_status"),
    )
    ts = timestamp_literal(as_of)
    return combos.select(
        surrogate_key("sale_indicator", "order_status", "payment_type", "payment_sequential",
                      "payment_installments").alias("sale_indicator_key"),
        "order_status", "payment_type", "payment_sequential", "payment_installments",
        ts.alias("created_at"), ts.alias("modified_at"))
