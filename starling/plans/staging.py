"""Staging jobs: cleaned extracts in, typed staging tables out.

Staging pads zips to five characters, keeps one row per declared key (the smallest row under a
total order, so reruns agree), and drops rows whose parent is not staged.  De-duplication comes
before the parent check, by rule: a key whose surviving row is an orphan is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.parse import parse_int, parse_timestamp
from starling.functions.text import normalize_token, nullify_tokens, pad_zip
from starling.operators.dedup import dedup_by_key
from starling.operators.joins import fk_filter
from starling.plans.cleaning import ORDER_STAMPS


def stage_geolocation(clean: DataFrame) -> DataFrame:
    """Zip cut or padded to five characters, coordinates as doubles; no de-duplication."""
    return clean.select(
        pad_zip("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        F.col("geolocation_city").cast("string").alias("geolocation_city"),
        F.col("geolocation_state").cast("string").alias("geolocation_state"),
    )


def stage_products(clean: DataFrame) -> DataFrame:
    """Declared types; two different rows of one product both pass."""
    return clean.select(
        F.col("product_id").cast("string"),
        F.col("product_category_name").cast("string"),
        F.col("product_photos_qty").cast("int"),
        F.col("product_weight_g").cast("double"),
        F.col("product_length_cm").cast("double"),
        F.col("product_height_cm").cast("double"),
        F.col("product_width_cm").cast("double"),
    )


def stage_customers(clean: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Five-character zip; one row per customer_id (smallest unique id, zip, city, state); the
    zip must be a staged geolocation zip."""
    df = clean.select("customer_id", "customer_unique_id",
                      pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                      "customer_city", "customer_state")
    df = dedup_by_key(df, "customer_id", ["customer_unique_id", "customer_zip_code_prefix",
                                          "customer_city", "customer_state"])
    df = fk_filter(df, [(["customer_zip_code_prefix"], geolocation,
                         ["geolocation_zip_code_prefix"])])
    return df.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                     "customer_zip_code_prefix")


def stage_sellers(clean: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Five-character zip; one row per seller_id (smallest zip, city, state); the zip must be a
    staged geolocation zip."""
    df = clean.select("seller_id",
                      pad_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
                      "seller_city", "seller_state")
    df = dedup_by_key(df, "seller_id", ["seller_zip_code_prefix", "seller_city", "seller_state"])
    df = fk_filter(df, [(["seller_zip_code_prefix"], geolocation, ["geolocation_zip_code_prefix"])])
    return df.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def stage_orders(clean: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """One order per ``key`` (by default per customer_id, the staging rule: a second
    order under one customer_id is lost); the customer must be staged."""
    cols = ["order_id", "customer_id", "order_status", *ORDER_STAMPS]
    df = clean.select(*cols)
    order = [c for c in cols if c != key]
    df = dedup_by_key(df, key, order)
    df = fk_filter(df, [(["customer_id"], customers, ["customer_id"])])
    return df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c in ORDER_STAMPS else F.col(c)
                       for c in cols])


def single_items(clean: DataFrame) -> DataFrame:
    """Whole-number item ids as integers (others drop); one row per (order_id, order_item_id), the
    smallest."""
    df = clean.select("order_id", parse_int("order_item_id").alias("order_item_id"), "product_id",
                      "seller_id", "shipping_limit_date", "price", "freight_value")
    df = df.where(F.col("order_item_id").isNotNull())
    return dedup_by_key(df, ["order_id", "order_item_id"],
                        ["product_id", "seller_id", "shipping_limit_date", "price",
                         "freight_value"])


def stage_order_items(clean: DataFrame, orders: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """One row per order and item (see :func:`single_items`); order, product and seller must be
    staged."""
    df = fk_filter(single_items(clean), [
        (["order_id"], orders, ["order_id"]),
        (["product_id"], products, ["product_id"]),
        (["seller_id"], sellers, ["seller_id"]),
    ])
    return df.select("order_id", "order_item_id", "product_id", "seller_id",
                     F.col("shipping_limit_date").cast("timestamp_ntz"),
                     F.col("price").cast("decimal(12,2)"),
                     F.col("freight_value").cast("decimal(12,2)"))


def stage_order_payments(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """One payment per order (the lowest sequence), the staging rule; the order must be
    staged.  This keeps the facts at item grain."""
    df = dedup_by_key(clean, "order_id", ["payment_sequential", "payment_type",
                                          "payment_installments", "payment_value"])
    df = fk_filter(df, [(["order_id"], orders, ["order_id"])])
    return df.select("order_id", F.col("payment_sequential").cast("int"), "payment_type",
                     F.col("payment_installments").cast("int"),
                     F.col("payment_value").cast("decimal(12,2)"))


REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")


def stage_order_reviews(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """The declared reviews table: ids normalized and required, score 1-5 or NULL, stamps parsed
    or NULL, text kept as it is; one row per review_id; the order must be staged."""
    df = raw.select(*[nullify_tokens(F.col(c)).alias(c) for c in REVIEW_COLUMNS])
    score = parse_int("review_score")
    df = df.select(
        normalize_token("review_id").alias("review_id"),
        normalize_token("order_id").alias("order_id"),
        F.when(score.between(1, 5), score).alias("review_score"),
        "review_comment_title", "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    ).dropna(subset=["review_id", "order_id"])
    df = dedup_by_key(df, "review_id", list(REVIEW_COLUMNS[1:]))
    return fk_filter(df, [(["order_id"], orders, ["order_id"])])
