"""Cleaning jobs: raw extracts in, cleaned extracts out.

Each cleaner is a pure function of DataFrames.  Steps run in a fixed order: missing-value tokens
become NULL, rows missing a required field drop, fields are normalized and parsed, value rules
filter, and exact repeats merge.  ``*_passed`` variants return the rows that pass every rule
before the merge, which the reject counts and quarantine tables use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.config import ORDER_STATUSES, PAYMENT_TYPES
from starling.functions.parse import (
    parse_decimal, parse_double, parse_int, parse_timestamp, timestamp_literal,
)
from starling.functions.text import (
    normalize_city, normalize_state, normalize_token, normalize_zip, nullify_tokens, scrub_text,
    strip_emoji,
)
from starling.operators.dedup import group_centroid, most_frequent_per_key
from starling.operators.filters import in_order, not_future
from starling.operators.joins import lookup_translate
from starling.operators.projections import computed_once

ORDER_STAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_STAMPS)
# Milestones that must not lie in the future, and the order they must keep.
ORDER_ACTUAL = ORDER_STAMPS[:4]
ORDER_CHAIN = (
    ("order_purchase_timestamp", "order_approved_at"),
    ("order_approved_at", "order_delivered_carrier_date"),
    ("order_delivered_carrier_date", "order_delivered_customer_date"),
    ("order_purchase_timestamp", "order_estimated_delivery_date"),
)


def _tokens_to_null(df: DataFrame, cols=None) -> DataFrame:
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[nullify_tokens(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- geolocation

GEO_COLUMNS = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
               "geolocation_city", "geolocation_state")


def geolocation_points(raw: DataFrame) -> DataFrame:
    """Normalized points that pass the NULL and parse rules (each row is one vote)."""
    df = _tokens_to_null(raw.select(*GEO_COLUMNS)).dropna(how="any")
    df = df.select(
        normalize_zip("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        normalize_city("geolocation_city").alias("geolocation_city"),
        normalize_state("geolocation_state").alias("geolocation_state"),
        parse_double("geolocation_lat").alias("geolocation_lat"),
        parse_double("geolocation_lng").alias("geolocation_lng"),
    )
    return df.dropna(subset=["geolocation_lat", "geolocation_lng"])


def geolocation_votes(points: DataFrame) -> DataFrame:
    """Votes and mean coordinates per (zip, city, state) group."""
    return group_centroid(
        points, ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
        "geolocation_lat", "geolocation_lng", "votes")


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """One row per zip prefix: the (city, state) group with the most votes, ties to the smallest
    city then state, with that group's mean coordinates.

    Both steps are aggregations, combined map-side, so a metropolitan prefix holding a large share
    of all points never lands whole in one task.
    """
    best = most_frequent_per_key(
        geolocation_votes(geolocation_points(raw)), "geolocation_zip_code_prefix", "votes",
        ["geolocation_city", "geolocation_state"])
    return best.select("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state",
                       "geolocation_lat", "geolocation_lng")


def geolocation_checks(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The geolocation job's checks as one row: distinct raw zips, output rows, and zips still
    mapped to more than one row (0 when the job is right)."""
    distinct_raw = raw.agg(F.count_distinct("geolocation_zip_code_prefix")).scalar()
    out = cleaned.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("output_rows"), F.count_if(F.col("n") > 1).alias("zips_mapped_twice"))
    return out.select(
        distinct_raw.cast("bigint").alias("distinct_raw_zips"),
        F.coalesce(F.col("output_rows"), F.lit(0)).cast("bigint").alias("output_rows"),
        F.col("zips_mapped_twice").cast("bigint"))


# ---------------------------------------------------------------- customers and sellers

def clean_customers_passed(raw: DataFrame) -> DataFrame:
    df = _tokens_to_null(raw.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                    "customer_city", "customer_state"))
    df = df.dropna(subset=["customer_id", "customer_unique_id", "customer_zip_code_prefix"])
    return df.select(
        normalize_token("customer_id").alias("customer_id"),
        normalize_token("customer_unique_id").alias("customer_unique_id"),
        normalize_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        normalize_city("customer_city").alias("customer_city"),
        normalize_state("customer_state").alias("customer_state"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Require both ids and the zip; normalize ids, zip, city and state; merge exact repeats."""
    return clean_customers_passed(raw).distinct()


def clean_sellers_passed(raw: DataFrame) -> DataFrame:
    df = _tokens_to_null(raw.select("seller_id", "seller_zip_code_prefix", "seller_city",
                                    "seller_state"))
    df = df.dropna(subset=["seller_id", "seller_zip_code_prefix"])
    return df.select(
        normalize_token("seller_id").alias("seller_id"),
        normalize_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        normalize_city("seller_city").alias("seller_city"),
        normalize_state("seller_state").alias("seller_state"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Require the id and zip; normalize id, zip, city and state; merge exact repeats."""
    return clean_sellers_passed(raw).distinct()


# ---------------------------------------------------------------- orders

def _parsed_orders(raw: DataFrame) -> DataFrame:
    """Token-free, normalized and parsed orders with the raw id and the rule outcomes."""
    df = raw.select(*ORDER_COLUMNS, F.col("order_id").alias("_raw_order_id"))
    nul = _tokens_to_null(df, ORDER_COLUMNS)
    present = _all_present(ORDER_COLUMNS)
    parsed = nul.select(
        "_raw_order_id",
        present.alias("_present"),
        normalize_token("order_id").alias("order_id"),
        normalize_token("customer_id").alias("customer_id"),
        normalize_token("order_status").alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_STAMPS],
    )
    return computed_once(parsed)


def _order_rules(as_of):
    stamps_ok = _all_present(ORDER_STAMPS)
    status_ok = F.col("order_status").isin(*ORDER_STATUSES)
    past_ok = not_future(ORDER_ACTUAL, as_of)
    chain_ok = in_order(ORDER_CHAIN)
    return stamps_ok, status_ok, past_ok, chain_ok


def clean_orders_passed(raw: DataFrame, as_of) -> DataFrame:
    """Orders passing every rule, before exact repeats merge."""
    stamps_ok, status_ok, past_ok, chain_ok = _order_rules(as_of)
    passes = F.col("_present") & stamps_ok & status_ok & past_ok & chain_ok
    return _parsed_orders(raw).where(passes).select(*ORDER_COLUMNS)


def clean_orders(raw: DataFrame, as_of) -> DataFrame:
    """Require all eight fields; normalize ids and status; parse the five stamps; keep known
    statuses, actual milestones at or before ``as_of`` in chronological order and an estimate
    not before the purchase; merge exact repeats."""
    return clean_orders_passed(raw, as_of).distinct()


def clean_orders_rejects(raw: DataFrame, as_of) -> DataFrame:
    """Every raw order row that cleaning drops (repeats included), with the first rule it fails:
    missing, bad_stamp, status, future or chronology."""
    stamps_ok, status_ok, past_ok, chain_ok = _order_rules(as_of)
    reason = (F.when(~F.col("_present"), "missing")
              .when(~stamps_ok, "bad_stamp")
              .when(~status_ok, "status")
              .when(~past_ok, "future")
              .when(~chain_ok, "chronology"))
    return (_parsed_orders(raw).select(F.col("_raw_order_id").alias("order_id"),
                                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


OPEN_STATUSES = tuple(s for s in ORDER_STATUSES if s not in ("delivered", "canceled",
                                                             "unavailable"))


def unfinished_orders(raw: DataFrame, as_of) -> DataFrame:
    """Orders that are under way: not yet delivered, and neither canceled nor unavailable.

    The rules are those of :func:`clean_orders`, but the approval and the hand-over to the carrier
    may be missing.  Stamps that are present must parse, follow each other and not lie after
    ``as_of``.
    """
    purchase, approval, carrier, delivery, estimate = ORDER_STAMPS
    tokenless = _tokens_to_null(raw.select(*ORDER_COLUMNS), ORDER_COLUMNS)
    required = ("order_id", "customer_id", "order_status", purchase, estimate)
    df = tokenless.where(_all_present(required) & F.col(delivery).isNull())
    df = computed_once(df.select(
        *[normalize_token(c).alias(c) for c in ORDER_COLUMNS[:3]],
        *[parse_timestamp(c).alias(c) for c in ORDER_STAMPS],
        *[F.col(c).isNotNull().alias(f"_has_{c}") for c in (approval, carrier)]))
    parsed = _all_present((purchase, estimate))
    for c in (approval, carrier):
        parsed = parsed & (F.col(c).isNotNull() == F.col(f"_has_{c}"))
    # greatest() skips missing stamps.
    ordered = ((F.greatest(purchase, approval) == F.coalesce(approval, purchase))
               & (F.greatest(purchase, approval, carrier)
                  == F.coalesce(carrier, approval, purchase))
               & (F.col(purchase) <= F.col(estimate)))
    past = F.greatest(purchase, approval, carrier) <= timestamp_literal(as_of)
    return df.where(parsed & F.col("order_status").isin(*OPEN_STATUSES) & ordered & past).select(
        *ORDER_COLUMNS)


# ---------------------------------------------------------------- order items

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value")


def clean_order_items_passed(raw: DataFrame) -> DataFrame:
    df = _tokens_to_null(raw.select(*ITEM_COLUMNS)).dropna(how="any")
    df = df.select(
        normalize_token("order_id").alias("order_id"),
        normalize_token("order_item_id").alias("order_item_id"),
        normalize_token("product_id").alias("product_id"),
        normalize_token("seller_id").alias("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_decimal("price").alias("price"),
        parse_decimal("freight_value").alias("freight_value"),
    )
    return computed_once(df).where((F.col("price") > 0) & (F.col("freight_value") >= 0))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Require all seven fields; normalize the four ids (the item number stays text); parse the
    shipping limit (unparsable -> NULL, the row stays) and money; keep positive prices and
    non-negative freight; merge exact repeats."""
    return clean_order_items_passed(raw).distinct()


# ---------------------------------------------------------------- payments

PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value")


def _present_payments(raw: DataFrame) -> DataFrame:
    df = _tokens_to_null(raw.select(*PAYMENT_COLUMNS)).dropna(how="any")
    return computed_once(df.select(
        normalize_token("order_id").alias("order_id"),
        parse_int("payment_sequential").alias("payment_sequential"),
        normalize_token("payment_type").alias("payment_type"),
        parse_int("payment_installments").alias("payment_installments"),
        parse_decimal("payment_value").alias("payment_value"),
    ))


def clean_order_payments_passed(raw: DataFrame) -> DataFrame:
    return _present_payments(raw).where(
        F.col("payment_type").isin(*PAYMENT_TYPES) & (F.col("payment_sequential") > 0)
        & (F.col("payment_installments") >= 0) & (F.col("payment_value") >= 0))


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Require all five fields; normalize id and type; keep known types with sequence > 0,
    installments >= 0 and value >= 0; merge exact repeats."""
    return clean_order_payments_passed(raw).distinct()


def unknown_payment_types(raw: DataFrame) -> DataFrame:
    """The payment job's side report: distinct normalized types outside the five, among rows
    that passed the NULL check."""
    return (_present_payments(raw).where(~F.col("payment_type").isin(*PAYMENT_TYPES))
            .select("payment_type").distinct())


# ---------------------------------------------------------------- products

PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")


def product_rows_before_translation(raw: DataFrame) -> DataFrame:
    """Products passing the NULL, parse and value rules, category normalized, not translated."""
    required = ("product_id", "product_category_name", "product_photos_qty", *PRODUCT_MEASURES)
    df = _tokens_to_null(raw.select(*required)).dropna(how="any")
    df = df.select(
        normalize_token("product_id").alias("product_id"),
        parse_int("product_photos_qty").alias("product_photos_qty"),
        *[parse_double(c).alias(c) for c in PRODUCT_MEASURES],
        normalize_token("product_category_name").alias("product_category_name"),
    )
    df = computed_once(df).dropna(how="any")
    cond = F.col("product_photos_qty") >= 0
    for c in PRODUCT_MEASURES:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def clean_products_passed(raw: DataFrame, translation: DataFrame) -> DataFrame:
    return lookup_translate(
        product_rows_before_translation(raw), translation, "product_category_name",
        "product_category_name", "product_category_name_english", "product_category_name")


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Require id, category, photos and the four measures; drop the two length columns; keep
    non-negative numbers; replace the category by its English name (NULL when untranslated,
    the row stays), as the last column; merge exact repeats."""
    return clean_products_passed(raw, translation).distinct()


# ---------------------------------------------------------------- review text

def clean_review_value(c: Column | str) -> Column:
    """Delete the emoji ranges (and CJK text with them), turn quotes, CR, LF and tab into spaces,
    strip."""
    return scrub_text(strip_emoji(c))


def clean_reviews(lines: DataFrame, col: str = "value", position: str = "line_no") -> DataFrame:
    """Clean each line and drop the empty ones; every surviving line keeps its position (no
    de-duplication)."""
    out = lines.select(F.col(position), clean_review_value(F.col(col)).alias(col))
    return out.where(F.col(col) != "")
