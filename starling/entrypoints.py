"""Runnable jobs over a folder of raw extracts.

Every function here takes a ``SparkSession`` and the folder holding the raw extracts
(``raw_geolocation.parquet``, ``raw_orders.parquet``, ...), runs one job at load time
2019-07-01 00:00:00, writes what the job writes under the session's shared folder, and returns
the job's result as a DataFrame.  Layers shared by several jobs (cleaned extracts, staging
tables, the first warehouse load) are built once per application and reused.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from starling.config import DEFAULT_AS_OF, FACT_PAGE_SIZE, RAW_TABLES
from starling.operators.paging import write_pages
from starling.plans import cleaning as C
from starling.plans import facts as X
from starling.plans import profiling as P
from starling.plans import reports as R
from starling.plans import extracts as E
from starling.plans import models as M
from starling.plans import runs as W
from starling.schemas import PAYMENT_FACT, REVIEW_FACT, create_tables
from starling.streaming import jobs as S
from starling.plans.kept_warehouse import update_kept_warehouse
from starling.plans.forecast import forecast_category_sales as forecast_sales
from starling.plans.pipeline import Pipeline, pipeline_for
from starling.plans.routing import nearest_product_seller as nearest_seller
from starling.plans.staging import single_items
from starling.plans.warehouse import DIMENSIONS
from starling.session import configure, new_run_dir
from starling.sources.append_table import AppendTable


# Load time of the second, unchanged refresh.
RELOAD_AS_OF = datetime.datetime(2019, 8, 1, 0, 0, 0)

# First week that sales are forecast for.
FORECAST_START = datetime.date(2019, 2, 4)


def warehouse_build(spark: SparkSession, source: str):
    """The shared build (cleaned, staged and first-load warehouse tables) of ``source`` for
    this application, with the recommended session settings applied."""
    configure(spark)
    return pipeline_for(spark, source, DEFAULT_AS_OF)


def _written_anew(spark: SparkSession, source: str, layer: str, subject: str) -> DataFrame:
    """A cleaned or staging table, replaced in full; the layers it reads may be shared."""
    b = warehouse_build(spark, source)
    b.rebuild(f"{layer}/{subject}")
    return b.clean(subject) if layer == "clean" else b.staged(subject)


# ------------------------------------------------------------------ cleaning

def clean_geolocation(spark: SparkSession, source: str) -> DataFrame:
    """One row per zip prefix with its most voted city and state and that group's mean
    coordinates, written sorted by zip."""
    cleaned = _written_anew(spark, source, "clean", "geolocation")
    return cleaned.orderBy("geolocation_zip_code_prefix")


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned customer rows."""
    return _written_anew(spark, source, "clean", "customers")


def clean_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned seller rows."""
    return _written_anew(spark, source, "clean", "sellers")


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned orders."""
    return _written_anew(spark, source, "clean", "orders")


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned order items."""
    return _written_anew(spark, source, "clean", "order_items")


def clean_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned payments."""
    return _written_anew(spark, source, "clean", "order_payments")


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned products with English categories."""
    return _written_anew(spark, source, "clean", "products")


def clean_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned review text lines in line order."""
    return _written_anew(spark, source, "clean", "reviews").orderBy("line_no")


def clean_orders_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine table of the raw orders that cleaning drops, with the first failed rule."""
    b = warehouse_build(spark, source)
    return b.materialize("quarantine/orders",
                      lambda: C.clean_orders_rejects(b.raw("raw_orders"), b.as_of))


# ------------------------------------------------------------------ staging

def stage_geolocation(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned points, zip cut or padded to five characters; replaces the staging table."""
    return _written_anew(spark, source, "staging", "geolocation")


def stage_products(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned products with their declared types; two rows of one product both stay."""
    return _written_anew(spark, source, "staging", "products")


def stage_customers(spark: SparkSession, source: str) -> DataFrame:
    """One row per customer_id (smallest row), five-character zip that must be a staged zip."""
    return _written_anew(spark, source, "staging", "customers")


def stage_sellers(spark: SparkSession, source: str) -> DataFrame:
    """One row per seller_id (smallest row), five-character zip that must be a staged zip."""
    return _written_anew(spark, source, "staging", "sellers")


def stage_orders(spark: SparkSession, source: str) -> DataFrame:
    """One order per customer_id (smallest row) whose customer is staged; stamps typed."""
    return _written_anew(spark, source, "staging", "orders")


def stage_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Integer item numbers, one row per order and item, order, product and seller staged."""
    return _written_anew(spark, source, "staging", "order_items")


def stage_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """One payment per order (the lowest sequence) whose order is staged."""
    return _written_anew(spark, source, "staging", "order_payments")


def stage_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    """One review per review_id with a 1-5 score or NULL, parsed stamps, staged order."""
    return _written_anew(spark, source, "staging", "order_reviews")


# ------------------------------------------------------------------ warehouse, first load

def load_geolocation_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 1 geolocation dimension, one keyed row per staged zip."""
    return warehouse_build(spark, source).load_table("geolocation_dim")


def load_seller_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 1 seller dimension with each seller's location key."""
    return warehouse_build(spark, source).load_table("seller_dim")


def load_current_customer_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 1 person dimension (one row per customer_unique_id)."""
    return warehouse_build(spark, source).load_table("current_customer_dim")


def load_all_customer_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 2 customer history, one current version per customer_id."""
    return warehouse_build(spark, source).load_table("all_customer_dim")


def load_current_product_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 1 product dimension with six tracked attributes."""
    return warehouse_build(spark, source).load_table("current_product_dim")


def load_all_product_dim(spark: SparkSession, source: str) -> DataFrame:
    """First load of the type 2 product history carrying the durable keys."""
    return warehouse_build(spark, source).load_table("all_product_dim")


def populate_date_dim(spark: SparkSession, source: str) -> DataFrame:
    """The calendar dimension written by the warehouse refresh."""
    return warehouse_build(spark, source).table("date_dim")


def populate_time_dim(spark: SparkSession, source: str) -> DataFrame:
    """The clock dimension written by the warehouse refresh."""
    return warehouse_build(spark, source).table("time_dim")


def populate_sale_indicator_dim(spark: SparkSession, source: str) -> DataFrame:
    """The sale indicator (junk) dimension written by the warehouse refresh."""
    return warehouse_build(spark, source).table("sale_indicator_dim")


def load_item_sale_fact(spark: SparkSession, source: str) -> DataFrame:
    """The sale fact: one row per qualifying staged item with keys, date and time keys, money."""
    return warehouse_build(spark, source).load_table("item_sale_fact")


def item_lifecycle_fact_carrier_lag(spark: SparkSession, source: str) -> DataFrame:
    """The lifecycle fact with purchase_delivery_lag measured to the carrier hand-over (the
    delivery milestone) instead of the arrival."""
    b = warehouse_build(spark, source)
    return X.item_lifecycle_fact(b.table("fact_base"), carrier_lag=True)


def load_item_lifecycle_fact(spark: SparkSession, source: str) -> DataFrame:
    """The lifecycle fact: keys, five milestone date and time keys and ten day lags."""
    return warehouse_build(spark, source).load_table("item_lifecycle_fact")


def load_payment_fact(spark: SparkSession, source: str) -> DataFrame:
    """The payment fact: every payment with its keys, split ones included, each appended once."""
    b = warehouse_build(spark, source)
    fact = AppendTable(spark, new_run_dir(spark, "payment_fact"), PAYMENT_FACT)
    fact.append_unseen(X.payment_fact(b.clean("order_payments"), b.staged("orders"),
                                      b.table("all_customer_dim"), b.table("sale_indicator_dim")))
    return fact.rows().drop("load")


def load_review_fact(spark: SparkSession, source: str) -> DataFrame:
    """The review fact: every staged review with keys, score and cleaned text, each appended
    once."""
    b = warehouse_build(spark, source)
    fact = AppendTable(spark, new_run_dir(spark, "review_fact"), REVIEW_FACT)
    fact.append_unseen(X.review_fact(b.staged("order_reviews"), b.staged("orders"),
                                     b.table("all_customer_dim")))
    return fact.rows().drop("load")


# ------------------------------------------------------------------ reports

def _wh(spark: SparkSession, source: str):
    b = warehouse_build(spark, source)
    return b, b.table


def item_shipping_distance(spark: SparkSession, source: str) -> DataFrame:
    """Great-circle distance between seller and customer for each sale item."""
    _, t = _wh(spark, source)
    return R.item_shipping_distance(t("item_sale_fact"), t("seller_dim"), t("all_customer_dim"),
                                    t("geolocation_dim"))


def freight_by_distance_band(spark: SparkSession, source: str) -> DataFrame:
    """Items, mean freight and price, and freight share per 500 km band of shipping distance."""
    _, t = _wh(spark, source)
    return R.freight_by_distance_band(t("item_sale_fact"), t("seller_dim"), t("all_customer_dim"),
                                      t("geolocation_dim"))


def order_payment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Items' total against all cleaned payments and the staged payment, per order."""
    b, t = _wh(spark, source)
    return R.order_payment_totals(t("item_sale_fact"), b.clean("order_payments"),
                                  b.staged("order_payments"))


def review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Review count, mean score and low-score share per lateness bucket."""
    b, t = _wh(spark, source)
    return R.review_score_by_delay(b.staged("order_reviews"), t("item_lifecycle_fact"))


def category_price_stats(spark: SparkSession, source: str) -> DataFrame:
    """Price statistics per English category."""
    _, t = _wh(spark, source)
    return R.category_price_stats(t("item_sale_fact"), t("current_product_dim"))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Items, sales, buyers, late share and mean review score per seller."""
    b, t = _wh(spark, source)
    return R.seller_scorecard(t("item_sale_fact"), t("item_lifecycle_fact"), t("seller_dim"),
                              b.staged("order_reviews"))


def review_word_counts(spark: SparkSession, source: str) -> DataFrame:
    """Word frequencies over the cleaned review lines."""
    return R.review_word_counts(warehouse_build(spark, source).clean("reviews"))


def monthly_sales_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Items and sums per purchase month and category."""
    _, t = _wh(spark, source)
    return R.monthly_sales_by_category(t("item_sale_fact"), t("current_product_dim"))


def sales_by_customer_state(spark: SparkSession, source: str) -> DataFrame:
    """Orders, items, buyers and total per customer state and year."""
    _, t = _wh(spark, source)
    return R.sales_by_customer_state(t("item_sale_fact"), t("all_customer_dim"),
                                     t("geolocation_dim"))


def top_sellers_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    """The twenty sellers with the largest sales and their shares."""
    _, t = _wh(spark, source)
    return R.top_sellers_by_revenue(t("item_sale_fact"), t("seller_dim")).orderBy("rank")


def delivery_performance_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Late share and mean days to arrival per seller and customer state."""
    _, t = _wh(spark, source)
    return R.delivery_performance_by_state(t("item_lifecycle_fact"), t("seller_dim"),
                                           t("all_customer_dim"), t("geolocation_dim"))


def late_deliveries_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Delivered and late orders per promised month."""
    _, t = _wh(spark, source)
    return R.late_deliveries_by_month(t("item_lifecycle_fact"))


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count, value and installments of staged payments per type."""
    return R.payment_mix(warehouse_build(spark, source).staged("order_payments"))


def customer_repeat_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Persons by number of distinct orders."""
    _, t = _wh(spark, source)
    return R.customer_repeat_purchases(t("item_sale_fact"))


def purchase_time_profile(spark: SparkSession, source: str) -> DataFrame:
    """Orders and items by weekday and period of day of purchase."""
    _, t = _wh(spark, source)
    return R.purchase_time_profile(t("item_sale_fact"), t("date_dim"), t("time_dim"))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Monthly buyer cohorts and their repeat activity."""
    _, t = _wh(spark, source)
    return R.cohort_retention(t("item_sale_fact"))


def daily_sales_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Daily sales, running total and trailing seven-day mean."""
    _, t = _wh(spark, source)
    return R.daily_sales_running_total(t("item_sale_fact")).orderBy("purchase_date")


def approx_distinct_buyers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    _, t = _wh(spark, source)
    return R.approx_distinct_buyers_by_month(t("item_sale_fact"))


def approx_delivery_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of days to arrival per customer state."""
    _, t = _wh(spark, source)
    return R.approx_delivery_lag_quantiles(t("item_lifecycle_fact"), t("all_customer_dim"),
                                           t("geolocation_dim"))


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Products holding at least 1% of the staged items."""
    return R.top_products(warehouse_build(spark, source).staged("order_items"))


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    _, t = _wh(spark, source)
    return R.products_bought_together(t("item_sale_fact"), t("current_product_dim"))


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Buyers scored from 1 to 5 on recency, frequency and value of their purchases."""
    _, t = _wh(spark, source)
    return R.customer_rfm_scores(t("item_sale_fact"), t("current_customer_dim"))


def seller_daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Unfinished items of each seller at the end of every day, by stage."""
    _, t = _wh(spark, source)
    return R.seller_daily_backlog(t("item_lifecycle_fact"), t("seller_dim"), t("date_dim"))


def publish_sales_table(spark: SparkSession, source: str) -> DataFrame:
    """The sale fact as one flat table for analysts, stored by purchase month."""
    _, t = _wh(spark, source)
    flat = R.flat_sales(t("item_sale_fact"), {name: t(name) for name in DIMENSIONS})
    return E.publish_by_month(spark, flat, "purchase_date", new_run_dir(spark, "sales_table")
                              ).select(*flat.columns)


def open_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders still under way, with stage, waiting time, delay and value."""
    b = warehouse_build(spark, source)
    return R.open_orders(C.unfinished_orders(b.raw("raw_orders"), b.as_of), b.clean("orders"),
                         single_items(b.clean("order_items")), b.as_of)


def person_address_history(spark: SparkSession, source: str) -> DataFrame:
    """The periods in which each person ordered from one zip."""
    b = warehouse_build(spark, source)
    return R.person_address_history(b.staged("orders"), b.staged("customers"))


def category_complaint_words(spark: SparkSession, source: str) -> DataFrame:
    """Words that set low reviews apart in each product category."""
    b, t = _wh(spark, source)
    return R.category_complaint_words(b.staged("order_reviews"), t("item_sale_fact"),
                                      t("current_product_dim"))


def nearest_product_seller(spark: SparkSession, source: str) -> DataFrame:
    """Shipping distance of each sale item, and the seller of its product nearest to the buyer."""
    _, t = _wh(spark, source)
    return nearest_seller(t("item_sale_fact"), t("seller_dim"), t("all_customer_dim"),
                          t("geolocation_dim"))


def forecast_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Items that each category is expected to sell in the twelve weeks from 2019-02-04."""
    _, t = _wh(spark, source)
    return forecast_sales(t("item_sale_fact"), t("current_product_dim"), FORECAST_START)


# ------------------------------------------------------------------ profiles and checks

def _raws(b) -> dict[str, DataFrame]:
    return {t: b.raw(t) for t in RAW_TABLES}


def raw_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Natural keys repeated in the raw extracts."""
    return P.raw_duplicate_keys(_raws(warehouse_build(spark, source)))


def unknown_enum_values(spark: SparkSession, source: str) -> DataFrame:
    """Order statuses and payment types outside their domains."""
    b = warehouse_build(spark, source)
    return P.unknown_enum_values(b.raw("raw_orders"), b.raw("raw_order_payments"))


def distinct_key_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows, distinct keys and missing keys per raw extract."""
    return P.distinct_key_counts(_raws(warehouse_build(spark, source)))


def zip_location_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Zips whose points name several cities or states."""
    return P.zip_location_conflicts(warehouse_build(spark, source).raw("raw_geolocation"))


def persons_with_many_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Persons staged at several zips."""
    return P.persons_with_many_addresses(warehouse_build(spark, source).staged("customers"))


def product_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Product ids staged with differing rows."""
    return P.product_key_conflicts(warehouse_build(spark, source).staged("products"))


def untranslated_categories(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned categories with no English translation."""
    b = warehouse_build(spark, source)
    return P.untranslated_categories(b.raw("raw_products"), b.raw("category_translation"))


def cleaning_reject_counts(spark: SparkSession, source: str) -> DataFrame:
    """Input, kept, dropped and merged rows per cleaning job."""
    b = warehouse_build(spark, source)
    subjects = {"raw_geolocation": "geolocation", "raw_customers": "customers",
                "raw_sellers": "sellers", "raw_products": "products", "raw_orders": "orders",
                "raw_order_items": "order_items", "raw_order_payments": "order_payments",
                "review_lines": "reviews"}
    cleaned = {t: b.clean(s) for t, s in subjects.items()}
    return P.cleaning_reject_counts(_raws(b), b.as_of, cleaned)


def constraint_report(spark: SparkSession, source: str) -> DataFrame:
    """Violations of the staging tables' declared constraints."""
    return P.staging_constraint_report(warehouse_build(spark, source).staged_tables())


def fact_drop_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Staged items left out of the sale fact, by the first join they fail."""
    b, t = _wh(spark, source)
    s = b.staged
    return X.fact_drop_reasons(s("order_items"), s("orders"), s("order_payments"),
                               t("all_customer_dim"), t("all_product_dim"), t("seller_dim"),
                               t("sale_indicator_dim"))


def fact_load_pages(spark: SparkSession, source: str) -> DataFrame:
    """Staged order items numbered into the 10,000-row pages of the batched fact loads."""
    items = warehouse_build(spark, source).staged("order_items").select("order_id", "order_item_id")
    pages = write_pages(items, ["order_id", "order_item_id"], FACT_PAGE_SIZE,
                        new_run_dir(spark, "fact_load_pages"))
    return pages.orderBy("page_no", "row_in_page")


# ------------------------------------------------------------------ warehouse runs

def refresh_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Load every dimension, then both facts, from the staged tables into a new location;
    returns each written table's row count."""
    return warehouse_build(spark, source).load_again().run()


def raw_to_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Clean, stage and load the warehouse from the raw extracts; one row per written table."""
    configure(spark)
    return W.raw_to_warehouse(Pipeline(spark, source, DEFAULT_AS_OF)).tables


def update_warehouse(spark: SparkSession, source: str, location: str, as_of: datetime.datetime
                     ) -> DataFrame:
    """Clean and stage the extracts at ``as_of`` and bring the warehouse kept at ``location`` up
    to date with them; returns each table's row count.  The first call creates the warehouse."""
    configure(spark)
    staged = pipeline_for(spark, source, as_of).staged_tables()
    return update_kept_warehouse(spark, location, staged, as_of)


def reload_unchanged_sources(spark: SparkSession, source: str) -> DataFrame:
    """A second refresh from identical staged tables, compared with the first."""
    b = warehouse_build(spark, source)
    return W.reload_comparison(b, RELOAD_AS_OF)


# ------------------------------------------------------------------ extracts and catalog

def csv_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned orders written as a headed CSV extract and read back by header."""
    b = warehouse_build(spark, source)
    folder = new_run_dir(spark, "csv_round_trip")
    return E.orders_csv_round_trip(spark, b.clean("orders"), folder)


def register_cleaned_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Seven cleaned extracts registered as catalog tables and read back by name."""
    b = warehouse_build(spark, source)
    subjects = ("geolocation", "customers", "sellers", "products", "orders", "order_items",
                "order_payments")
    folder = new_run_dir(spark, "cleaned_extracts")
    return E.register_extracts(spark, {s: b.clean(s) for s in subjects}, folder)


def review_text_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned review lines written as a text file in line order and read back."""
    b = warehouse_build(spark, source)
    return E.text_round_trip(spark, b.clean("reviews"), new_run_dir(spark, "review_text")
                             ).orderBy("position")


def staging_table_replace(spark: SparkSession, source: str, url: str | None = None
                          ) -> DataFrame:
    """Staged geolocation written twice into a relational table with full replacement, then
    read back split across tasks.  Without ``url`` an in-memory Derby database private to this
    process is used."""
    b = warehouse_build(spark, source)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("give the JDBC url of a database that the executors can reach")
        url = f"jdbc:derby:memory:starling_{uuid.uuid4().hex};create=true"
    return E.replace_and_read(spark, b.staged("geolocation"), url, "geolocation",
                              E.GEOLOCATION_COLUMN_TYPES, "geolocation_zip_code_prefix")


def create_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Declare the eight staging and eleven warehouse tables; one row per declared column."""
    configure(spark)
    base = new_run_dir(spark, "declared_tables")
    tag = uuid.uuid4().hex[:8]
    return create_tables(spark, "staging", f"{base}/staging", f"staging_{tag}").unionByName(
        create_tables(spark, "warehouse", f"{base}/warehouse", f"warehouse_{tag}"))


# ------------------------------------------------------------------ streams

def _raw_path(b, table: str) -> str:
    return f"{b.source}/{table}.parquet"


def stream_clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders cleaned as a stream; the final sink holds each distinct clean order once."""
    b = warehouse_build(spark, source)
    run = new_run_dir(spark, "stream_clean_orders")
    S.run_clean_orders(spark, _raw_path(b, "raw_orders"), f"{run}/sink", f"{run}/checkpoint",
                       b.as_of)
    return spark.read.parquet(f"{run}/sink")


def stream_daily_orders(spark: SparkSession, source: str) -> DataFrame:
    """Per-purchase-day counts of clean orders maintained from the raw order stream."""
    b = warehouse_build(spark, source)
    run = new_run_dir(spark, "stream_daily_orders")
    S.run_daily_orders(spark, _raw_path(b, "raw_orders"), f"{run}/sink", f"{run}/checkpoint",
                       b.as_of)
    return S.read_days(spark, f"{run}/sink")


def stream_clean_review_lines(spark: SparkSession, source: str) -> DataFrame:
    """Review lines cleaned as a stream."""
    b = warehouse_build(spark, source)
    run = new_run_dir(spark, "stream_clean_review_lines")
    S.run_clean_review_lines(spark, _raw_path(b, "review_lines"), f"{run}/sink",
                             f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink").orderBy("line_no")


def stream_item_sale_fact(spark: SparkSession, source: str) -> DataFrame:
    """Sale fact rows appended as staged order items arrive on a stream."""
    b = warehouse_build(spark, source)
    b.staged("order_items")
    static = {"orders": b.staged("orders"), "order_payments": b.staged("order_payments")}
    for t in ("all_customer_dim", "all_product_dim", "seller_dim", "sale_indicator_dim"):
        static[t] = b.table(t)
    run = new_run_dir(spark, "stream_item_sale_fact")
    S.run_item_sale_fact(spark, b.folder("staging/order_items"), f"{run}/sink",
                         f"{run}/checkpoint", static)
    return S.read_sale_facts(spark, f"{run}/sink")


# ------------------------------------------------------------------ models

def late_delivery_model(spark: SparkSession, source: str) -> DataFrame:
    """Probability that an order purchased from 2019 on arrives after its promised date,
    learned from earlier orders.  Features are written first, since training reads them often."""
    b, t = _wh(spark, source)
    feats = M.order_features(t("item_lifecycle_fact"), t("item_sale_fact"),
                             t("current_product_dim"), t("seller_dim"), t("all_customer_dim"),
                             t("geolocation_dim"))
    return M.late_delivery_model(b.materialize("features/orders", lambda: feats))


def review_score_model(spark: SparkSession, source: str) -> DataFrame:
    """Probability that a review scores four or five, from its text."""
    return M.review_score_model(warehouse_build(spark, source).staged("order_reviews"))


def freight_value_model(spark: SparkSession, source: str) -> DataFrame:
    """Predicted freight of held-out sale items from size, price and locations."""
    b, t = _wh(spark, source)
    feats = M.item_features(t("item_sale_fact"), t("current_product_dim"), t("seller_dim"),
                            t("all_customer_dim"), t("geolocation_dim"))
    return M.freight_value_model(b.materialize("features/items", lambda: feats))
