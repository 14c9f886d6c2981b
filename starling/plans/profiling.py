"""Profiles and data checks of the raw extracts and the staging tables.

These turn console checks and the constraints the staging tables declare into tables: repeated
keys, values outside a domain, key profiles, conflicting rows, and constraint violation counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal
from starling.config import ORDER_STATUSES, PAYMENT_TYPES
from starling.functions.text import normalize_token, normalize_zip, nullify_tokens
from starling.operators.quality import Constraint, constraint_report, unexpected_values
from starling.plans import cleaning as C


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Natural keys of the raw extracts that declare one.
RAW_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_reviews": ("review_id",),
}


def raw_duplicate_keys(raws: dict[str, DataFrame]) -> DataFrame:
    """Normalized keys occurring in more than one raw row, per table, with the number of rows
    and of distinct raw rows among them.  A NULL or token key part excludes the row."""
    frames = []
    for table, keys in RAW_KEYS.items():
        df = raws[table]
        parts = [normalize_token(nullify_tokens(F.col(k))) for k in keys]
        key = F.concat_ws("/", *parts) if len(parts) > 1 else parts[0]
        ok = F.lit(True)
        for p in parts:
            ok = ok & p.isNotNull()
        row = F.struct(*[F.col(c) for c in df.columns])
        k = df.where(ok).select(key.alias("key_value"), row.alias("_row"))
        # Keys are counted alone first; whole rows are then compared for repeated keys only.
        repeated = k.groupBy("key_value").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        k = k.join(repeated.select("key_value"), "key_value", "left_semi")
        # Count rows per (key, raw row) first: combined map-side, so a hot key is pre-reduced.
        per_row = k.groupBy("key_value", "_row").agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy("key_value").agg(
            F.sum("_n").cast("bigint").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_key.where(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), "key_value", "occurrences", "distinct_rows"))
    return _union(frames)


def unknown_enum_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Normalized order statuses and payment types outside their domains, with row counts."""
    def check(df, col, domain):
        v = df.select(normalize_token(nullify_tokens(F.col(col))).alias("value"))
        return unexpected_values(v, "value", domain).select(
            F.lit(col).alias("column_name"), "value", "row_count")
    return check(orders, "order_status", ORDER_STATUSES).unionByName(
        check(payments, "payment_type", PAYMENT_TYPES))


KEY_PROFILE = {
    "raw_geolocation": "geolocation_zip_code_prefix",
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_id",
    "raw_order_payments": "order_id",
    "raw_order_reviews": "review_id",
}


def distinct_key_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct normalized keys and rows missing the key, per raw extract."""
    frames = []
    for table, col in KEY_PROFILE.items():
        raw = nullify_tokens(F.col(col))
        norm = normalize_zip(raw) if table == "raw_geolocation" else normalize_token(raw)
        k = raws[table].select(F.when(raw.isNotNull(), norm).alias("k"))
        frames.append(k.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("k").alias("distinct_keys"),
            F.count_if(F.col("k").isNull()).alias("missing_keys")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("key_column"),
            "row_count", "distinct_keys", "missing_keys"))
    return _union(frames)


def zip_location_conflicts(raw_geolocation: DataFrame) -> DataFrame:
    """Zips whose points name two or more (city, state) groups: the number of groups, the
    winner kept by cleaning, the winner's and runner-up's votes, and all votes.  The window runs
    over the pre-aggregated groups of a zip, not over its points."""
    votes = C.geolocation_votes(C.geolocation_points(raw_geolocation)).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"), "votes")
    w = Window.partitionBy("zip").orderBy(F.col("votes").desc(), "city", "state")
    ranked = votes.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("zip").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max(F.when(F.col("_r") == 1, F.col("city"))).alias("winner_city"),
        F.max(F.when(F.col("_r") == 1, F.col("state"))).alias("winner_state"),
        F.max(F.when(F.col("_r") == 1, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(F.col("_r") == 2, F.col("votes"))).alias("runner_up_votes"),
        F.sum("votes").cast("bigint").alias("total_votes"),
    ).where(F.col("candidates") >= 2)


def persons_with_many_addresses(customers: DataFrame) -> DataFrame:
    """Persons staged under customer ids at two or more zips, with the lowest id and its zip."""
    return customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("id_count"),
        F.count_distinct("customer_zip_code_prefix").alias("zip_count"),
        F.min("customer_id").alias("lowest_customer_id"),
        F.min_by("customer_zip_code_prefix", "customer_id").alias("chosen_zip"),
    ).where(F.col("zip_count") >= 2)


PRODUCT_ATTRIBUTES = ("product_category_name", "product_photos_qty", "product_weight_g",
                      "product_length_cm", "product_height_cm", "product_width_cm")


def product_key_conflicts(products: DataFrame) -> DataFrame:
    """Product ids with several staged rows, naming the columns that disagree (NULL equal to
    NULL)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [((F.min(c) != F.max(c)) | (F.count(c).between(1, F.count(F.lit(1)) - 1))).alias(f"_d{i}")
             for i, c in enumerate(PRODUCT_ATTRIBUTES)]
    per = products.groupBy("product_id").agg(*aggs).where(F.col("row_count") >= 2)
    names = F.array_compact(F.array(*[F.when(F.col(f"_d{i}"), F.lit(c))
                                      for i, c in enumerate(PRODUCT_ATTRIBUTES)]))
    return per.select("product_id", "row_count", names.alias("differing_columns"))


def untranslated_categories(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categories passing product cleaning with no exact English translation, with the number
    of distinct products carrying them."""
    kept = C.product_rows_before_translation(raw_products)
    missing = kept.join(translation.select("product_category_name"), "product_category_name",
                        "left_anti")
    return missing.groupBy(F.col("product_category_name").alias("category")).agg(
        F.count_distinct("product_id").alias("product_count"))


def cleaning_reject_counts(raws: dict[str, DataFrame], as_of,
                           cleaned: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per cleaning job: input rows, kept rows, rows dropped by a rule, and rows merged away as
    repeats (for geolocation: collapsed into a zip's row or outvoted).

    All 24 counts come from one union of single-row aggregates, so they run as one Spark job.
    ``cleaned`` may give the jobs' written outputs by raw table name; their rows are then counted
    from storage instead of running the de-duplication again.
    """
    r = raws
    cleaned = cleaned or {}
    reviews = C.clean_reviews(r["review_lines"])
    jobs = [
        ("raw_geolocation", C.geolocation_points(r["raw_geolocation"]),
         C.clean_geolocation(r["raw_geolocation"])),
        ("raw_customers", C.clean_customers_passed(r["raw_customers"]),
         C.clean_customers(r["raw_customers"])),
        ("raw_sellers", C.clean_sellers_passed(r["raw_sellers"]),
         C.clean_sellers(r["raw_sellers"])),
        ("raw_products", C.clean_products_passed(r["raw_products"], r["category_translation"]),
         C.clean_products(r["raw_products"], r["category_translation"])),
        ("raw_orders", C.clean_orders_passed(r["raw_orders"], as_of),
         C.clean_orders(r["raw_orders"], as_of)),
        ("raw_order_items", C.clean_order_items_passed(r["raw_order_items"]),
         C.clean_order_items(r["raw_order_items"])),
        ("raw_order_payments", C.clean_order_payments_passed(r["raw_order_payments"]),
         C.clean_order_payments(r["raw_order_payments"])),
        ("review_lines", reviews, reviews),
    ]
    parts = []
    for table, passed, kept in jobs:
        kept = cleaned.get(table, kept)
        for what, df in (("input", r[table]), ("passed", passed), ("kept", kept)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(table).alias("source"), F.lit(what).alias("what"), "n"))
    counts = _union(parts).groupBy("source").agg(
        *[F.max(F.when(F.col("what") == w, F.col("n"))).alias(w)
          for w in ("input", "passed", "kept")])
    order = F.array_position(F.array(*[F.lit(t) for t, _, _ in jobs]), F.col("source"))
    return counts.orderBy(order).select(
        "source", F.col("input").cast("bigint").alias("input_rows"),
        F.col("kept").cast("bigint").alias("kept_rows"),
        (F.col("input") - F.col("passed")).cast("bigint").alias("dropped_rows"),
        (F.col("passed") - F.col("kept")).cast("bigint").alias("duplicate_rows"))


def _ids(table: str, *cols: str) -> list[Constraint]:
    return [Constraint(table, "max_length", (c,), length=32) for c in cols]


# The constraints the staging tables declare.
STAGING_CONSTRAINTS = (
    Constraint("geolocation", "pk", ("geolocation_zip_code_prefix",)),
    Constraint("customers", "pk", ("customer_id",)),
    Constraint("customers", "unique", ("customer_unique_id",)),
    Constraint("customers", "not_null", ("customer_zip_code_prefix",)),
    Constraint("customers", "fk", ("customer_zip_code_prefix",), "geolocation",
               ("geolocation_zip_code_prefix",)),
    *_ids("customers", "customer_id", "customer_unique_id"),
    Constraint("sellers", "pk", ("seller_id",)),
    Constraint("sellers", "not_null", ("seller_zip_code_prefix",)),
    Constraint("sellers", "fk", ("seller_zip_code_prefix",), "geolocation",
               ("geolocation_zip_code_prefix",)),
    *_ids("sellers", "seller_id"),
    Constraint("products", "pk", ("product_id",)),
    *_ids("products", "product_id"),
    Constraint("orders", "pk", ("order_id",)),
    Constraint("orders", "not_null", ("customer_id",)),
    Constraint("orders", "fk", ("customer_id",), "customers", ("customer_id",)),
    *_ids("orders", "order_id", "customer_id"),
    Constraint("order_items", "pk", ("order_id", "order_item_id")),
    Constraint("order_items", "fk", ("order_id",), "orders", ("order_id",)),
    Constraint("order_items", "fk", ("product_id",), "products", ("product_id",)),
    Constraint("order_items", "fk", ("seller_id",), "sellers", ("seller_id",)),
    *_ids("order_items", "order_id", "product_id", "seller_id"),
    Constraint("order_payments", "not_null", ("order_id",)),
    Constraint("order_payments", "fk", ("order_id",), "orders", ("order_id",)),
    *_ids("order_payments", "order_id"),
)


def staging_constraint_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the staging tables' declared constraints."""
    return constraint_report(staged, STAGING_CONSTRAINTS)


def overlapping_version_pairs(history: DataFrame, member: str) -> DataFrame:
    """Pairs of versions of one member whose [effective_at, expired_at) intervals intersect, as
    one row per overlapping pair's later-starting version (``pairs`` rows per version).

    Computed as a sweep, not a self-join: each version contributes a start and an end event; in
    time order (ends before starts at equal times, since intervals are half-open), the number of
    versions still open when a version starts is the number of earlier versions it overlaps.
    Only the member's own events are ordered, so no pairs are formed.
    """
    h = history.where(F.col("expired_at") > F.col("effective_at"))
    events = h.select(member, F.col("effective_at").alias("t"), F.lit(1).alias("delta"),
                      F.lit(1).alias("kind")).unionByName(
        h.select(member, F.col("expired_at").alias("t"), F.lit(-1).alias("delta"),
                 F.lit(0).alias("kind")))
    w = Window.partitionBy(member).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.select(member, "kind", (F.sum("delta").over(w) - 1).alias("pairs"))
    return swept.where((F.col("kind") == 1) & (F.col("pairs") > 0))


def history_checks(history: DataFrame, table: str, member: str, durable: str) -> DataFrame:
    """Checks of a type 2 history (all 0 when it is right):
    one_current    members with more than one current row;
    overlap        pairs of versions of one member whose [effective_at, expired_at) intersect;
    order          rows whose expired_at is not after effective_at;
    durable_stable members carrying more than one durable key;
    flag           current rows not open to 9999-12-31 23:59:59, or open rows not current.
    """
    from starling.config import CURRENT, OPEN_END
    open_end = timestamp_literal(OPEN_END)
    per_member = history.groupBy(member).agg(
        F.count_if(F.col("current_flag") == CURRENT).alias("_cur"),
        F.count_distinct(durable).alias("_dur"))

    def count(df: DataFrame, name: str, col: str | None = None) -> DataFrame:
        n = F.sum(col) if col else F.count(F.lit(1))
        return df.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations")

    flag_wrong = (F.col("current_flag") == CURRENT) != (F.col("expired_at") == open_end)
    return _union([
        count(per_member.where(F.col("_cur") > 1), "one_current"),
        count(overlapping_version_pairs(history, member), "overlap", "pairs"),
        count(history.where(~(F.col("expired_at") > F.col("effective_at"))), "order"),
        count(per_member.where(F.col("_dur") > 1), "durable_stable"),
        count(history.where(flag_wrong), "flag"),
    ])
