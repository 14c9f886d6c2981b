"""Reports over the warehouse: sales, delivery, reviews, sellers, cohorts.

Each report is a function of warehouse (and staging) DataFrames.  Aggregations are pre-combined
map-side; the few windows run over already-aggregated rows (one per day, category price or zip
group), never over raw facts, and only fixed-size tables (date and time dimensions) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal
from starling.operators.dedup import dedup_by_key
from starling.operators.paging import value_ranks
from starling.plans.facts import one_order_per_id

EARTH_RADIUS_KM = 6371.0


def _geo(geo_dim: DataFrame, prefix: str) -> DataFrame:
    return geo_dim.select(F.col("geolocation_key").alias(f"{prefix}_gk"),
                          F.col("latitude").alias(f"{prefix}_lat"),
                          F.col("longitude").alias(f"{prefix}_lng"),
                          F.col("state").alias(f"{prefix}_state"))


def with_locations(fact: DataFrame, seller_dim: DataFrame, customer_history: DataFrame,
                   geo_dim: DataFrame) -> DataFrame:
    """Fact rows with the seller's and the customer version's coordinates and states (NULL when
    a location is unknown)."""
    s = seller_dim.select("seller_key", F.col("seller_geolocation_key").alias("s_gk"))
    c = customer_history.select("customer_key", F.col("customer_geolocation_key").alias("c_gk"))
    # The members are located first, so the fact is shuffled once per member key and never by zip.
    return (fact.join(s.join(_geo(geo_dim, "s"), "s_gk", "left"), "seller_key", "left")
            .join(c.join(_geo(geo_dim, "c"), "c_gk", "left"), "customer_key", "left"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def item_shipping_distance(sale_fact, seller_dim, customer_history, geo_dim) -> DataFrame:
    """Distance between seller and customer for each sale item, next to its freight."""
    j = with_locations(sale_fact, seller_dim, customer_history, geo_dim)
    return j.select(
        "order_id", "order_item_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
        .alias("distance_km"),
        (F.col("s_state") == F.col("c_state")).alias("same_state"),
        "freight_value")


def _orders_once(lifecycle: DataFrame, cols: list[str]) -> DataFrame:
    """The lifecycle fact once per order (all items of an order share its milestones)."""
    return lifecycle.groupBy("order_id").agg(*[F.min(c).alias(c) for c in cols])


def review_score_by_delay(reviews: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Reviews, mean score and low-score share per lateness bucket."""
    lag = _orders_once(lifecycle, ["arrival_estimated_arrival_lag"])
    r = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    L = F.col("arrival_estimated_arrival_lag")
    bucket = (F.when(L >= 0, "on_time").when(L >= -7, "late_1_7").when(L <= -8, "late_8_plus"))
    return (r.join(lag, "order_id").select(bucket.alias("bucket"), "review_score")
            .where(F.col("bucket").isNotNull())
            .groupBy("bucket").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.avg("review_score").cast("double").alias("mean_score"),
                F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share")))


def category_price_stats(sale_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Count, min, max, mean, population spread and lower median of price per category.

    Items are counted per category and price first; every statistic comes from those counts, so
    the window runs over a category's distinct prices.
    """
    p = product_dim.select("durable_product_key", "category")
    counts = (sale_fact.groupBy("durable_product_key", "price").agg(F.count("*").alias("n"))
              .join(p, "durable_product_key", "left")
              .groupBy("category", "price").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("category")
    below = whole.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.sum(F.col("price") * F.col("n")).over(whole).cast("double") / F.sum("n").over(whole)
    spread = counts.select(
        "category", "price", "n", mean.alias("mean"),
        (F.sum("n").over(below) * 2 >= F.sum("n").over(whole)).alias("upper_half"))
    squares = F.col("n") * F.pow(F.col("price").cast("double") - F.col("mean"), 2)
    return spread.groupBy("category").agg(
        F.sum("n").alias("items"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.max("mean").alias("mean_price"),
        F.sqrt(F.sum(squares) / F.sum("n")).alias("stddev_price"),
        F.min(F.when(F.col("upper_half"), F.col("price"))).alias("median_price"))


def seller_scorecard(sale_fact, lifecycle, seller_dim, reviews) -> DataFrame:
    """Items, sales, buyers, late share and mean review score per seller."""
    base = sale_fact.groupBy("seller_key").agg(
        F.count("*").alias("items"), F.sum("total_amount").alias("revenue"),
        F.count_distinct("durable_customer_key").alias("buyers"))
    late = lifecycle.groupBy("seller_key").agg(
        F.count_if(F.col("arrival_estimated_arrival_lag") < 0).alias("late_items"))
    served = sale_fact.select("seller_key", "order_id").distinct()
    r = reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id",
                                                                 "review_score")
    per_review = served.join(r, "order_id").select("seller_key", "review_id", "review_score"
                                                   ).distinct()
    score = per_review.groupBy("seller_key").agg(
        F.avg("review_score").cast("double").alias("mean_review_score"))
    return (base.join(late, "seller_key", "left").join(score, "seller_key", "left")
            .join(seller_dim.select("seller_key", "seller_id"), "seller_key").select(
                "seller_id", "items", F.col("revenue").cast("decimal(22,2)"), "buyers",
                (F.coalesce("late_items", F.lit(0)) / F.col("items")).alias("late_share"),
                "mean_review_score"))


WORD = r"[\p{L}\p{M}]+"


def review_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences and distinct lines of every lower-cased word (maximal run of letters and
    marks)."""
    found = lines.select(F.array_sort(F.regexp_extract_all(F.lower(F.col(col)), F.lit(WORD), 0))
                         .alias("words"))
    # Sorted, a line's equal words are neighbours; the first of them stands for the line.
    marked = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).alias("first")))
    return found.select(F.inline(marked)).groupBy("word").agg(
        F.count("*").alias("occurrences"), F.count_if("first").alias("lines"))


def monthly_sales_by_category(sale_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Items, price, freight and total per purchase month and English category."""
    p = product_dim.select("durable_product_key", "category")
    month = F.trunc("purchase_date_key", "month").alias("month")
    sums = {"price": "revenue", "freight_value": "freight", "total_amount": "total"}
    per_product = sale_fact.groupBy(month, "durable_product_key").agg(
        F.count("*").alias("item_count"), *[F.sum(c).alias(n) for c, n in sums.items()])
    return per_product.join(p, "durable_product_key", "left").groupBy("month", "category").agg(
        F.sum("item_count").alias("item_count"),
        *[F.sum(n).cast("decimal(22,2)").alias(n) for n in sums.values()])


def customer_state(fact: DataFrame, customer_history: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Fact rows with the state of the customer version's location (NULL when unknown)."""
    c = customer_history.select("customer_key", F.col("customer_geolocation_key").alias("_gk"))
    g = geo_dim.select(F.col("geolocation_key").alias("_gk"), "state")
    return fact.join(c.join(g, "_gk", "left").drop("_gk"), "customer_key", "left")


def sales_by_customer_state(sale_fact, customer_history, geo_dim) -> DataFrame:
    """Orders, items, buyers and total per customer state and purchase year."""
    f = customer_state(sale_fact, customer_history, geo_dim)
    return f.groupBy("state", F.year("purchase_date_key").alias("year")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.count_distinct("durable_customer_key").alias("buyers"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total"))


def top_sellers_by_revenue(sale_fact: DataFrame, seller_dim: DataFrame, n: int = 20
                           ) -> DataFrame:
    """The ``n`` sellers with the largest sales (ties by seller_id) and their share of all
    sales.  The top-n is a bounded ordered take, merged from per-partition tops."""
    s = seller_dim.select("seller_key", "seller_id")
    per = sale_fact.groupBy("seller_key").agg(
        F.count("*").alias("items"), F.sum("total_amount").alias("revenue")).join(s, "seller_key")
    total = sale_fact.agg(F.sum("total_amount").cast("double")).scalar()
    top = per.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "seller_id", "items",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        (F.col("revenue").cast("double") / total).alias("share"))


def delivery_performance_by_state(lifecycle, seller_dim, customer_history, geo_dim) -> DataFrame:
    """Late share and mean days to arrival per (seller state, customer state)."""
    j = with_locations(lifecycle, seller_dim, customer_history, geo_dim)
    late = F.col("arrival_estimated_arrival_lag") < 0
    return j.groupBy(F.col("s_state").alias("seller_state"),
                     F.col("c_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_items"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.avg("purchase_arrival_lag").cast("double").alias("mean_arrival_days"))


def late_deliveries_by_month(lifecycle: DataFrame) -> DataFrame:
    """Delivered and late orders per month of the promised date."""
    o = _orders_once(lifecycle, ["arrival_date_key", "estimated_arrival_date_key"])
    late = F.col("arrival_date_key") > F.col("estimated_arrival_date_key")
    days = F.datediff("arrival_date_key", "estimated_arrival_date_key")
    return o.groupBy(F.trunc("estimated_arrival_date_key", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(late, days)).cast("double").alias("mean_days_late"))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Count, value and installments of staged payments per type."""
    per = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("mean_installments"),
        F.max("payment_installments").cast("int").alias("max_installments"))
    total = payments.agg(F.sum("payment_value").cast("double")).scalar()
    return per.select(
        "payment_type", "payments", "total_value", "mean_installments", "max_installments",
        (F.col("total_value").cast("double") / total).alias("share_of_value"))


def customer_repeat_purchases(sale_fact: DataFrame) -> DataFrame:
    """Persons by number of distinct orders, with their share of all persons."""
    per = (sale_fact.select("durable_customer_key", "order_id").distinct()
           .groupBy("durable_customer_key").agg(F.count(F.lit(1)).alias("order_count")))
    dist = per.groupBy("order_count").agg(F.count(F.lit(1)).alias("persons"))
    total = per.agg(F.count(F.lit(1))).scalar()
    return dist.select(F.col("order_count").cast("bigint"), "persons",
                       (F.col("persons") / total).alias("share"))


def purchase_time_profile(sale_fact: DataFrame, date_dim: DataFrame, time_dim: DataFrame
                          ) -> DataFrame:
    """Orders and items by weekday name and period of day of the purchase."""
    d = F.broadcast(date_dim.select(F.col("date_key").alias("purchase_date_key"),
                                    "day_of_week_name"))
    t = F.broadcast(time_dim.select(F.col("time_key").alias("purchase_time_key"),
                                    "period_of_day"))
    f = sale_fact.join(d, "purchase_date_key").join(t, "purchase_time_key")
    per = f.groupBy("day_of_week_name", "period_of_day").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"))
    total = sale_fact.agg(F.count_distinct("order_id")).scalar()
    return per.select("day_of_week_name", "period_of_day", "orders", "items",
                      (F.col("orders") / total).alias("share_of_orders"))


def cohort_retention(sale_fact: DataFrame) -> DataFrame:
    """Persons of each first-purchase month active in each later month."""
    active = sale_fact.select("durable_customer_key",
                              F.trunc("purchase_date_key", "month").alias("m")).distinct()
    first = active.groupBy("durable_customer_key").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    a = active.join(first, "durable_customer_key").select(
        "cohort_month",
        F.months_between("m", "cohort_month").cast("int").alias("months_since"),
        "durable_customer_key")
    per = a.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_persons"))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_persons", "cohort_size",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"))


def daily_sales_running_total(sale_fact: DataFrame) -> DataFrame:
    """Daily items and sales, the running total, and the trailing seven-day mean (days without
    sales count as zero).  The windows run over one row per day."""
    day = sale_fact.groupBy(F.col("purchase_date_key").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    n = F.unix_date("purchase_date")
    run = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, 0)
    last7 = Window.orderBy(n).rangeBetween(-6, 0)
    return day.select(
        "purchase_date", "items", "revenue",
        F.sum("revenue").over(run).cast("decimal(24,2)").alias("cumulative_revenue"),
        (F.sum(F.col("revenue").cast("double")).over(last7) / 7.0).alias("trailing_7d_mean"))


def approx_distinct_buyers_by_month(sale_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact items and a HyperLogLog++ estimate of distinct buyers per purchase month."""
    return sale_fact.groupBy(F.trunc("purchase_date_key", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("durable_customer_key", rsd).cast("double")
        .alias("buyers_estimate"))


def approx_delivery_lag_quantiles(lifecycle, customer_history, geo_dim, accuracy: int = 10_000
                                  ) -> DataFrame:
    """Exact items and approximate median and 90th percentile of days to arrival per customer
    state (rank error 1/accuracy)."""
    f = customer_state(lifecycle, customer_history, geo_dim)
    q = F.percentile_approx("purchase_arrival_lag", [0.5, 0.9], accuracy)
    return f.groupBy("state").agg(F.count(F.lit(1)).alias("items"), q.alias("_q")).select(
        "state", "items", F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"))


def top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all staged items, with their item counts.

    Counts are exact: a per-product count is combined map-side, so it costs one aggregation and
    its error (zero) is inside any approximation bound.
    """
    per = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("_n") >= total * share).select(
        "product_id", F.col("_n").cast("double").alias("items_estimate"))


def freight_by_distance_band(sale_fact, seller_dim, customer_history, geo_dim,
                             band_km: float = 500.0) -> DataFrame:
    """Freight against shipping distance: per band of ``band_km`` kilometres between seller and
    customer (NULL when a location is unknown), the items, their mean freight and price, and
    freight's share of the items' total."""
    j = with_locations(sale_fact, seller_dim, customer_history, geo_dim)
    d = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    band = (F.floor(d / band_km) * band_km).cast("int")
    return j.groupBy(band.alias("band_start_km")).agg(
        F.count(F.lit(1)).alias("items"),
        (F.sum(F.col("freight_value").cast("double")) / F.count(F.lit(1))).alias("mean_freight"),
        (F.sum(F.col("price").cast("double")) / F.count(F.lit(1))).alias("mean_price"),
        (F.sum("freight_value").cast("double") / F.sum("total_amount").cast("double"))
        .alias("freight_share"))


def order_payment_totals(sale_fact: DataFrame, clean_payments: DataFrame,
                         staged_payments: DataFrame) -> DataFrame:
    """Per order of the sale fact: the items' total, the sum and number of all its cleaned
    payments (split payments included) and the one staged payment, which shows what keeping one
    payment per order leaves out."""
    items = sale_fact.groupBy("order_id").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("items_total"))
    paid = clean_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(22,2)").alias("payments_total"),
        F.count(F.lit(1)).alias("payment_rows"))
    staged = staged_payments.select("order_id", F.col("payment_value").alias("staged_payment"))
    return (items.join(paid, "order_id", "left").join(staged, "order_id", "left")
            .select("order_id", "items_total", "payments_total", "payment_rows",
                    "staged_payment"))


def products_bought_together(sale_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders hold both, how many hold each, and
    how much more often they meet than if bought independently (``lift``).

    Items are reduced to one row per order and product before products of one order meet.
    """
    products = product_dim.select("durable_product_key", "product_id")
    baskets = (sale_fact.select("order_id", "durable_product_key").distinct()
               .join(products, "durable_product_key").select("order_id", "product_id"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = (baskets.withColumnRenamed("product_id", "product_a")
                .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
                .where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    all_orders = sale_fact.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (together
            .join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * all_orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def rank_score(df: DataFrame, measure: str, parts: int = 5) -> Column:
    """A score from 1 to ``parts``: one plus the whole part of ``parts`` times the share of rows
    whose ``measure`` is strictly smaller, so equal values score alike.

    Only the smallest value of each score, ``parts`` - 1 at most, comes to the driver.
    """
    ranks = value_ranks(df, measure)
    rows = F.lit(ranks.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    reached = ranks.select(measure, F.floor(F.col("rows_below") * parts / rows).alias("step"))
    bounds = reached.where("step > 0").groupBy("step").agg(F.min(measure).alias("bound")).collect()
    score = F.lit(1)
    for step, bound in sorted(tuple(b) for b in bounds):
        score = F.when(F.col(measure) >= F.lit(bound), F.lit(step + 1)).otherwise(score)
    return score.cast("int")


def customer_rfm_scores(sale_fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Every buyer's latest purchase, orders and revenue, each scored from 1 to 5 (best)."""
    buyers = (sale_fact.groupBy("durable_customer_key").agg(
        F.max("purchase_date_key").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
        .join(customer_dim.select("durable_customer_key", "customer_unique_id"),
              "durable_customer_key").checkpoint())
    return buyers.select(
        "customer_unique_id", "last_purchase", "orders", "revenue",
        rank_score(buyers, "last_purchase").alias("recency_score"),
        rank_score(buyers, "orders").alias("frequency_score"),
        rank_score(buyers, "revenue").alias("value_score"))


def category_sales_then_and_now(sale_fact: DataFrame, product_history: DataFrame,
                                product_dim: DataFrame) -> DataFrame:
    """Items and revenue per category as products were classed when their items were loaded,
    next to the same as products are classed now; both columns have the same totals."""
    then = product_history.select("product_key", F.col("category").alias("then"))
    now = product_dim.select("durable_product_key", F.col("category").alias("now"))
    sold = (sale_fact.groupBy("product_key", "durable_product_key").agg(
        F.count("*").alias("items"), F.sum("total_amount").alias("revenue"))
        .join(then, "product_key", "left").join(now, "durable_product_key", "left"))
    views = sold.select("items", "revenue", F.explode(F.array(
        F.struct(F.col("then").alias("category"), F.lit(True).alias("is_then")),
        F.struct(F.col("now").alias("category"), F.lit(False).alias("is_then")))).alias("v"))
    is_then = F.col("v.is_then")

    def total(value: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(value)).otherwise(0))

    return views.groupBy(F.col("v.category").alias("category")).agg(
        total("items", is_then).alias("items_then"),
        total("revenue", is_then).cast("decimal(22,2)").alias("revenue_then"),
        total("items", ~is_then).alias("items_now"),
        total("revenue", ~is_then).cast("decimal(22,2)").alias("revenue_now"))


BACKLOG_COUNTS = ("open_items", "awaiting_approval", "awaiting_handover", "in_transit", "overdue")


def seller_daily_backlog(lifecycle: DataFrame, seller_dim: DataFrame, date_dim: DataFrame
                         ) -> DataFrame:
    """Each seller's unfinished items at the end of every day with any, by stage.

    An item changes the counts only on its milestone days.  The changes are summed per seller and
    day, added up along the days, and each state is repeated until the next change, so an item
    that stays open for months costs as much as one open for a day.
    """
    arrival = F.col("arrival_date_key")
    overdue_from = F.greatest("purchase_date_key", F.date_add("estimated_arrival_date_key", 1))
    late = (overdue_from < arrival).cast("int")

    def change(day: Column, *counts) -> Column:
        return F.struct(day.alias("day"), *[
            (c if isinstance(c, Column) else F.lit(c)).alias(n)
            for c, n in zip(counts, BACKLOG_COUNTS)])

    changes = lifecycle.select("seller_key", F.inline(F.array(
        change(F.col("purchase_date_key"), 1, 1, 0, 0, 0),
        change(F.col("approval_date_key"), 0, -1, 1, 0, 0),
        change(F.col("delivery_date_key"), 0, 0, -1, 1, 0),
        change(overdue_from, 0, 0, 0, 0, late),
        change(arrival, -1, 0, 0, -1, -late))))
    per_day = changes.groupBy("seller_key", "day").agg(
        *[F.sum(c).alias(c) for c in BACKLOG_COUNTS])
    days = Window.partitionBy("seller_key").orderBy("day")
    states = per_day.select(
        "seller_key", "day", F.date_sub(F.lead("day").over(days), 1).alias("last_day"),
        *[F.sum(c).over(days).alias(c) for c in BACKLOG_COUNTS]).where("open_items > 0")
    snapshots = states.select("seller_key", *BACKLOG_COUNTS, F.explode(
        F.sequence("day", "last_day")).alias("snapshot_date"))
    calendar = F.broadcast(date_dim.select(F.col("date_key").alias("snapshot_date")))
    return (snapshots.join(calendar, "snapshot_date")
            .join(seller_dim.select("seller_key", "seller_id"), "seller_key")
            .select("seller_id", "snapshot_date", *BACKLOG_COUNTS))


def flat_sales(sale_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The sale fact with readable values in place of its keys; ``dims`` holds the dimensions by
    table name.  Members are joined to their locations before the fact is joined to them."""
    geo = dims["geolocation_dim"]

    def place(prefix: str) -> DataFrame:
        return geo.select(F.col("geolocation_key").alias(f"{prefix}_geolocation_key"),
                          F.col("city").alias(f"{prefix}_city"),
                          F.col("state").alias(f"{prefix}_state"))

    persons = dims["current_customer_dim"].select("durable_customer_key", "customer_unique_id")
    versions = (dims["all_customer_dim"].select("customer_key", "durable_customer_key",
                                                "customer_geolocation_key")
                .join(persons, "durable_customer_key", "left").drop("durable_customer_key")
                .join(place("customer"), "customer_geolocation_key", "left"))
    sellers = (dims["seller_dim"].select("seller_key", "seller_id", "seller_geolocation_key")
               .join(place("seller"), "seller_geolocation_key", "left"))
    products = dims["all_product_dim"].select("product_key", "product_id", "category")
    indicators = dims["sale_indicator_dim"].select(
        "sale_indicator_key", "order_status", "payment_type", "payment_installments")
    times = dims["time_dim"].select(F.col("time_key").alias("purchase_time_key"),
                                    F.col("period_of_day").alias("purchase_period"))
    return (sale_fact.join(versions, "customer_key", "left").join(sellers, "seller_key", "left")
            .join(products, "product_key", "left")
            .join(F.broadcast(indicators), "sale_indicator_key", "left")
            .join(F.broadcast(times), "purchase_time_key", "left")
            .select("order_id", "order_item_id", F.col("purchase_date_key").alias("purchase_date"),
                    "purchase_period", "customer_unique_id", "customer_city", "customer_state",
                    "seller_id", "seller_city", "seller_state", "product_id", "category",
                    "order_status", "payment_type", "payment_installments", "price",
                    "freight_value", "total_amount"))


def open_orders(unfinished: DataFrame, finished: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """Every order under way with its stage, how long it has waited there, how late it is and what
    it is worth.

    ``unfinished`` are orders without a delivery, ``finished`` the cleaned orders, which win over
    them, and ``items`` has one row per order and item.  Of several rows for one order the smallest
    counts.
    """
    orders = dedup_by_key(unfinished.join(finished.select("order_id"), "order_id", "left_anti"),
                          "order_id", [c for c in unfinished.columns if c != "order_id"])
    worth = items.groupBy("order_id").agg(
        F.count("*").alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("total"))
    approval, carrier = F.col("order_approved_at"), F.col("order_delivered_carrier_date")
    today = timestamp_literal(as_of)
    return orders.join(worth, "order_id", "left").select(
        "order_id", "customer_id",
        F.when(carrier.isNotNull(), "in_transit").when(approval.isNotNull(), "awaiting_handover")
        .otherwise("awaiting_approval").alias("stage"),
        F.datediff(today, F.coalesce(carrier, approval, F.col("order_purchase_timestamp")))
        .alias("days_waiting"),
        F.greatest(F.lit(0), F.datediff(today, F.col("order_estimated_delivery_date")))
        .alias("days_overdue"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("total_amount"))


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived over time, told by the zips of their orders.

    A period is a longest run of orders from one zip; it lasts until the next one begins.  The
    windows run over the orders of one person.
    """
    lived = (one_order_per_id(orders).select("customer_id", "order_purchase_timestamp")
             .join(customers.select("customer_id", "customer_unique_id",
                                    F.col("customer_zip_code_prefix").alias("zip")), "customer_id"))
    in_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp",
                                                               "customer_id")
    moved = (~F.col("zip").eqNullSafe(F.lag("zip").over(in_time))).cast("int")
    periods = (lived.withColumn("moved", moved)
               .withColumn("period", F.sum("moved").over(in_time).cast("int"))
               .groupBy("customer_unique_id", "period", "zip")
               .agg(F.min("order_purchase_timestamp").alias("valid_from"),
                    F.count("*").alias("orders")))
    following = F.lead("valid_from").over(
        Window.partitionBy("customer_unique_id").orderBy("period"))
    return periods.select("customer_unique_id", "period", "zip", "valid_from",
                          following.alias("valid_to"), "orders")


def category_complaint_words(reviews: DataFrame, sale_fact: DataFrame, product_dim: DataFrame
                             ) -> DataFrame:
    """Words of low reviews (score 1 or 2) per product category, with how much more often than the
    category's other reviews those with the word are low (``lift``).

    A review counts once for each category its order has, and a word once for each review.
    """
    kinds = (sale_fact.select("order_id", "durable_product_key")
             .join(product_dim.select("durable_product_key", "category"), "durable_product_key",
                   "left").select("order_id", "category").distinct())
    judged = (reviews.where("review_score IS NOT NULL AND review_comment_message IS NOT NULL")
              .select("order_id", (F.col("review_score") <= 2).cast("int").alias("low"),
                      F.lower("review_comment_message").alias("message"))
              .join(kinds, "order_id"))
    # The empty word stands for every review of the category.
    words = F.array_union(F.array(F.lit("")), F.regexp_extract_all(
        "message", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = (judged.select("category", "low", F.explode(words).alias("word"))
              .groupBy("category", "word")
              .agg(F.sum("low").alias("low_reviews"), F.count("*").alias("reviews"))
              .where("low_reviews > 0"))
    totals = counts.where("word = ''").select(
        F.col("category").alias("of"), (F.col("low_reviews") / F.col("reviews")).alias("share"))
    return (counts.where("word != ''").join(totals, F.col("category").eqNullSafe(F.col("of")))
            .select("category", "word", "low_reviews", "reviews",
                    (F.col("low_reviews") / F.col("reviews") / F.col("share")).alias("lift")))
