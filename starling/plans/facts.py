"""Fact loads at order-item grain.

Both facts share one join.  Items first meet their order and its payment: the three staging tables
are stored by order_id, so that join shuffles none of them.  The items then go on to the customer's
and the product's current version and to the seller, one shuffle for each key; the junk dimension (a
fixed 29,000-row table) is broadcast.  Adaptive execution splits the partition of a seller that
holds a large share of all items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.config import CURRENT
from starling.functions.calendar import date_key, date_time_keys, milestone_lags, time_key
from starling.operators.dedup import dedup_by_key
from starling.plans.cleaning import clean_review_value

SALE_COLUMNS = (
    "product_key", "durable_product_key", "customer_key", "durable_customer_key", "seller_key",
    "sale_indicator_key", "purchase_date_key", "purchase_time_key", "shipping_limit_date_key",
    "shipping_limit_time_key", "order_id", "order_item_id", "price", "freight_value",
    "total_amount",
)
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "delivery": "order_delivered_carrier_date",
    "arrival": "order_delivered_customer_date",
    "estimated_arrival": "order_estimated_delivery_date",
}
KEY_COLUMNS = ("product_key", "durable_product_key", "customer_key", "durable_customer_key",
               "seller_key", "sale_indicator_key")
FACT_GRAIN = ("order_id", "order_item_id")


def total_amount(price, freight):
    """Price plus freight, exact to the cent (the payment value is not used)."""
    return (price + freight).cast("decimal(12,2)")


def _current(history: DataFrame) -> DataFrame:
    return history.where(F.col("current_flag") == CURRENT)


def one_order_per_id(orders: DataFrame) -> DataFrame:
    """Staged orders are unique per customer_id, and normally per order_id too; where an order_id
    was staged under several customer_ids, the facts use its row with the smallest customer_id
    (then status and stamps), so that every item appears once."""
    return dedup_by_key(orders, "order_id", ["customer_id", "order_status", *MILESTONES.values()])


def with_order_keys(paid: DataFrame, customer_history: DataFrame, sale_indicator: DataFrame
                    ) -> DataFrame:
    """Rows holding an order and its payment, with the keys of the customer's current version and
    of the sale indicator; rows lacking either are dropped."""
    cust = _current(customer_history).select("customer_id", "customer_key", "durable_customer_key")
    domain = ["order_status", "payment_type", "payment_sequential", "payment_installments"]
    ind = F.broadcast(sale_indicator.select(*domain, "sale_indicator_key"))
    return paid.join(cust, "customer_id").join(ind, domain)


def fact_base(items: DataFrame, orders: DataFrame, payments: DataFrame,
              customer_history: DataFrame, product_history: DataFrame, sellers: DataFrame,
              sale_indicator: DataFrame) -> DataFrame:
    """The join shared by both facts: one row per qualifying staged item."""
    pay = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments")
    paid = items.join(one_order_per_id(orders), "order_id").join(pay, "order_id")
    prod = _current(product_history).select("product_id", "product_key", "durable_product_key")
    sel = sellers.select("seller_id", "seller_key")
    return (with_order_keys(paid, customer_history, sale_indicator)
            .join(prod, "product_id")
            .join(sel, "seller_id"))


def unseen_items(new: DataFrame, existing: DataFrame) -> DataFrame:
    """The new rows whose item the existing fact lacks; only its grain columns are read."""
    return new.join(existing.select(*FACT_GRAIN), list(FACT_GRAIN), "left_anti").select(
        *new.columns)


def append_unseen(new: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Existing rows unchanged plus new rows whose grain is not yet present."""
    if existing is None:
        return new
    return existing.select(*new.columns).unionByName(unseen_items(new, existing))


def item_sale_fact(base: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sale fact: keys, purchase and shipping-limit date/time keys, price, freight and total.
    With ``existing``, only items not yet in it are appended; loaded rows stay as they are."""
    new = base.select(
        *KEY_COLUMNS,
        *date_time_keys("order_purchase_timestamp", "purchase"),
        *date_time_keys("shipping_limit_date", "shipping_limit"),
        "order_id", "order_item_id", "price", "freight_value",
        total_amount(F.col("price"), F.col("freight_value")).alias("total_amount"),
    )
    return append_unseen(new, existing)


def lifecycle_columns(carrier_lag: bool = False) -> list:
    ms = {name: F.col(col) for name, col in MILESTONES.items()}
    # By rule, purchase_delivery_lag is measured to the arrival unless
    # carrier_lag asks for the carrier hand-over.
    overrides = {} if carrier_lag else {"purchase_delivery_lag": ("purchase", "arrival")}
    return [
        *[date_key(c).alias(f"{m}_date_key") for m, c in MILESTONES.items()],
        *[time_key(c).alias(f"{m}_time_key") for m, c in MILESTONES.items()],
        "order_id", "order_item_id",
        *milestone_lags(ms, overrides),
    ]


def item_lifecycle_fact(base: DataFrame, existing: DataFrame | None = None,
                        carrier_lag: bool = False) -> DataFrame:
    """Lifecycle fact: keys, five milestone date/time keys and ten day lags.  Insert-only."""
    new = base.select(*KEY_COLUMNS, *lifecycle_columns(carrier_lag))
    return append_unseen(new, existing)


def payment_fact(payments: DataFrame, orders: DataFrame, customer_history: DataFrame,
                 sale_indicator: DataFrame) -> DataFrame:
    """One row per payment, split payments included, with the keys of its order.

    ``payments`` are cleaned ones.  Of rows that repeat an order's sequence number the smallest
    (type, installments, value) counts.  Payments need a staged order whose customer has a current
    version, and values inside the sale indicator's domains.
    """
    payments = dedup_by_key(
        payments.withColumn("payment_sequential", F.col("payment_sequential").cast("int")),
        ["order_id", "payment_sequential"],
        ["payment_type", "payment_installments", "payment_value"])
    paid = payments.join(one_order_per_id(orders), "order_id")
    return with_order_keys(paid, customer_history, sale_indicator).select(
        "customer_key", "durable_customer_key", "sale_indicator_key",
        *date_time_keys("order_purchase_timestamp", "purchase"),
        "order_id", "payment_sequential", F.col("payment_value").cast("decimal(12,2)"))


def review_fact(reviews: DataFrame, orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """One row per staged review with the keys of its order's customer, its score, its cleaned
    title and comment, and the days from its creation to the answer."""
    buyers = one_order_per_id(orders).select("order_id", "customer_id").join(
        _current(customer_history).select("customer_id", "customer_key", "durable_customer_key"),
        "customer_id")

    def text(column: str):
        return F.nullif(clean_review_value(F.col(column)), F.lit(""))
    return reviews.join(buyers, "order_id").select(
        "customer_key", "durable_customer_key",
        *date_time_keys("review_creation_date", "creation"),
        *date_time_keys("review_answer_timestamp", "answer"),
        "review_id", "order_id", "review_score", text("review_comment_title").alias("title"),
        text("review_comment_message").alias("comment"),
        F.datediff(F.to_date("review_answer_timestamp"), F.to_date("review_creation_date"))
        .alias("creation_answer_lag"))


MONEY = ("price", "freight_value", "total_amount")


def sale_entries(items: DataFrame, entered: DataFrame) -> DataFrame:
    """The entries that bring an append-only sale ledger up to ``items``.

    An item the ledger lacks gives a ``sale``.  An item whose price or freight has changed gives a
    ``reversal`` of its last amounts and a new ``sale``; an unchanged one gives nothing.  So the
    entries of an item always sum to its latest amounts, and those sums are all that is read of
    ``entered``.
    """
    held = entered.groupBy(*FACT_GRAIN).agg(
        *[F.sum(c).cast("decimal(12,2)").alias(f"held_{c}") for c in MONEY])
    known = F.col("held_price").isNotNull()
    changed = known & ((F.col("price") != F.col("held_price"))
                       | (F.col("freight_value") != F.col("held_freight_value")))

    def entry(name: str, amounts: list):
        return F.struct(F.lit(name).alias("entry"), *[
            a.cast("decimal(12,2)").alias(c) for a, c in zip(amounts, MONEY, strict=True)])
    price, freight = F.col("price"), F.col("freight_value")
    entries = F.array(
        F.when(changed, entry("reversal", [-F.col(f"held_{c}") for c in MONEY])),
        F.when(~known | changed, entry("sale", [price, freight, total_amount(price, freight)])))
    return (items.select(*FACT_GRAIN, "price", "freight_value")
            .join(held, list(FACT_GRAIN), "left")
            .select(*FACT_GRAIN, F.inline(F.array_compact(entries))))


DROP_REASONS = ("no_order", "no_customer_version", "no_product_version", "no_seller", "no_payment",
                "indicator_out_of_domain")


def fact_drop_reasons(items: DataFrame, orders: DataFrame, payments: DataFrame,
                      customer_history: DataFrame, product_history: DataFrame,
                      sellers: DataFrame, sale_indicator: DataFrame) -> DataFrame:
    """Staged items the facts leave out, counted under the first join they fail; all six
    reasons are listed, zero allowed."""
    o = one_order_per_id(orders).select("order_id", "customer_id", "order_status",
                                        F.lit(True).alias("_o"))
    cust = _current(customer_history).select("customer_id", F.lit(True).alias("_c")).distinct()
    pay = payments.select("order_id", "payment_sequential", "payment_type",
                          "payment_installments", F.lit(True).alias("_p"))
    ind = F.broadcast(sale_indicator.select("order_status", "payment_type", "payment_sequential",
                                            "payment_installments", F.lit(True).alias("_i")))
    ctx = (o.join(cust, "customer_id", "left").join(pay, "order_id", "left")
           .join(ind, ["order_status", "payment_type", "payment_sequential",
                       "payment_installments"], "left"))
    prod = _current(product_history).select("product_id", F.lit(True).alias("_r")).distinct()
    sel = sellers.select("seller_id", F.lit(True).alias("_s")).distinct()
    j = (items.select("order_id", "product_id", "seller_id")
         .join(ctx, "order_id", "left").join(prod, "product_id", "left")
         .join(sel, "seller_id", "left"))
    reason = (F.when(F.col("_o").isNull(), "no_order")
              .when(F.col("_c").isNull(), "no_customer_version")
              .when(F.col("_r").isNull(), "no_product_version")
              .when(F.col("_s").isNull(), "no_seller")
              .when(F.col("_p").isNull(), "no_payment")
              .when(F.col("_i").isNull(), "indicator_out_of_domain"))
    counts = j.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy(
        "reason").agg(F.count(F.lit(1)).alias("item_count"))
    spark = items.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in DROP_REASONS], "reason string")
    return (all_reasons.join(F.broadcast(counts), "reason", "left")
            .select("reason",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")))
