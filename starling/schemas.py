"""Declared schemas of the staging and warehouse tables, with keys and defaults.

Keys are recorded as table properties: Parquet tables do not enforce them, and the constraint
report checks them against the data instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

OPEN_END_LITERAL = "TIMESTAMP_NTZ'9999-12-31 23:59:59'"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)


STAGING = (
    TableSpec("geolocation", (("geolocation_zip_code_prefix", "string"),
                              ("geolocation_lat", "double"), ("geolocation_lng", "double"),
                              ("geolocation_city", "string"), ("geolocation_state", "string")),
              primary_key=("geolocation_zip_code_prefix",)),
    TableSpec("customers", (("customer_id", "string"), ("customer_unique_id", "string"),
                            ("customer_city", "string"), ("customer_state", "string"),
                            ("customer_zip_code_prefix", "string")),
              primary_key=("customer_id",), unique=("customer_unique_id",),
              not_null=("customer_zip_code_prefix",),
              foreign_keys=(("customer_zip_code_prefix", "geolocation",
                             "geolocation_zip_code_prefix"),)),
    TableSpec("sellers", (("seller_id", "string"), ("seller_city", "string"),
                          ("seller_state", "string"), ("seller_zip_code_prefix", "string")),
              primary_key=("seller_id",), not_null=("seller_zip_code_prefix",),
              foreign_keys=(("seller_zip_code_prefix", "geolocation",
                             "geolocation_zip_code_prefix"),)),
    TableSpec("products", (("product_id", "string"), ("product_category_name", "string"),
                           ("product_photos_qty", "int"), ("product_weight_g", "double"),
                           ("product_length_cm", "double"), ("product_height_cm", "double"),
                           ("product_width_cm", "double")),
              primary_key=("product_id",)),
    TableSpec("orders", (("order_id", "string"), ("customer_id", "string"),
                         ("order_status", "string"),
                         ("order_purchase_timestamp", "timestamp_ntz"),
                         ("order_approved_at", "timestamp_ntz"),
                         ("order_delivered_carrier_date", "timestamp_ntz"),
                         ("order_delivered_customer_date", "timestamp_ntz"),
                         ("order_estimated_delivery_date", "timestamp_ntz")),
              primary_key=("order_id",), not_null=("customer_id",),
              foreign_keys=(("customer_id", "customers", "customer_id"),)),
    TableSpec("order_items", (("order_id", "string"), ("order_item_id", "int"),
                              ("product_id", "string"), ("seller_id", "string"),
                              ("shipping_limit_date", "timestamp_ntz"),
                              ("price", "decimal(12,2)"), ("freight_value", "decimal(12,2)")),
              primary_key=("order_id", "order_item_id"), not_null=("order_id", "order_item_id"),
              foreign_keys=(("order_id", "orders", "order_id"),
                            ("product_id", "products", "product_id"),
                            ("seller_id", "sellers", "seller_id"))),
    TableSpec("order_payments", (("order_id", "string"), ("payment_sequential", "int"),
                                 ("payment_type", "string"), ("payment_installments", "int"),
                                 ("payment_value", "decimal(12,2)")),
              not_null=("order_id",), foreign_keys=(("order_id", "orders", "order_id"),)),
    TableSpec("order_reviews", (("review_id", "string"), ("order_id", "string"),
                                ("review_score", "int"), ("review_comment_title", "string"),
                                ("review_comment_message", "string"),
                                ("review_creation_date", "timestamp_ntz"),
                                ("review_answer_timestamp", "timestamp_ntz")),
              primary_key=("review_id",), not_null=("order_id",),
              foreign_keys=(("order_id", "orders", "order_id"),)),
)

_AUDIT = (("created_at", "timestamp_ntz"), ("modified_at", "timestamp_ntz"))
_VALIDITY = (("effective_at", "timestamp_ntz"), ("expired_at", "timestamp_ntz"),
             ("current_flag", "string"))
_VALIDITY_DEFAULTS = {"expired_at": OPEN_END_LITERAL, "current_flag": "'is_current'"}
_KEYS = (("product_key", "string"), ("durable_product_key", "string"),
         ("customer_key", "string"), ("durable_customer_key", "string"),
         ("seller_key", "string"), ("sale_indicator_key", "string"))
_FACT_FKS = (("product_key", "all_product_dim", "product_key"),
             ("durable_product_key", "current_product_dim", "durable_product_key"),
             ("customer_key", "all_customer_dim", "customer_key"),
             ("durable_customer_key", "current_customer_dim", "durable_customer_key"),
             ("seller_key", "seller_dim", "seller_key"),
             ("sale_indicator_key", "sale_indicator_dim", "sale_indicator_key"))
_MILESTONES = ("purchase", "approval", "delivery", "arrival", "estimated_arrival")

WAREHOUSE = (
    TableSpec("geolocation_dim", (("geolocation_key", "string"), ("zip_code_prefix", "string"),
                                  ("city", "string"), ("state", "string"),
                                  ("latitude", "double"), ("longitude", "double"), *_AUDIT),
              primary_key=("geolocation_key",)),
    TableSpec("current_customer_dim", (("durable_customer_key", "string"),
                                       ("customer_unique_id", "string"),
                                       ("customer_geolocation_key", "string"), *_AUDIT),
              primary_key=("durable_customer_key",),
              foreign_keys=(("customer_geolocation_key", "geolocation_dim", "geolocation_key"),)),
    TableSpec("all_customer_dim", (("customer_key", "string"), ("durable_customer_key", "string"),
                                   ("customer_id", "string"),
                                   ("customer_geolocation_key", "string"), *_VALIDITY),
              primary_key=("customer_key",),
              foreign_keys=(("durable_customer_key", "current_customer_dim",
                             "durable_customer_key"),
                            ("customer_geolocation_key", "geolocation_dim", "geolocation_key")),
              defaults=_VALIDITY_DEFAULTS),
    TableSpec("seller_dim", (("seller_key", "string"), ("seller_id", "string"),
                             ("seller_geolocation_key", "string"), *_AUDIT),
              primary_key=("seller_key",),
              foreign_keys=(("seller_geolocation_key", "geolocation_dim", "geolocation_key"),)),
    TableSpec("current_product_dim", (("durable_product_key", "string"), ("product_id", "string"),
                                      ("category", "string"), ("photos_quantity", "int"),
                                      ("height", "double"), ("length", "double"),
                                      ("weight", "double"), ("width", "double"), *_AUDIT),
              primary_key=("durable_product_key",)),
    TableSpec("all_product_dim", (("product_key", "string"), ("durable_product_key", "string"),
                                  ("product_id", "string"), ("category", "string"),
                                  ("photos_quantity", "int"), ("weight", "double"),
                                  ("height", "double"), ("length", "double"),
                                  ("width", "double"), *_VALIDITY),
              primary_key=("product_key",),
              foreign_keys=(("durable_product_key", "current_product_dim",
                             "durable_product_key"),),
              defaults=_VALIDITY_DEFAULTS),
    TableSpec("date_dim", (("date_key", "date"), ("day", "int"), ("month", "int"),
                           ("month_name", "string"), ("year", "int"), ("day_of_week", "int"),
                           ("day_of_week_name", "string"), ("week", "int"), ("quarter", "int")),
              primary_key=("date_key",)),
    TableSpec("time_dim", (("time_key", "string"), ("hour", "int"), ("minute", "int"),
                           ("period_of_day", "string")),
              primary_key=("time_key",)),
    TableSpec("sale_indicator_dim", (("sale_indicator_key", "string"), ("order_status", "string"),
                                     ("payment_type", "string"), ("payment_sequential", "int"),
                                     ("payment_installments", "int"), *_AUDIT),
              primary_key=("sale_indicator_key",)),
    TableSpec("item_sale_fact", (*_KEYS, ("purchase_date_key", "date"),
                                 ("purchase_time_key", "string"),
                                 ("shipping_limit_date_key", "date"),
                                 ("shipping_limit_time_key", "string"), ("order_id", "string"),
                                 ("order_item_id", "int"), ("price", "decimal(12,2)"),
                                 ("freight_value", "decimal(12,2)"),
                                 ("total_amount", "decimal(12,2)")),
              primary_key=("order_id", "order_item_id"),
              foreign_keys=(*_FACT_FKS, ("purchase_date_key", "date_dim", "date_key"),
                            ("purchase_time_key", "time_dim", "time_key"))),
    TableSpec("item_lifecycle_fact", (*_KEYS, *[(f"{m}_date_key", "date") for m in _MILESTONES],
                                      *[(f"{m}_time_key", "string") for m in _MILESTONES],
                                      ("order_id", "string"), ("order_item_id", "int"),
                                      *[(f"{a}_{b}_lag", "int")
                                        for i, a in enumerate(_MILESTONES)
                                        for b in _MILESTONES[i + 1:]]),
              primary_key=("order_id", "order_item_id"),
              foreign_keys=(*_FACT_FKS,
                            *[(f"{m}_date_key", "date_dim", "date_key") for m in _MILESTONES])),
)

# Facts kept as append-only tables of their own.
PAYMENT_FACT = TableSpec(
    "payment_fact", (("customer_key", "string"), ("durable_customer_key", "string"),
                     ("sale_indicator_key", "string"), ("purchase_date_key", "date"),
                     ("purchase_time_key", "string"), ("order_id", "string"),
                     ("payment_sequential", "int"), ("payment_value", "decimal(12,2)")),
    primary_key=("order_id", "payment_sequential"))
REVIEW_FACT = TableSpec(
    "review_fact", (("customer_key", "string"), ("durable_customer_key", "string"),
                    ("creation_date_key", "date"), ("creation_time_key", "string"),
                    ("answer_date_key", "date"), ("answer_time_key", "string"),
                    ("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
                    ("title", "string"), ("comment", "string"), ("creation_answer_lag", "int")),
    primary_key=("review_id",))
SALE_LEDGER = TableSpec(
    "sale_ledger", (("order_id", "string"), ("order_item_id", "int"), ("entry", "string"),
                    ("price", "decimal(12,2)"), ("freight_value", "decimal(12,2)"),
                    ("total_amount", "decimal(12,2)")),
    defaults={"entry": "'sale'"})


def _ddl(spec: TableSpec, database: str, location: str) -> str:
    cols = []
    for name, typ in spec.columns:
        col = f"`{name}` {typ.upper()}"
        if name in spec.not_null:
            col += " NOT NULL"
        if name in spec.defaults:
            col += f" DEFAULT {spec.defaults[name]}"
        cols.append(col)
    props = {"primary_key": ",".join(spec.primary_key), "unique": ",".join(spec.unique),
             "foreign_keys": ";".join(f"{c}->{t}.{p}" for c, t, p in spec.foreign_keys)}
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items() if v)
    sql = (f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({', '.join(cols)}) "
           f"USING parquet LOCATION '{location}/{spec.name}'")
    if prop_sql:
        sql += f" TBLPROPERTIES ({prop_sql})"
    return sql


def create_tables(spark: SparkSession, layer: str, location: str, database: str | None = None
                  ) -> DataFrame:
    """Declare the staging (``layer='staging'``, 8 tables) or warehouse (``'warehouse'``, 11
    tables) tables as Parquet tables under ``location``; returns one row per declared column."""
    specs = {"staging": STAGING, "warehouse": WAREHOUSE}[layer]
    db = database or layer
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    for spec in specs:
        spark.sql(_ddl(spec, db, location))
    rows = []
    for spec in specs:
        for i, (name, typ) in enumerate(spec.columns, 1):
            rows.append((db, spec.name, i, name, typ, name in spec.primary_key,
                         name not in spec.not_null, spec.defaults.get(name)))
    return spark.createDataFrame(
        rows, "database string, table_name string, ordinal int, column_name string, "
              "data_type string, in_primary_key boolean, nullable boolean, default_value string")
