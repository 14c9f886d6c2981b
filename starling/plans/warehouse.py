"""The warehouse refresh: staged tables and the previous warehouse in, a new warehouse out.

Dimensions are written before the facts and read back from storage, so each fact plan starts
from written tables (short lineage, no recomputation of the dimension loads).  The refresh never
writes where it reads: a Parquet table cannot be overwritten by a plan that scans it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.config import CALENDAR_END, CALENDAR_START
from starling.functions.parse import timestamp_literal
from starling.plans import dimensions as D
from starling.plans import facts as X
from starling.sources.buckets import merge_buckets, read_buckets

DIMENSIONS = ("geolocation_dim", "seller_dim", "current_customer_dim", "all_customer_dim",
              "current_product_dim", "all_product_dim", "date_dim", "time_dim",
              "sale_indicator_dim")
# Version histories and the key of their rows.
HISTORIES = {"all_customer_dim": "customer_key", "all_product_dim": "product_key"}
FACTS = ("item_sale_fact", "item_lifecycle_fact")
WAREHOUSE_TABLES = DIMENSIONS + FACTS
STAGED = ("geolocation", "customers", "sellers", "products", "orders", "order_items",
          "order_payments")


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def _inputs(dfs: Iterable[DataFrame]) -> set[str]:
    out = set()
    for df in dfs:
        for f in df.inputFiles():
            out.add(_norm(f))
    return out


class WarehouseLoad:
    """One load of all warehouse tables into ``output``; each table is built on first use,
    written as Parquet to ``output/<table>`` and read back.

    ``kept_buckets`` is for callers that keep the files of previous loads: the facts then hold only
    the items that the previous facts lack, and of the version histories only changed buckets are
    written.  It gives the folder of each bucket of each history, and ``buckets`` is brought up to
    date with the load."""

    def __init__(self, spark: SparkSession, staged: dict[str, DataFrame], output: str, as_of,
                 previous: dict[str, DataFrame] | None = None,
                 calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                 carrier_lag: bool = False,
                 kept_buckets: dict[str, dict[int, str]] | None = None):
        missing = [s for s in STAGED if s not in staged]
        if missing:
            raise ValueError(f"staged tables missing: {missing}")
        self.spark = spark
        self.staged = staged
        self.output = output.rstrip("/")
        self.as_of = as_of
        self.previous = previous or {}
        self.calendar = calendar
        self.carrier_lag = carrier_lag
        self.buckets = kept_buckets
        out = _norm(self.output)
        for f in _inputs(list(staged.values()) + list(self.previous.values())):
            if f == out or f.startswith(out + "/"):
                raise ValueError(f"refusing to write {self.output}: it holds an input ({f})")
        self._written: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in self._written:
            if name not in WAREHOUSE_TABLES and name != "fact_base":
                raise KeyError(name)
            if self.buckets is not None and name in HISTORIES:
                as_of = timestamp_literal(self.as_of)
                self.buckets[name] = merge_buckets(
                    self.spark, self.buckets.get(name, {}), self.frame(name),
                    (F.col("effective_at") == as_of) | (F.col("expired_at") == as_of),
                    HISTORIES[name], self.path(name))
                self._written[name] = read_buckets(self.spark, self.buckets[name])
            else:
                self.frame(name).write.mode("overwrite").parquet(self.path(name))
                self._written[name] = self.spark.read.parquet(self.path(name))
        return self._written[name]

    def _prev(self, name: str) -> DataFrame | None:
        return self.previous.get(name)

    def frame(self, name: str) -> DataFrame:
        """The plan of table ``name`` before it is written (its inputs are written tables)."""
        s, t, a = self.staged, self.table, self.as_of
        if name == "geolocation_dim":
            return D.geolocation_dim(self._prev(name), s["geolocation"], a)
        if name == "seller_dim":
            return D.seller_dim(self._prev(name), s["sellers"], t("geolocation_dim"), a)
        if name == "current_customer_dim":
            return D.current_customer_dim(self._prev(name), s["customers"], t("geolocation_dim"), a)
        if name == "all_customer_dim":
            return D.all_customer_dim(self._prev(name), s["customers"], t("current_customer_dim"),
                                      t("geolocation_dim"), a)
        if name == "current_product_dim":
            return D.current_product_dim(self._prev(name), s["products"], a)
        if name == "all_product_dim":
            return D.all_product_dim(self._prev(name), s["products"], t("current_product_dim"), a)
        if name == "date_dim":
            return self._static(name, D.date_dim(self.spark, *self.calendar), "date_key")
        if name == "time_dim":
            return self._static(name, D.time_dim(self.spark), "time_key")
        if name == "sale_indicator_dim":
            return self._static(name, D.sale_indicator_dim(self.spark, a), "sale_indicator_key")
        if name == "fact_base":
            return X.fact_base(self._items_to_add(), s["orders"], s["order_payments"],
                               t("all_customer_dim"), t("all_product_dim"), t("seller_dim"),
                               t("sale_indicator_dim"))
        if name == "item_sale_fact":
            return self._fact(name, X.item_sale_fact(t("fact_base")))
        if name == "item_lifecycle_fact":
            return self._fact(name, X.item_lifecycle_fact(t("fact_base"),
                                                          carrier_lag=self.carrier_lag))
        raise KeyError(name)

    def _items_to_add(self) -> DataFrame:
        """The staged items that one of the previous facts lacks.  Loaded ones stay as they are, so
        they need not meet the dimensions again."""
        items, facts = self.staged["order_items"], [self._prev(name) for name in FACTS]
        if any(fact is None for fact in facts):
            return items
        grains = [fact.select(*X.FACT_GRAIN) for fact in facts]
        return X.unseen_items(items, grains[0].join(grains[1], list(X.FACT_GRAIN), "left_semi"))

    def _fact(self, name: str, rows: DataFrame) -> DataFrame:
        """Fact rows are insert-only: loaded items stay as they are, unseen ones are added."""
        prev = self._prev(name)
        if prev is None:
            return rows
        return X.append_unseen(rows, prev) if self.buckets is None else X.unseen_items(rows, prev)

    def _static(self, name: str, generated: DataFrame, key: str) -> DataFrame:
        """Generated dimensions: previous rows are kept as they are, missing ones added."""
        prev = self._prev(name)
        if prev is None:
            return generated
        return prev.select(*generated.columns).unionByName(
            generated.join(prev.select(key), key, "left_anti"))

    def run(self) -> DataFrame:
        """Write every table, dimensions first, and return (table_name, row_count)."""
        counts = []
        for name in WAREHOUSE_TABLES:
            counts.append((name, self.table(name).count()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_TABLES}


def refresh_warehouse(spark: SparkSession, staged: dict[str, DataFrame], output: str, as_of,
                      previous: dict[str, DataFrame] | None = None, **options) -> DataFrame:
    """Load every dimension, then both facts, from ``staged`` and ``previous`` into ``output``;
    refuse an output that holds an input.  Returns the row count of each written table."""
    return WarehouseLoad(spark, staged, output, as_of, previous, **options).run()


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a written warehouse back as DataFrames."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}") for n in WAREHOUSE_TABLES}


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(n, df.count()) for n, df in tables.items()],
                                 "table_name string, row_count bigint")


