"""Raw extracts to warehouse: the cleaning, staging and warehouse layers of one build.

A ``Pipeline`` reads the raw extracts of one folder and writes each layer under its own working
folder: cleaned extracts in ``clean/``, staging tables in ``staging/`` (replaced in full on each
run) and the warehouse in ``warehouse/``.  Every table is built on first use, written, and read
back, so later steps start from written tables rather than re-running the whole lineage.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.config import DEFAULT_AS_OF
from starling.plans import cleaning as C
from starling.plans import staging as S
from starling.plans.warehouse import STAGED, WarehouseLoad
from starling.session import new_run_dir
from starling.sources.colocated import bucket_count, write_colocated
from starling.sources.raw import raw_path, read_raw

CLEAN_SUBJECTS = ("geolocation", "customers", "sellers", "products", "orders", "order_items",
                  "order_payments", "reviews")
# Tables that staging and the facts join on order_id; they are stored by it.
BY_ORDER = ("clean/order_items", "clean/order_payments",
            "staging/orders", "staging/order_items", "staging/order_payments")
# Tables that are the same at every load time: of the extracts only orders are checked against it.
UNDATED = (*[f"clean/{s}" for s in CLEAN_SUBJECTS if s != "orders"],
           "reports/geolocation", "reports/order_payments",
           "staging/geolocation", "staging/products", "staging/customers", "staging/sellers")


class Pipeline:
    """One build from the raw extracts in ``source`` at load time ``as_of``.

    ``earlier`` is a build of the same extracts at another load time.  The tables that do not depend
    on the load time are then taken from it, and written by it where it lacks them.
    """

    def __init__(self, spark: SparkSession, source: str, as_of=DEFAULT_AS_OF,
                 work_dir: str | None = None, raw_format: str = "parquet",
                 earlier: Pipeline | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.as_of = as_of
        self.work_dir = (work_dir or new_run_dir(spark, "build")).rstrip("/")
        self.raw_format = raw_format
        self._earlier = earlier
        self._tables: dict[str, DataFrame] = {}
        self._folders: dict[str, str] = {}
        self._warehouse: WarehouseLoad | None = None
        self._buckets: int | None = None
        # Jobs may share one build from several threads; a table is written once.
        self._lock = threading.RLock()

    # -- helpers
    def _owner(self, path: str) -> Pipeline:
        """The build that writes the table: this one or the earlier one that it shares."""
        return self._earlier if self._earlier is not None and path in UNDATED else self

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source, table, self.raw_format)

    def materialize(self, path: str, build: Callable[[], DataFrame], sort: str | None = None
                    ) -> DataFrame:
        """Write ``build()`` once to ``<work_dir>/<path>`` (sorted by ``sort`` if given) and return
        the written table."""
        with self._lock:
            return self._write_once(path, build, sort)

    def _write_once(self, path: str, build: Callable[[], DataFrame], sort: str | None
                    ) -> DataFrame:
        if path not in self._tables:
            df = build()
            if sort is not None:
                df = df.orderBy(sort)
            self._tables[path] = self._write_anew(path, df)
        return self._tables[path]

    def _write_anew(self, path: str, df: DataFrame) -> DataFrame:
        folder = f"{self.work_dir}/{path}/{uuid.uuid4().hex}"
        self._folders[path] = folder
        if path in BY_ORDER:
            return write_colocated(df, "order_id", self._order_buckets(), folder)
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def _order_buckets(self) -> int:
        """Buckets of the tables stored by order, from the size of the largest extract."""
        if self._buckets is None:
            self._buckets = bucket_count(
                self.spark, raw_path(self.source, "raw_order_items", self.raw_format))
        return self._buckets

    def folder(self, path: str) -> str:
        """Where the files of a written table are."""
        return self._owner(path)._folders[path]

    def rebuild(self, path: str) -> None:
        """Let the next use of a table build and write it again; readers keep the old files."""
        owner = self._owner(path)
        with owner._lock:
            owner._tables.pop(path, None)

    # -- cleaning layer
    def clean_frame(self, subject: str) -> DataFrame:
        """The cleaning job of ``subject`` as a plan over the raw extract (not written)."""
        raw, a = self.raw, self.as_of
        if subject == "geolocation":
            return C.clean_geolocation(raw("raw_geolocation"))
        if subject == "customers":
            return C.clean_customers(raw("raw_customers"))
        if subject == "sellers":
            return C.clean_sellers(raw("raw_sellers"))
        if subject == "products":
            return C.clean_products(raw("raw_products"), raw("category_translation"))
        if subject == "orders":
            return C.clean_orders(raw("raw_orders"), a)
        if subject == "order_items":
            return C.clean_order_items(raw("raw_order_items"))
        if subject == "order_payments":
            return C.clean_order_payments(raw("raw_order_payments"))
        if subject == "reviews":
            return C.clean_reviews(raw("review_lines"))
        raise KeyError(subject)

    def clean(self, subject: str) -> DataFrame:
        """The written cleaned extract of ``subject``; geolocation is written sorted by zip and
        review lines by line number."""
        owner = self._owner(f"clean/{subject}")
        if owner is not self:
            return owner.clean(subject)
        sort = {"geolocation": "geolocation_zip_code_prefix", "reviews": "line_no"}.get(subject)
        with self._lock:
            if f"clean/{subject}" not in self._tables:
                self.rebuild(f"reports/{subject}")
            out = self.materialize(f"clean/{subject}", lambda: self.clean_frame(subject), sort)
            if subject in ("geolocation", "order_payments"):
                self.report(subject)
        return out

    def report(self, subject: str) -> DataFrame:
        """What a cleaning job found, written next to its table: for ``geolocation`` the counts
        of zips and rows, for ``order_payments`` the unknown payment types."""
        owner = self._owner(f"reports/{subject}")
        if owner is not self:
            return owner.report(subject)

        def build() -> DataFrame:
            if subject == "geolocation":
                return C.geolocation_checks(self.raw("raw_geolocation"),
                                            self._tables["clean/geolocation"])
            return C.unknown_payment_types(self.raw("raw_order_payments"))

        if f"clean/{subject}" not in self._tables:
            self.clean(subject)
        return self.materialize(f"reports/{subject}", build)

    # -- staging layer
    def stage_frame(self, subject: str) -> DataFrame:
        c, st = self.clean, self.staged
        if subject == "geolocation":
            return S.stage_geolocation(c("geolocation"))
        if subject == "products":
            return S.stage_products(c("products"))
        if subject == "customers":
            return S.stage_customers(c("customers"), st("geolocation"))
        if subject == "sellers":
            return S.stage_sellers(c("sellers"), st("geolocation"))
        if subject == "orders":
            return S.stage_orders(c("orders"), st("customers"))
        if subject == "order_items":
            return S.stage_order_items(c("order_items"), st("orders"), st("products"),
                                       st("sellers"))
        if subject == "order_payments":
            return S.stage_order_payments(c("order_payments"), st("orders"))
        if subject == "order_reviews":
            return S.stage_order_reviews(self.raw("raw_order_reviews"), st("orders"))
        raise KeyError(subject)

    def staged(self, subject: str) -> DataFrame:
        """The staging table of ``subject``, replaced in full on each run."""
        owner = self._owner(f"staging/{subject}")
        if owner is not self:
            return owner.staged(subject)
        return self.materialize(f"staging/{subject}", lambda: self.stage_frame(subject))

    def staged_tables(self) -> dict[str, DataFrame]:
        return {s: self.staged(s) for s in STAGED}

    # -- warehouse layer
    @property
    def warehouse(self) -> WarehouseLoad:
        with self._lock:
            return self._warehouse_load()

    def _warehouse_load(self) -> WarehouseLoad:
        if self._warehouse is None:
            self._warehouse = WarehouseLoad(self.spark, self.staged_tables(),
                                            f"{self.work_dir}/warehouse/{uuid.uuid4().hex}",
                                            self.as_of)
        return self._warehouse

    def load_again(self) -> WarehouseLoad:
        """A new first load of the warehouse, written to a new location."""
        with self._lock:
            self._warehouse = None
            return self._warehouse_load()

    def table(self, name: str) -> DataFrame:
        """A written warehouse table of the first load."""
        with self._lock:
            return self.warehouse.table(name)

    def load_table(self, name: str) -> DataFrame:
        """A warehouse table loaded and written once more, to a new location; the tables that its
        load reads may be shared."""
        return self._write_anew(f"loads/{name}", self.warehouse.frame(name))


# By extracts, then by load time.
_BUILDS: dict[tuple, dict] = {}
_BUILDS_LOCK = threading.Lock()


def source_state(spark: SparkSession, source: str) -> tuple:
    """Number and checksum of the folder's files by path, size and time of change.

    Spark lists the files; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return tuple(files.agg(F.count("*"), F.bit_xor("file")).first())


def pipeline_for(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> Pipeline:
    """The build of ``source`` at ``as_of`` for this Spark application, created on first use.

    Queries over the same extracts in one application share the written layers for as long as no
    file of the source changes; after a change, or in a new application, everything is built again.
    Builds at several load times share the tables that do not depend on it.
    """
    extracts = (spark.sparkContext.applicationId, source.rstrip("/"), source_state(spark, source))
    with _BUILDS_LOCK:
        builds = _BUILDS.setdefault(extracts, {})
        if as_of not in builds:
            builds[as_of] = Pipeline(spark, source, as_of,
                                     earlier=next(iter(builds.values()), None))
        return builds[as_of]


def forget_builds() -> None:
    """Drop the memo of builds (their written files stay where they are)."""
    with _BUILDS_LOCK:
        _BUILDS.clear()
