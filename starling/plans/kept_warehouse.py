"""A warehouse kept at one location and brought up to date by each load.

Every load reads the state that the last one left and writes to a folder of its own under the
location: of the facts the new items only, since facts are append-only; of the version histories
the buckets of keys that changed; the other dimensions whole.
The load is then entered in the location's log of loads, as its last step: a load that stops early
leaves the warehouse as it was, and any later process finds the latest state through the log.
Loads of one warehouse must not overlap.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.warehouse import DIMENSIONS, FACTS, refresh_warehouse, table_counts
from starling.sources.append_table import enter_load, finished_loads
from starling.sources.buckets import read_buckets


def history_buckets(spark: SparkSession, location: str) -> dict[str, dict[int, str]]:
    """For each version history, the folder that holds the latest state of each bucket."""
    out: dict[str, dict[int, str]] = {}
    for entry in finished_loads(spark, location):
        for name, buckets in (entry.rewritten or {}).items():
            folder = f"{location}/{entry.folder}/{name}/buckets"
            out.setdefault(name, {}).update(dict.fromkeys(buckets, folder))
    return out


def latest_warehouse(spark: SparkSession, location: str) -> dict[str, DataFrame] | None:
    """The tables as the last finished load left them; ``None`` before the first load."""
    folders = [f"{location}/{entry.folder}" for entry in finished_loads(spark, location)]
    if not folders:
        return None
    buckets = history_buckets(spark, location)
    tables = {name: read_buckets(spark, buckets[name]) if name in buckets
              else spark.read.parquet(f"{folders[-1]}/{name}") for name in DIMENSIONS}
    return tables | {name: spark.read.parquet(*[f"{folder}/{name}" for folder in folders])
                     for name in FACTS}


def update_kept_warehouse(spark: SparkSession, location: str, staged: dict[str, DataFrame],
                          as_of: dt.datetime) -> DataFrame:
    """Load all eleven tables from ``staged`` on top of the latest state; returns row counts.

    ``as_of`` must be later than that of the last load, since it dates the versions.
    """
    loads = finished_loads(spark, location)
    if loads and as_of <= loads[-1].as_of:
        raise ValueError(f"the warehouse is already loaded as of {loads[-1].as_of}")
    number = len(loads) + 1
    folder = f"load_{number}_{uuid.uuid4().hex}"
    buckets = history_buckets(spark, location)
    refresh_warehouse(spark, staged, f"{location}/{folder}", as_of,
                      latest_warehouse(spark, location), kept_buckets=buckets)
    enter_load(spark, location, number, folder, as_of,
               {name: [k for k, at in held.items() if f"/{folder}/" in at]
                for name, held in buckets.items()})
    return table_counts(spark, latest_warehouse(spark, location))


def item_origins(spark: SparkSession, location: str) -> DataFrame:
    """For each item of the latest sale fact, the load that added it (``run``) and the category
    and start of the product version it was sold under."""
    added = None
    for entry in finished_loads(spark, location):
        fact = spark.read.parquet(f"{location}/{entry.folder}/item_sale_fact").select(
            "order_id", "order_item_id", "product_key", "total_amount",
            F.lit(entry.load).alias("run"))
        added = fact if added is None else added.unionByName(fact)
    if added is None:
        raise ValueError(f"no finished load at {location}")
    latest = latest_warehouse(spark, location)
    versions = latest["all_product_dim"].select(
        "product_key", "category", F.col("effective_at").alias("product_effective_at"))
    return added.join(versions, "product_key", "left").select(
        "order_id", "order_item_id", "run", "category", "product_effective_at", "total_amount")
