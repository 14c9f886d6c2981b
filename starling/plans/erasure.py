"""Erasing persons on request, without changing what was sold.

Staging tables lose the rows of an erased person.  In the warehouse the sales stay, but nothing in
them leads back to the person: ids, locations and reviews go, and the keys are replaced by new ones
that still tell one buyer from another.  A list of fingerprints keeps a request in force: later
loads run on the staging tables without the persons in it.

These functions return tables to be written to a new location.  Deleting the old files is left to
their owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.keys import surrogate_key

PERSON = "customer_unique_id"
# What a warehouse table may hold about a person besides keys.
PERSONAL = (PERSON, "customer_id", "customer_geolocation_key")
KEYS = ("durable_customer_key", "customer_key")


def _fingerprint():
    return F.sha2(PERSON, 256)


def erasure_list(requests: DataFrame) -> DataFrame:
    """The fingerprints (``person``) of the persons whose ``customer_unique_id`` is requested; keep
    it for later loads.  It does not hold the ids."""
    return requests.where(F.col(PERSON).isNotNull()).select(_fingerprint().alias("person")).distinct()


def erase_staged(staged: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The staging tables without the persons in ``erased``, their orders, and the items, payments
    and reviews of those orders.

    An order that is also staged for somebody else stays with that customer, but for its reviews.
    """
    out = dict(staged)
    gone = staged["customers"].join(erased, _fingerprint() == F.col("person"), "left_semi")
    out["customers"] = staged["customers"].join(gone.select("customer_id"), "customer_id",
                                                "left_anti").select(*staged["customers"].columns)
    theirs = staged["orders"].join(gone.select("customer_id"), "customer_id", "left_semi")
    out["orders"] = staged["orders"].join(gone.select("customer_id"), "customer_id",
                                          "left_anti").select(*staged["orders"].columns)
    theirs_alone = theirs.select("order_id").join(out["orders"], "order_id", "left_anti")
    for name, orders in (("order_items", theirs_alone), ("order_payments", theirs_alone),
                         ("order_reviews", theirs.select("order_id"))):
        if name in staged:
            out[name] = staged[name].join(orders, "order_id", "left_anti").select(
                *staged[name].columns)
    return out


def erase_loaded(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The warehouse tables with the persons in ``erased`` made unknown.

    Every row of a fact stays, with its amounts; reviews (``review_fact``) go.  The new keys come
    from a secret that is thrown away, so they can't be computed from an id.
    """
    secret = uuid.uuid4().hex
    gone = (tables["current_customer_dim"]
            .join(erased, _fingerprint() == F.col("person"), "left_semi")
            .select("durable_customer_key", F.lit(True).alias("_gone")))
    out = dict(tables)
    for name, table in tables.items():
        if "durable_customer_key" not in table.columns:
            continue
        if name == "review_fact":
            out[name] = table.join(gone, "durable_customer_key", "left_anti").select(*table.columns)
            continue
        marked = table.join(gone, "durable_customer_key", "left")
        out[name] = marked.select(*[
            F.when(F.col("_gone"), surrogate_key(secret, c)).otherwise(F.col(c)).alias(c)
            if c in KEYS else
            F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
            for c in table.columns])
    return out


def buyers_of_items(sale_fact: DataFrame, persons: DataFrame, versions: DataFrame,
                    geolocation: DataFrame) -> DataFrame:
    """Each sold item with who bought it and from where, NULL where the person was erased."""
    zips = geolocation.select(F.col("geolocation_key").alias("customer_geolocation_key"),
                              F.col("zip_code_prefix").alias("customer_zip"))
    located = (versions.select("customer_key", "customer_id", "customer_geolocation_key")
               .join(zips, "customer_geolocation_key", "left"))
    return (sale_fact.join(persons.select("durable_customer_key", PERSON),
                           "durable_customer_key", "left")
            .join(located, "customer_key", "left")
            .select("order_id", "order_item_id", "durable_customer_key", PERSON, "customer_id",
                    "customer_zip", "total_amount"))
