"""Whole-build runs: raw extracts to warehouse, and a repeated refresh."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.plans import cleaning as C
from starling.plans.pipeline import CLEAN_SUBJECTS, Pipeline
from starling.plans.warehouse import WAREHOUSE_TABLES, WarehouseLoad

STAGE_SUBJECTS = ("geolocation", "products", "customers", "sellers", "orders", "order_items",
                  "order_payments", "order_reviews")


@dataclass
class BuildReport:
    """What a full build wrote, and the checks the cleaning jobs report."""

    tables: DataFrame
    unknown_payment_types: DataFrame
    geolocation_checks: DataFrame


def raw_to_warehouse(build: Pipeline) -> BuildReport:
    """Run the eight cleaning jobs, the eight staging jobs and the warehouse refresh in
    dependency order; report the row count of every written table."""
    counts = []
    for s in CLEAN_SUBJECTS:
        counts.append((f"clean_{s}", build.clean(s).count()))
    for s in STAGE_SUBJECTS:
        counts.append((f"stage_{s}", build.staged(s).count()))
    for t in WAREHOUSE_TABLES:
        counts.append((t, build.table(t).count()))
    spark = build.spark
    tables = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return BuildReport(
        tables,
        build.report("order_payments"),
        build.report("geolocation"),
    )


def rows_not_in(new: DataFrame, old: DataFrame) -> DataFrame:
    """One digest for each row of ``new`` that has no identical row (NULL equal to NULL) in ``old``.

    Only the 16-byte digests of the rows are shuffled, not the rows.
    """
    cells = F.to_json(F.array(*[F.col(c).cast("string") for c in new.columns]))
    digest = F.unhex(F.md5(cells)).alias("digest")
    return new.select(digest).join(old.select(digest), "digest", "left_anti")


def reload_comparison(build: Pipeline, second_as_of) -> DataFrame:
    """Refresh again from the same staged tables with the first warehouse as previous, into a
    new location, and compare: rows before, rows after and rows of the second run with no
    identical row in the first, per table."""
    first = build.warehouse.tables()
    second = WarehouseLoad(build.spark, build.staged_tables(),
                           f"{build.work_dir}/warehouse_2/{uuid.uuid4().hex}", second_as_of,
                           previous=first)
    rows = []
    frames = []
    for t in WAREHOUSE_TABLES:
        after = second.table(t)
        frames.append(rows_not_in(after, first[t]).agg(F.count(F.lit(1)).alias("c")).select(
            F.lit(t).alias("table_name"), F.col("c").alias("rows_changed")))
        rows.append((t, first[t].count(), after.count()))
    counts = build.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint")
    changed = frames[0]
    for f in frames[1:]:
        changed = changed.unionByName(f)
    return counts.join(changed, "table_name").select(
        "table_name", "rows_before", "rows_after", F.col("rows_changed").cast("bigint"))
