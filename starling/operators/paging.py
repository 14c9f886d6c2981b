"""Ordered slices of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_pages(df: DataFrame, order_by: Sequence[str], page_size: int) -> DataFrame:
    """Number every row's page and position in it under a total order, without a single-task
    window (see :func:`global_rank`)."""
    ranked = global_rank(df, order_by, "_rank")
    return ranked.select(
        *df.columns,
        (F.floor((F.col("_rank") - 1) / page_size) + 1).cast("bigint").alias("page_no"),
        (((F.col("_rank") - 1) % page_size) + 1).cast("bigint").alias("row_in_page"),
    )


def global_rank(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """1-based position of each row in a total order, computed in parallel.

    The table is range-partitioned and sorted on ``order_by`` and checkpointed, so positions are
    fixed; each partition counts its rows, the per-partition counts (one number per partition, a
    bounded list) give each partition's starting offset, and the rank is that offset plus the
    position within the partition.  No step puts all rows in one task.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_pos = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        # The id's low 33 bits number the rows of a partition in order.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
    ).checkpoint(eager=True)
    counts = sorted(tuple(r) for r in with_pos.groupBy("_part").count().collect())
    offsets, run = [], 0
    for part, n in counts:
        offsets.append((part, run))
        run += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_part int, _off long")
    return (with_pos.join(F.broadcast(off), "_part")
            .select(*df.columns, (F.col("_off") + F.col("_local") + 1).alias(name)))


def write_pages(df: DataFrame, order_by: Sequence[str], page_size: int, folder: str) -> DataFrame:
    """Write a table as numbered pages (see :func:`number_pages`) and return what was written.

    The files keep the order of the pages, so their statistics tell which few hold a given page.
    """
    number_pages(df, order_by, page_size).sortWithinPartitions("page_no", "row_in_page"
                                                               ).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_page(spark: SparkSession, folder: str, page_no: int) -> DataFrame:
    """One page of a table that :func:`write_pages` wrote, in order; empty beyond the last page.
    Only the row groups that hold the page are read."""
    return spark.read.parquet(folder).where(F.col("page_no") == page_no).orderBy("row_in_page")


def value_ranks(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` (NULL left out) with its number of ``rows`` and the number
    of rows with a smaller value, ``rows_below``.

    Rows are counted per value first, map-side, and the sums run over distinct values, so a value
    that nearly all rows share costs no more than a rare one.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    ranges = (counts.repartitionByRange(column)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    # One row per partition.
    totals = ranges.groupBy("_part").agg(F.sum("rows").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"))
    within = (Window.partitionBy("_part").orderBy(column)
              .rowsBetween(Window.unboundedPreceding, -1))
    below = F.coalesce(F.sum("rows").over(within), F.lit(0))
    return (ranges.withColumn("_below", below).join(F.broadcast(offsets), "_part")
            .select(column, "rows", (F.col("_off") + F.col("_below")).alias("rows_below")))
