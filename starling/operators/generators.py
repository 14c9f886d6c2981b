"""Generated tables: value series, domains and their cartesian product."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.parse import timestamp_literal


def generate_series(spark: SparkSession, start, end, step: str, name: str) -> DataFrame:
    """Inclusive series of dates ('1 day') or timestamps; one row per value."""
    if isinstance(start, dt.datetime) or isinstance(end, dt.datetime):
        s, e = timestamp_literal(start), timestamp_literal(end)
    else:
        s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    seq = F.sequence(s, e, F.expr(f"INTERVAL {step}"))
    return spark.range(1).select(F.explode(seq).alias(name))


def int_range(spark: SparkSession, lo: int, hi: int, name: str) -> DataFrame:
    """Inclusive integer range as one column."""
    return spark.range(lo, hi + 1, numPartitions=1).select(F.col("id").cast("int").alias(name))


def union_domain(spark: SparkSession, values: Iterable, name: str) -> DataFrame:
    """A fixed list of distinct values as one column."""
    vals = list(dict.fromkeys(values))
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in vals])).alias(name))


def cross_domains(*domains: DataFrame) -> DataFrame:
    """Cartesian product of small, fixed domains (the junk dimension's combinations)."""
    out = domains[0]
    for d in domains[1:]:
        out = out.crossJoin(d)
    return out
