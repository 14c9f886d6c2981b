"""Plain UTF-8 text: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text, one row per line (``value``)."""
    return spark.read.text(path)


def text_sink(df: DataFrame, path: str, value: str = "value", order_by: str | None = None) -> None:
    """Write one line per row into a fresh folder; with ``order_by`` the files, read in name
    order, hold the lines in that order (range partitioning plus a sort within each file)."""
    out = df
    if order_by is not None:
        out = out.repartitionByRange(order_by).sortWithinPartitions(order_by)
    out.select(value).write.mode("overwrite").option("encoding", "UTF-8").text(path)
