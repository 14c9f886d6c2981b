"""Raw extracts, read with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Where a raw extract lies in ``folder``."""
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract from ``folder``: ``<table>.parquet`` or a headed CSV ``<table>.csv``.

    CSV cells are read as text and bound by header name; the cleaning jobs do the typing.
    """
    path = raw_path(folder, table, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        from starling.sources.csv import csv_scan
        return csv_scan(spark, path)
    raise ValueError(f"unsupported raw format {fmt!r}")
