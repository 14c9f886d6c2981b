"""Headed CSV extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import nullify_tokens

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a headed CSV file or folder: every cell is text, columns bind by header name (no
    schema is passed, since a schema would bind by position), and missing-value tokens become
    NULL.  A byte-order mark and CRLF line ends are accepted."""
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    # Header names may carry a byte-order mark or CR from the file.
    renamed = {c: c.replace("\ufeff", "").strip() for c in df.columns}
    df = df.select(*[F.col(f"`{c}`").alias(renamed[c]) for c in df.columns])
    cols = list(columns) if columns is not None else df.columns
    return df.select(*[nullify_tokens(F.col(c)).alias(c) for c in cols])


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace a headed CSV extract: no index column, stamps as 'yyyy-MM-dd HH:mm:ss', quotes
    doubled inside quoted cells, whitespace kept."""
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("escape", '"')
     .option("quoteAll", "false")
     .option("emptyValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
