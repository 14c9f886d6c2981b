"""Tables kept in buckets of keys, of which a load rewrites only those that it changes.

A row's bucket follows from the hash of its key.  The caller keeps the folder of every bucket and
hands it to the next load, so unchanged buckets stay where they are and no file is ever edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed for the life of a table: a row must be found in the bucket that it was written to.
BUCKETS = 64


def read_buckets(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """All rows of a table, given the folder of each bucket."""
    return spark.read.parquet(*[f"{folder}/bucket={k}" for k, folder in sorted(folders.items())])


def _write(rows: DataFrame, key: str, folder: str) -> None:
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    # Rebalancing gathers a bucket's rows and splits buckets that are large.
    (rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
     .write.mode("append").partitionBy("bucket").parquet(folder))


def merge_buckets(spark: SparkSession, folders: dict[int, str], merged: DataFrame, changed: Column,
                  key: str, output: str) -> dict[int, str]:
    """The folder of each bucket after a load that leaves the rows ``merged``.

    ``changed`` marks the merged rows that are new or differ from the previous ones.  They are
    written once, as ``<output>/changes``; then only their buckets are read and written anew, to
    ``<output>/buckets``.  ``key`` is unique, and rows are never taken out.
    """
    if not folders:
        _write(merged, key, f"{output}/buckets")
        written = spark.read.parquet(f"{output}/buckets").select("bucket").distinct().collect()
        return {row.bucket: f"{output}/buckets" for row in written}
    merged.where(changed).write.parquet(f"{output}/changes")
    changes = spark.read.schema(merged.schema).parquet(f"{output}/changes")
    touched = [row[0] for row in changes.select(
        F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")).distinct().collect()]
    if not touched:
        return folders
    old = {k: folders[k] for k in touched if k in folders}
    rows = changes
    if old:
        kept = read_buckets(spark, old).join(changes.select(key), key, "left_anti")
        rows = kept.select(*changes.columns).unionByName(changes)
    _write(rows, key, f"{output}/buckets")
    return folders | {k: f"{output}/buckets" for k in touched}
