"""Tables stored by the hash of a key, so that joins and groupings on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Aim for the raw bytes behind one bucket, and the most buckets that a table gets.  One task joins
# a bucket of every table, unpacked and sorted in memory, and its raw bytes are compressed ones.
BUCKET_BYTES = 8 << 20
MAX_BUCKETS = 1 << 16


def bucket_count(spark: SparkSession, *paths: str) -> int:
    """A power of two of buckets for tables made from the files under ``paths``.

    Spark lists the files; their content is not read.  Tables of different sizes stay joinable
    without a shuffle, since one power of two divides the other.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    size = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return min(MAX_BUCKETS, 1 << max(0, -(-size // BUCKET_BYTES) - 1).bit_length())


def write_colocated(df: DataFrame, key: str, buckets: int, folder: str) -> DataFrame:
    """Write a table in ``buckets`` files by the hash of ``key`` and return it as stored.

    Two tables written with the same number of buckets are joined on their keys file by file.
    Spark records buckets only for catalog tables, so the table is registered while it is opened;
    the entry then goes, the files and the returned table stay.
    """
    spark = df.sparkSession
    name = f"colocated_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", folder)
     .format("parquet").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
