"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starling.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame, written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, and costly work runs once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, list | pa.Array]],
             schema: str) -> DataFrame:
    """Apply ``make`` to every Arrow batch; it returns the columns named in ``schema``."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(make(batch))
    return df.mapInArrow(batches, schema)
