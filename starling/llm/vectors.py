"""Embedding vectors as integers, and exact or floating sums over blocks of them.

Entries are put on an integer grid, so that sums over all vectors are exact whatever the
partitions.  Passes over the data read blocks of many vectors and send back one small array for
each task, whose size depends on the model and never on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written


def finite_vectors(table: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector has no null or non-finite entry, and the length of their vectors.

    Vectors of different lengths can't be compared: the most common length counts (of equally
    common ones the longest) and rows of other lengths are left out.  An empty table has length 0.
    """
    # Not-a-number sorts above infinity, so one comparison finds both.
    finite = table.where(F.forall(column, lambda x: F.abs(x) < F.lit(float("inf"))))
    lengths = (finite.where(F.size(column) > 0).groupBy(F.size(column).alias("length"))
               .agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).limit(1))
    length = next((r.length for r in lengths.collect()), 0)
    return finite.where(F.size(column) == length), length


def on_grid(column: pa.Array, length: int, steps: int) -> np.ndarray:
    """floor(entry * steps) of finite vectors, one row for each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * steps).astype(np.int64).reshape(-1, length)


def grid_blocks(vectors: DataFrame, length: int, steps: int, column: str = "embedding") -> DataFrame:
    """All vectors on the grid, written as blocks of many vectors."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            if batch.num_rows:
                block = on_grid(batch.column(0), length, steps).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    return written(vectors.select(column).mapInArrow(batches, "block binary"), "vector_blocks")


def summed(blocks: DataFrame, length: int, make: Callable[[np.ndarray], np.ndarray],
           shape: tuple[int, ...], dtype: type = np.float64) -> np.ndarray:
    """The sum of ``make(block)``, an array of ``shape``, over all blocks.

    Spark adds the tasks' arrays cell by cell, so the caller gets one array whatever their number.
    Integer sums are exact.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in it:
            for block in batch.column(0):
                total += make(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
            ["cell", "value"])

    kind = "bigint" if np.issubdtype(dtype, np.integer) else "double"
    total = np.zeros(shape, dtype)
    for row in (blocks.mapInArrow(batches, f"cell int, value {kind}")
                .groupBy("cell").agg(F.sum("value").alias("value")).collect()):
        total.flat[row.cell] = row.value
    return total
