"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest
codebook entry (product quantisation).

All arithmetic is on integers and exact, so codes do not depend on partitions or machines.  The dot
products behind the distances still run at the speed of floating-point matrix products: integers
are cut into limbs so short that every product and sum of products stays below 2**53, and the
partial products are put together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written
from starling.llm.vectors import finite_vectors, grid_blocks, on_grid, summed


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays of numbers below 2**bits in size whose sum, each ``bits`` higher, is ``values``."""
    out = []
    while values.size and (values.max() >= 1 << bits or values.min() <= -1 << bits):
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices; exact if the results fit into 64 bits."""
    bits = (53 - max(1, a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            if (i + j) * bits < 64:
                total += (x @ y).astype(np.int64) << (i + j) * bits
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each point and its squared distance."""
    distance = (np.square(points).sum(axis=1)[:, None] + np.square(entries).sum(axis=1)
                - 2 * exact_product(points, entries.T))
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(points)), index]


def fit_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int,
                  steps: int) -> np.ndarray:
    """Codebooks by part, entry and position, fitted to all vectors by rounds of k-means.

    They start as the vectors with the smallest ids.  A new entry is the floor of its points' mean;
    unused entries stay.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
    books = np.floor(np.array([r.embedding for r in first], np.float64) * steps).astype(np.int64)
    books = books.reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    blocks = grid_blocks(vectors, length, steps)
    for _ in range(rounds):
        def sums(x: np.ndarray, books: np.ndarray = books) -> np.ndarray:
            out = np.zeros((parts, books.shape[1], length // parts + 1), np.int64)
            for part, points in enumerate(np.split(x, parts, axis=1)):
                index, _ = nearest(points, books[part])
                np.add.at(out[part], index, np.column_stack([points, np.ones(len(x), np.int64)]))
            return out
        total = summed(blocks, length, sums, (*books.shape[:2], length // parts + 1), np.int64)
        used = total[..., -1:]
        books = np.where(used > 0, total[..., :-1] // np.maximum(used, 1), books)
    return books


def compress(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             steps: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (an entry's number for each part) and error of every vector, and the
    codebooks by part, entry and position.

    Entries are first rounded down to multiples of 1 / ``steps``; ``error`` is the squared distance
    to the decoded vector in these steps.  Rows whose vector is null or has null or non-finite
    entries are left out, and so are those of another than the most common length, which ``parts``
    must divide.  Repeated rows are coded each; with fewer than ``entries`` vectors the codebooks
    are shorter; an empty table gives no rows.  Squared distances must fit into 64 bits.  Other
    columns are ignored.
    """
    vectors, length = finite_vectors(table.select("vec_id", "embedding", "label"))
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    books = fit_codebooks(vectors, length, parts, entries, rounds, steps) if length else np.zeros(
        (parts, 0, 0), np.int64)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            if not batch.num_rows:
                continue
            found = [nearest(points, books[part]) for part, points in enumerate(
                np.split(on_grid(batch.column(1), length, steps), parts, axis=1))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel())),
                 pa.array(np.sum([error for _, error in found], axis=0))],
                ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    return written(vectors.mapInArrow(
        batches, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, "
                 "error bigint"), "codes"), books


def with_group_error(codes: DataFrame) -> DataFrame:
    """The codes with ``label_error``, the summed error of all vectors of a label (null: one)."""
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    other = by_label.withColumnRenamed("label", "other_label")
    return codes.join(other, F.col("label").eqNullSafe(F.col("other_label"))).drop("other_label")
