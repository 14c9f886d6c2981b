"""Score toxicity with a linear classifier over character n-grams.

Features are the presence of hashed character n-grams, each scaled by its naive Bayes log-count
ratio (how much more often toxic training texts hold it than others).  A logistic regression on
the scaled features gives the weights.  Presence, unlike counts, lets one insult in a very long
text weigh as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written

BITS = 18


class Model(NamedTuple):
    """Weights by feature slot; ``slots`` maps a hashed n-gram to its slot or -1."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_grams(text: str) -> np.ndarray:
    """Hashes of the 4- and 5-byte grams of the lower-cased text, blanks around it included."""
    raw = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8)
    raw = raw.astype(np.uint64)
    two = raw[:-1] | (raw[1:] << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    five = four[:-1] | (raw[4:] << np.uint64(32))
    keys = np.concatenate([four, five | np.uint64(1 << 60)])
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def _count_grams(sample: DataFrame) -> dict[bool, np.ndarray]:
    """For each class, in how many texts each hashed n-gram occurs (one row per task, class and
    n-gram before the shuffle)."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in it:
            for toxic, text in zip(batch.column(0), batch.column(1), strict=True):
                totals[int(toxic.as_py()), np.unique(hashed_grams(text.as_py() or ""))] += 1
        toxic, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(toxic.astype(bool)), pa.array(gram.astype(np.int32)),
             pa.array(totals[toxic, gram])], ["toxic", "gram", "n"])

    rows = (sample.select("toxic", "text").mapInArrow(batches, "toxic boolean, gram int, n bigint")
            .groupBy("toxic", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = {}
    for toxic in (False, True):
        mine = rows[rows["toxic"] == toxic]
        counts[toxic] = np.zeros(1 << BITS)
        counts[toxic][mine["gram"].to_numpy()] = mine["n"].to_numpy()
    return counts


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
          features: int = 1024) -> Model:
    """Fit on at most ``max_rows`` labelled rows, chosen by a hash of doc_id.

    ``labels`` holds doc_id and toxic (0 or 1, null rows are left out).  The ``features``
    n-grams whose presence differs most between the classes are used.  Without rows of both
    classes the model gives every text the share of toxic rows.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    # The row bound makes the labels small enough to send to every task, so texts stay in place.
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .select("toxic", "text"), "toxicity_sample")
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    slots = np.full(1 << BITS, -1, np.int16)
    if len(sizes) < 2:
        share = float(True in sizes)
        return Model(slots, np.zeros(1), 20.0 * (2 * share - 1))
    counts = _count_grams(sample)
    shares = {k: (counts[k] + 1) / (n + 2) for k, n in sizes.items()}
    ratio = np.log(shares[True] / shares[False])
    pooled = (counts[True] + counts[False] + 1) / (sum(sizes.values()) + 2)
    apart = (shares[True] - shares[False]) ** 2 / (pooled * (1 - pooled) + 1e-9)
    best = np.sort(np.argsort(-apart, kind="stable")[:features])
    slots[best] = np.arange(len(best))

    def scaled(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                x = np.zeros((part.num_rows, len(best)))
                for i, text in enumerate(part.column(1)):
                    held = slots[hashed_grams(text.as_py() or "")]
                    x[i, held[held >= 0]] = 1
                x *= ratio[best]
                offsets = np.arange(0, x.size + 1, len(best), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int8()).cast(pa.float64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel()))],
                    ["label", "values"])

    rows = sample.select("toxic", "text").mapInArrow(scaled, "label double, values array<double>")
    fitted = LogisticRegression(maxIter=60, regParam=0.002, standardization=False).fit(
        rows.select("label", array_to_vector("values").alias("features")))
    return Model(slots, fitted.coefficients.toArray() * ratio[best], float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and a score from 0 to 1 for every whole text; a null text scores as an empty one."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(text: str) -> float:
        held = model.slots[hashed_grams(text)]
        z = model.intercept + model.weights[np.unique(held[held >= 0])].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            scores = [score(x.as_py() or "") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {id_type}, score double")
