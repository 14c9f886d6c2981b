"""Find which windows of a document also occur in an earlier one.

All windows of a fixed length that share their smallest k-gram form a stretch (see ``rolling``).
A stretch is one row, so a corpus needs a row for every few dozen windows, and equal text gives
equal stretches.  Three cases remain, told apart by joins on hashes:

* the k-gram occurs in one document only: nothing in the stretch is repeated;
* every document with the k-gram has the same stretch: it is repeated as a whole;
* documents agree on the k-gram but differ around it: the callers compare those stretches closely,
  once for each different one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written
from starling.llm.rolling import Hashes, Stretches, Texts, byte_batches, stretches

# Makes the symbols of some texts: their hashes and the bounds of each text.
Symbols = Callable[[Texts], tuple[Hashes, np.ndarray]]


def _stretch_rows(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """anchor, content and doc_id of every stretch, once per document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                found = stretches(*symbols(texts), window, gram)
                if found is None:
                    continue
                order = np.lexsort((found.content, found.text))
                text, content = found.text[order], found.content[order]
                new = np.ones(len(order), bool)
                new[1:] = (text[1:] != text[:-1]) | (content[1:] != content[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor[order][new]), pa.array(content[new]),
                     batch.column(0).take(pa.array(text[new] + texts.first))],
                    ["anchor", "content", "doc_id"])

    return docs.mapInArrow(batches, f"anchor bigint, content bigint, doc_id {id_type}")


def repeated_stretches(docs: DataFrame, symbols: Symbols, window: int, gram: int,
                       crowd: int = 0) -> DataFrame:
    """For every document with any, the contents of stretches

    * ``repeated``: an earlier document has the same one;
    * ``unsure``: other stretches share the k-gram, at most ``crowd`` different ones;
    * ``crowded``: the same, with more.

    Only the earliest document with a content counts it as unsure or crowded.
    """
    rows = _stretch_rows(docs.where("doc_id is not null"), symbols, window, gram)
    anchors = (rows.groupBy("anchor")
               .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"),
                    (F.min("content") != F.max("content")).alias("differ"))
               .where("n > 1").drop("n"))
    shared = written(rows.join(anchors, "anchor"), "shared_stretches")
    same = shared.where("not differ and doc_id > first").select(
        "doc_id", "content", F.lit("repeated").alias("case"))
    differing = shared.where("differ")
    contents = differing.groupBy("content").agg(F.min("doc_id").alias("holder"),
                                                F.first("anchor").alias("anchor"))
    case = F.lit("crowded")
    if crowd:
        contents = written(contents, "contents")
        crowds = (contents.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
                  .select("anchor", F.lit("crowded").alias("crowded")))
        contents = contents.join(crowds, "anchor", "left")
        case = F.coalesce("crowded", F.lit("unsure"))
    close = differing.select("doc_id", "content").join(contents, "content").select(
        "doc_id", "content",
        F.when(F.col("doc_id") > F.col("holder"), "repeated").otherwise(case).alias("case"))
    by_case = [F.collect_list(F.when(F.col("case") == c, F.col("content"))).alias(c)
               for c in ("repeated", "unsure", "crowded")]
    return written(same.union(close).groupBy("doc_id").agg(*by_case), "stretches")


def single_windows(hashes: Hashes, bounds: np.ndarray, window: int, found: Stretches,
                   which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first symbol of every window in some of the stretches."""
    size = found.windows[which]
    text = np.repeat(found.text[which], size)
    start = np.repeat(bounds[found.text[which]] + found.start[which], size)
    start = start + np.arange(len(start)) - np.repeat(np.cumsum(size) - size, size)
    return hashes.of(start, start + window).view(np.int64), text, start


def repeated_windows(docs: DataFrame, known: DataFrame, symbols: Symbols, window: int,
                     gram: int) -> DataFrame:
    """doc_id and the hashes of windows in crowded stretches that an earlier document has."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                hashes, bounds = symbols(texts)
                found = stretches(hashes, bounds, window, gram)
                if found is None:
                    continue
                crowded = chosen(found.content, found.text,
                                 batch.column(2).slice(texts.first, len(texts.bounds) - 1))
                values, text, _ = single_windows(hashes, bounds, window, found, crowded)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + texts.first)), pa.array(values)],
                    ["doc_id", "window"])

    crowded = known.where(F.size("crowded") > 0).select("doc_id", "crowded")
    rows = (docs.join(crowded, "doc_id").select("doc_id", "text", "crowded")
            .mapInArrow(batches, f"doc_id {id_type}, window bigint"))
    first = (rows.groupBy("window").agg(F.min("doc_id").alias("first"),
                                        F.max("doc_id").alias("last"))
             .where("first != last").drop("last"))
    return (rows.join(first, "window").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))


def chosen(values: np.ndarray, text: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which values are in the list of their own text; ``text`` is sorted."""
    out = np.zeros(len(values), bool)
    bounds = np.searchsorted(text, np.arange(len(lists) + 1))
    for i, n in enumerate(lists.value_lengths().to_numpy(zero_copy_only=False)):
        if n > 0:
            mine = slice(bounds[i], bounds[i + 1])
            out[mine] = np.isin(values[mine], lists[i].values.to_numpy())
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the intervals."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
