"""Remove long passages of words that an earlier document already has.

Windows of words that share their smallest k-gram form a stretch.  A stretch that every document
with its k-gram has alike is repeated as a whole; where documents differ around a k-gram, the
stretch is opened into single windows.  Windows are matched by 64-bit hashes.  Only windows of the
full length, all inside one document and also found in a document with a smaller id, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm.repeats import (
    chosen,
    covered,
    repeated_stretches,
    repeated_windows,
    single_windows,
)
from starling.llm.rolling import Hashes, Texts, byte_batches, split_words, stretches

GRAM = 8


def _symbols(texts: Texts) -> tuple[Hashes, np.ndarray]:
    words = split_words(texts)
    return Hashes(words.hashes), words.bounds


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, text (the words kept, joined by one space), n_words and n_removed.

    A word goes if any ``window`` words in a row that hold it also stand in a document with a
    smaller doc_id; repeats are judged on the texts as they came.  A null text has no words.  Rows
    with a null doc_id keep all words and are earlier than none; rows that repeat a doc_id are
    never earlier than each other.  Columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = repeated_stretches(docs, _symbols, window, GRAM)
    windows = repeated_windows(docs, known, _symbols, window, GRAM)
    plan = known.select("doc_id", "repeated").join(windows, "doc_id", "full")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                count = len(texts.bounds) - 1
                words = split_words(texts)
                hashes = Hashes(words.hashes)
                found = stretches(hashes, words.bounds, window, GRAM)
                gone = np.zeros(len(words.hashes), bool)
                if found is not None:
                    whole = chosen(found.content, found.text,
                                   batch.column(2).slice(texts.first, count))
                    begin = words.bounds[found.text] + found.start
                    values, text, start = single_windows(hashes, words.bounds, window, found, ~whole)
                    single = start[chosen(values, text, batch.column(3).slice(texts.first, count))]
                    gone = covered(
                        np.concatenate([begin[whole], single]),
                        np.concatenate([(begin + found.windows + window - 1)[whole],
                                        single + window]), len(gone))
                raw = texts.data.tobytes()
                kept = []
                for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    at = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join([raw[i:j] for i, j in zip(
                        words.start[at].tolist(), words.end[at].tolist(), strict=True)]))
                removed = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, count),
                     pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(words.bounds)), pa.array(np.diff(removed))],
                    ["doc_id", "text", "n_words", "n_removed"])

    return (docs.join(plan, "doc_id", "left").select("doc_id", "text", "repeated", "windows")
            .mapInArrow(batches, f"doc_id {id_type}, text string, n_words bigint, "
                                 "n_removed bigint"))
