"""Remove long byte strings that already occur earlier in the corpus.

Suffix arrays decide what is repeated.  One array over a corpus would not fit anywhere, and most
text has no repeat, so the text is first cut down: a stretch of text enters a shard only if its
smallest k-gram also occurs elsewhere, and equal stretches enter once.  Equal strings have the
same smallest k-gram, so sharding by it brings all their occurrences into one shard.  Each shard
sorts its suffixes by induction and reads repeats off the common prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.repeats import (
    chosen,
    covered,
    repeated_stretches,
    repeated_windows,
    single_windows,
)
from starling.llm.rolling import Hashes, Texts, byte_batches, stretches
from starling.llm.suffixes import common_prefixes, joined, suffix_array

GRAM = 20
# Stretches in a shard, on average and for one k-gram.
SHARD = 10_000
CROWD = 20_000


def _symbols(texts: Texts) -> tuple[Hashes, np.ndarray]:
    return Hashes(texts.data), texts.bounds


def _first_in_text(text: np.ndarray, value: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows are the first of their text with their value."""
    order = np.lexsort((start, value, text))
    out = np.ones(len(order), bool)
    out[order[1:]] = (text[order[1:]] != text[order[:-1]]) | (value[order[1:]] != value[order[:-1]])
    return out


def earlier_windows(owners: np.ndarray, starts: np.ndarray, strings: list[bytes],
                    window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also start earlier: string, first and past-last start in its document.

    ``owners`` are the strings' documents in order of precedence, ``starts`` their places there.
    """
    text = joined(strings)
    sizes = np.array([len(s) for s in strings])
    string = np.append(np.repeat(np.arange(len(strings)), sizes + 1), -1)
    begin = np.cumsum(sizes + 1) - sizes - 1
    at = np.arange(len(text)) - begin[string]
    whole = at <= sizes[string] - window
    whole[-1] = False
    order = suffix_array(text)
    alike = common_prefixes(text, order)[order] >= window
    order, group = order[whole[order]], np.cumsum(~alike)[whole[order]]
    if not len(order):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    place = np.zeros(len(text), np.int64)
    precedence = np.lexsort((at + starts[string], owners[string]))
    place[precedence] = np.arange(len(text))
    same = np.empty(len(text), bool)
    same[precedence[0]] = False
    same[precedence[1:]] = ((owners[string[precedence[1:]]] == owners[string[precedence[:-1]]])
                            & ((at + starts[string])[precedence[1:]]
                               == (at + starts[string])[precedence[:-1]]))
    place[precedence] -= np.arange(len(text)) - np.maximum.accumulate(
        np.where(same[precedence], 0, np.arange(len(text))))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(place[order], first)
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = place[order] > np.repeat(least, np.diff(np.append(first, len(order))))
    change = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    a, b = change[::2], change[1::2]
    return string[a], starts[string[a]] + at[a], starts[string[a]] + at[a] + b - a


def _repeats_by_suffix(docs: DataFrame, known: DataFrame, window: int) -> DataFrame:
    """doc_id and runs (start, end) of window starts that suffix arrays found to be repeats."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stretches_of(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                found = stretches(*_symbols(texts), window, GRAM)
                if found is None:
                    continue
                unsure = chosen(found.content, found.text,
                                batch.column(2).slice(texts.first, len(texts.bounds) - 1))
                unsure &= _first_in_text(found.text, found.content, found.start)
                text, start = found.text[unsure], found.start[unsure]
                begin = texts.bounds[text] + start
                end = begin + found.windows[unsure] + window - 1
                raw = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor[unsure]),
                     batch.column(0).take(pa.array(text + texts.first)), pa.array(start),
                     pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)],
                              pa.binary())],
                    ["anchor", "doc_id", "start", "string"])

    def sort_shard(shard: pa.Table) -> pa.Table:
        ids = shard.column("doc_id").combine_chunks()
        ranks = ids.dictionary_encode() if isinstance(ids, pa.Array) else ids
        by_rank = np.argsort(np.array(ranks.dictionary.to_pylist(), dtype=object), kind="stable")
        rank = np.empty(len(by_rank), np.int64)
        rank[by_rank] = np.arange(len(by_rank))
        string, start, end = earlier_windows(
            rank[ranks.indices.to_numpy()], shard.column("start").to_numpy(),
            shard.column("string").to_pylist(), window)
        return pa.table({"doc_id": ids.take(pa.array(string)), "start": pa.array(start, pa.int64()),
                         "end": pa.array(end, pa.int64())})

    unsure = known.where(F.size("unsure") > 0).select("doc_id", "unsure")
    strings = unsure.agg(F.sum(F.size("unsure"))).first()[0] or 0
    shards = strings // SHARD + 1
    return (docs.join(unsure, "doc_id").select("doc_id", "text", "unsure")
            .mapInArrow(stretches_of, f"anchor bigint, doc_id {id_type}, start bigint, string binary")
            .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .groupBy("shard").applyInArrow(sort_shard, f"doc_id {id_type}, start bigint, end bigint")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs")))


def remove_repeated_substrings(docs: DataFrame, window: int = 100) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans of every document.

    A byte goes if any ``window`` bytes that hold it also start earlier: in a document with a
    smaller doc_id, or before it in the same one.  Repeats are judged on the texts as they came;
    matches never cross documents.  A null text is empty.  Rows with a null doc_id are earlier
    than none and only lose what they repeat themselves; rows that repeat a doc_id are never
    earlier than each other at the same place.  Columns other than doc_id and text are ignored.

    A k-gram with more than ``CROWD`` different surroundings would make a shard of its own size;
    its windows are matched one by one by hash instead, spread over all tasks.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = repeated_stretches(docs, _symbols, window, GRAM, CROWD)
    plan = (known.select("doc_id", "repeated", "crowded")
            .join(repeated_windows(docs, known, _symbols, window, GRAM), "doc_id", "left")
            .join(_repeats_by_suffix(docs, known, window), "doc_id", "left"))

    def removed(texts: Texts, plan: pa.RecordBatch) -> np.ndarray:
        """Which bytes go."""
        hashes, bounds = _symbols(texts)
        found = stretches(hashes, bounds, window, GRAM)
        if found is None:
            return np.zeros(len(texts.data), bool)
        repeated, crowded, windows, runs = plan.columns[2:]
        whole = (chosen(found.content, found.text, repeated)
                 | ~_first_in_text(found.text, found.content, found.start))
        begin = bounds[found.text] + found.start
        values, text, start = single_windows(
            hashes, bounds, window, found, chosen(found.content, found.text, crowded))
        single = start[chosen(values, text, windows) | ~_first_in_text(text, values, start)]
        owner = np.repeat(bounds[:-1], runs.value_lengths().fill_null(0).to_numpy())
        flat = runs.flatten()
        first, last = (flat.field(k).to_numpy() + owner for k in (0, 1))
        return covered(
            np.concatenate([begin[whole], single, first]),
            np.concatenate([(begin + found.windows + window - 1)[whole], single + window,
                            last + window - 1]), len(texts.data))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for texts in byte_batches(batch.column(1)):
                rows = batch.slice(texts.first, len(texts.bounds) - 1)
                gone = removed(texts, rows)
                spans = gone.copy()
                spans[1:] &= ~gone[:-1]
                edges = texts.bounds[1:-1]
                edges = edges[edges < len(gone)]
                spans[edges] = gone[edges]
                kept = texts.data[~gone].tobytes()
                sums = [np.concatenate(([0], np.cumsum(x)))[texts.bounds] for x in (gone, spans)]
                ends = (texts.bounds - sums[0]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0),
                     pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)],
                              pa.binary()),
                     pa.array(np.diff(texts.bounds)), *(pa.array(np.diff(x)) for x in sums)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(plan, "doc_id", "left")
            .select("doc_id", "text", "repeated", "crowded", "windows", "runs")
            .mapInArrow(batches, f"doc_id {id_type}, kept binary, n_bytes bigint, "
                                 "n_removed bigint, n_spans bigint"))
