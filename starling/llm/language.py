"""Identify languages by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three letters, word ends included) in
order of frequency.  A text belongs to the language whose profile is nearest in out-of-place
distance: the sum over the text's own top n-grams of how far each is from its rank there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM_IDS = 1 << 16


@cache
def _letters() -> np.ndarray:
    """For each code point, a letter's lower-case code point; 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] == "L":
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Numbers and counts of a text's n-grams, or None if it has no letter.

    An n-gram is numbered by a hash of its letters; anything between letters is one word end.
    """
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = _letters()[raw]
    if not low.any():
        return None
    low = np.concatenate(([0], low, [0])).astype(np.uint64)
    low = low[1:][(low[1:] != 0) | (low[:-1] != 0)]
    mixed = (low + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[1:]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + mixed[2:]
    ids = np.concatenate([mixed[low != 0], pairs, triples]) >> np.uint64(48)
    counts = np.bincount(ids.astype(np.int64), minlength=GRAM_IDS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _top(ids: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller number."""
    key = counts.astype(np.int64) * GRAM_IDS + (GRAM_IDS - 1 - ids)
    if len(key) > size:
        key = key[np.argpartition(-key, size)[:size]]
    return GRAM_IDS - 1 - (np.sort(key)[::-1] % GRAM_IDS)


def language_profiles(docs: DataFrame, size: int = 300) -> DataFrame:
    """lang, gram and rank (from 0) of each language's most frequent n-grams.

    Counts cover every document that has a language and a letter; each task sends one row per
    language and n-gram.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in it:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if found := gram_counts(text.as_py()):
                    total = totals.setdefault(lang, np.zeros(GRAM_IDS, np.int64))
                    total[found[0]] += found[1]
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)),
                 pa.array(total[grams])], ["lang", "gram", "n"])

    counts = (docs.where("lang is not null and text is not null")
              .select(F.col("lang").cast("string").alias("lang"), "text")
              .mapInArrow(batches, "lang string, gram int, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.select("lang", "gram", (F.row_number().over(order) - 1).alias("rank"))
            .where(F.col("rank") < size))


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = 300) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    The score is 1 less the distance as a share of the largest one possible.  A text that is null
    or has no letter gets ``und`` and 0, as does every text when there are no profiles.  Of
    languages at equal distance the first by name wins.  ``profiles`` holds at most ``size`` rows
    per language and is sent to every task.
    """
    rows = profiles.orderBy("lang", "rank").collect()
    langs = sorted({r.lang for r in rows})
    ranks = np.full((len(langs), GRAM_IDS), -1, np.int16)
    place = {lang: i for i, lang in enumerate(langs)}
    for r in rows:
        ranks[place[r.lang], r.gram] = r.rank
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(text: str | None) -> tuple[str, float]:
        found = gram_counts(text) if text and langs else None
        if found is None:
            return UNKNOWN, 0.0
        top = _top(*found, size)
        at = shared.value[:, top].astype(np.int64)
        apart = np.where(at < 0, size, np.abs(at - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], float(1 - apart[best] / (size * len(top)))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = [predict(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
