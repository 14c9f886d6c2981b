"""Pack tokenised documents into fixed-length training sequences.

Every document becomes its token ids and an end mark; one longer than a sequence is cut into full
pieces, after a first piece that may be shorter.  A piece's length is all that matters for
packing, so the plan is made on the histogram of lengths, which never has more entries than a
sequence has tokens.  The plan fills one bin at a time around the largest piece left (bin
completion): a branch-and-bound search goes through the undominated fillings of the space beside
it, with the best-fit filling as incumbent, and prunes branches that must waste more.
Each filling is repeated for as long as the histogram allows.  Spark then gives every piece its
rank among pieces of its length, and the rank selects its place in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.common import written

# A single space between two non-blank characters always ends one token and starts another.
TOKEN_BREAK = re.compile(r" (?<=\S )(?=\S)")


class Encoder:
    """Token ids as little-endian 32-bit bytes; ids of frequent chunks are kept.

    A worker keeps at most ``kept_chunks`` chunks (or one batch's, if it has more).  When they are
    full the half learnt first stays, since frequent words turn up early.
    """

    def __init__(self, tokenizer_file: str, kept_chunks: int = 800_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kept_chunks = kept_chunks
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a token's leading space as this letter.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, chunks: list[str], together: int = 50) -> None:
        """Encode new chunks, those without spaces many at a time: a space then opens each."""
        plain = [c for c in chunks if " " not in c]
        lines = ["".join([" " + c for c in plain[i:i + together]])
                 for i in range(0, len(plain), together)]
        ids = b"".join(self._encode(lines))
        at = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4
        if len(at) == len(plain):
            ends = [*at[1:].tolist(), len(ids)]
            self.known.update(zip(plain, [ids[i:j] for i, j in zip(at.tolist(), ends)]))
            chunks = [c for c in chunks if " " in c]
        self.known.update(zip(chunks, self._encode([" " + c for c in chunks]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split(" ") for text in texts]
        # A space beside other white space, or at an end, may belong to a longer token.
        beside_blanks = {c for c in set().union(*split)
                         if not c or c[0].isspace() or c[-1].isspace()}
        if beside_blanks:
            split = [pieces if beside_blanks.isdisjoint(pieces) else TOKEN_BREAK.split(text)
                     for pieces, text in zip(split, texts, strict=True)]
        chunks = set()
        for _, *rest in split:
            chunks.update(rest)
        new = chunks.difference(self.known)
        if len(self.known) + len(new) > self.kept_chunks:
            self.known = dict(islice(self.known.items(), self.kept_chunks // 2))
            new = chunks.difference(self.known)
        self._learn(list(new))
        return [a + b"".join(map(self.known.__getitem__, rest)) for a, (_, *rest) in zip(
            self._encode([s[0] for s in split]), split, strict=True)]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this worker process, which keeps what it has learnt from task to task."""
    return Encoder(tokenizer_file)


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens; only the first may be shorter than ``size``."""
    head = n % size or size
    return [(0, head)] + [(at, size) for at in range(head, n, size)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2,
                     batch_chars: int = 2_000_000) -> DataFrame:
    """The pieces of every document with a checksum of their ids; a null text is empty.

    ``part`` and ``nth`` number the pieces of one length within the task that made them.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(tokenizer_file)
        seen = [0] * (size + 1)
        part = TaskContext.get().partitionId()

        def pieces(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            rows, owners = [], []
            for i, tokens in enumerate(encoder.encode(texts)):
                tokens += end
                for k, (start, length) in enumerate(cut(len(tokens) // 4, size)):
                    crc = zlib.crc32(tokens[4 * start:4 * (start + length)])
                    rows.append((k, start, length, crc, part, seen[length]))
                    seen[length] += 1
                    owners.append(i)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owners)),
                 *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

        for batch in it:
            texts, first, chars = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                texts.append(value.as_py() or "")
                chars += len(texts[-1])
                if chars > batch_chars or i + 1 == batch.num_rows:
                    yield pieces(batch.column(0).slice(first, len(texts)), texts)
                    texts, first, chars = [], i + 1, 0

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                 "part int, nth bigint")


class Filling(NamedTuple):
    """A set of lengths that share a sequence, and how many sequences use it."""

    lengths: tuple[int, ...]
    copies: int


def best_fit(space: int, lengths: list[int], counts: dict[int, int]) -> tuple[int, ...]:
    """Take the longest piece that still fits until none does."""
    out: list[int] = []
    left = dict(counts)
    for length in lengths:
        while length <= space and left[length]:
            out.append(length)
            left[length] -= 1
            space -= length
    return tuple(out)


def reachable(space: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """For each k, the sums up to ``space`` that pieces of lengths[k:] can make, as set bits."""
    sums, fitting = [1], (1 << space + 1) - 1
    for length in reversed(lengths):
        reach, left, step = sums[-1], min(counts[length], space // length), 1
        while left:
            step = min(step, left)
            reach |= reach << step * length & fitting
            left -= step
            step *= 2
        sums.append(reach)
    return sums[::-1]


def complete(space: int, counts: dict[int, int]) -> tuple[int, ...]:
    """The filling of ``space`` with the least waste, found by branch and bound.

    A branch is entered only if the sums that the shorter pieces can still make allow the least
    waste; the best-fit filling stands if it already has it.  More pieces of a longer length are
    tried first.  Of equally full fillings the result is then one that no other dominates: had an
    unused piece the length of several chosen ones together, it would have come before them.
    """
    lengths = sorted((x for x, n in counts.items() if n and x <= space), reverse=True)
    incumbent = best_fit(space, lengths, counts)
    if sum(incumbent) == space:
        return incumbent
    sums = reachable(space, lengths, counts)

    def waste(at: int, left: int) -> int:
        return left + 1 - (sums[at] & (1 << left + 1) - 1).bit_length()

    least = waste(0, space)
    branches = [(0, space, ())] if least < space - sum(incumbent) else []
    while branches:
        at, left, chosen = branches.pop()
        if waste(at, left) > least:
            continue
        if at == len(lengths):
            return chosen
        length = lengths[at]
        branches += [(at + 1, left - k * length, chosen + (length,) * k)
                     for k in range(min(counts[length], left // length) + 1)]
    return incumbent


def plan_sequences(histogram: dict[int, int], size: int) -> list[Filling]:
    """Fillings that use up the histogram of piece lengths."""
    counts = {x: n for x, n in histogram.items() if n}
    plan = []
    while counts:
        largest = max(counts)
        counts[largest] -= 1
        lengths = (largest, *complete(size - largest, counts))
        counts[largest] += 1
        copies = min(counts[x] // lengths.count(x) for x in lengths)
        for x in lengths:
            counts[x] -= copies
        counts = {x: n for x, n in counts.items() if n}
        plan.append(Filling(lengths, copies))
    return plan


def _places(plan: list[Filling]) -> dict[int, list[tuple[int, int, int]]]:
    """By length, (first rank, first sequence, offset) of each run of places, by rank."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, copies in plan:
        offset = 0
        for x in lengths:
            places.setdefault(x, []).append((used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + copies
            offset += x
        sequence += copies
    return places


def pack(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its sequence and the offset in it.

    Null texts count as empty and yield the end mark alone; repeated rows are packed each; an
    empty table gives no pieces.  Only doc_id and text are read, so other columns never clash.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_file, size, end_id), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                             .alias("first"))
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n"))
                 .collect()}
    places = {x: tuple(np.array(c) for c in zip(*rows, strict=True))
              for x, rows in _places(plan_sequences(histogram, size)).items()}

    def assign(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for x in np.unique(length):
                mine = np.flatnonzero(length == x)
                first, start, at = places[int(x)]
                k = np.searchsorted(first, rank[mine], side="right") - 1
                sequence[mine] = start[k] + rank[mine] - first[k]
                offset[mine] = at[k]
            columns = [batch.column(c) for c in
                       ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ranked = pieces.join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(
        assign, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                "sequence_id bigint, offset bigint")
