"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to words (ASCII lower case, runs of digits, ASCII
letters and non-ASCII characters).  Every window of consecutive words is a pattern of one
automaton over word numbers, which reads each document once.  Word offsets are mapped back to the
original text, so callers get spans of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On UTF-8 bytes: every byte of a non-ASCII character belongs to a word.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words; bytes.lower changes A-Z alone."""
    return WORD.findall((text or "").encode().lower())


class Patterns:
    """The automaton over a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[i:i + window]), set()).add(number[name])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in windows.items():
            self.automaton.add_word(key, (len(key), owners))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of hit words, end exclusive, and the items found."""
        runs: list[tuple[int, int]] = []
        found: set[int] = set()
        if self.empty or not words:
            return runs, set()
        get = self.vocabulary.get
        for at, (size, owners) in self.automaton.iter(tuple([get(w, 0) for w in words])):
            found |= owners
            start, end = at + 1 - size, at + 1
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append((start, end))
        return runs, {self.names[i] for i in found}


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items with text, in blocks of at most about ``block_chars`` characters."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    block: list[tuple[str, str]] = []
    size = 0
    for item, text in rows.where("item is not null and text is not null").toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block



def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        block_chars: int = 20_000_000) -> DataFrame:
    """Per document: its word count, the benchmark passages in it and the items they come from.

    ``runs`` holds (start, end) word positions of maximal hit runs, ``spans`` the same in code
    points of the original text.  An item shorter than ``window`` words is one window; one
    without words matches nothing.  A null text has no words.  A test set that exceeds
    ``block_chars`` is matched in blocks, one automaton each, whose findings are joined.  Items
    with a null id or text are left out; repeated items count once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_words bigint, runs array<struct<start:int,end:int>>, "
              "spans array<struct<start:int,end:int>>, items array<string>")
    run_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _blocks(benchmark, block_chars)]

    def spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Word runs as code points of the text."""
        raw = text.encode()
        bounds = [m.span() for m in WORD.finditer(raw.lower())]
        out, at, chars = [], 0, 0
        for start, end in runs:
            a, b = bounds[start][0], bounds[end - 1][1]
            first = chars + len(raw[at:a].decode())
            at, chars = b, first + len(raw[a:b].decode())
            out.append((first, chars))
        return out

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = [Patterns(b.value, window) for b in blocks]
        pairs = lambda x: [{"start": a, "end": b} for a, b in x]
        for batch in it:
            counts, all_runs, all_spans, all_items = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                words = words_of(text)
                found = [s.scan(words) for s in scanners]
                runs = merge([r for x, _ in found for r in x])
                counts.append(len(words))
                all_runs.append(pairs(runs))
                all_spans.append(pairs(spans(text, runs)) if runs else [])
                all_items.append(sorted({i for _, x in found for i in x}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(all_runs, run_type),
                 pa.array(all_spans, run_type), pa.array(all_items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "runs", "spans", "items"])

    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out
