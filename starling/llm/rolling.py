"""Rolling hashes over many texts at once.

Texts are handled as one array of symbols (bytes or words) with the bounds of each text.  A prefix
sum of weighted symbols gives the 64-bit hash of any stretch in constant time.  ``stretches``
groups all windows of a fixed length by the smallest k-gram inside them: equal windows always get
the same k-gram, wherever they stand, so repeats can be found from one row per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any stretches of an array of symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.power, self.inverse = _powers(1 << max(16, n.bit_length()))
        values = mix(symbols.astype(np.uint64) + np.uint64(0xA0761D6478BD642F))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.power[:n], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """The hash of symbols from each start up to each end."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[:len(self.sums)][start])


class Texts(NamedTuple):
    """UTF-8 bytes of some texts in a row; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    first: int


def byte_batches(column: pa.Array, size: int = 2_000_000) -> Iterator[Texts]:
    """The column's texts (null: empty) in runs of about ``size`` bytes; ``first`` is a row."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2]
            else np.zeros(0, np.uint8))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        end = min(end, len(column))
        yield Texts(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], at)
        at = end


class Words(NamedTuple):
    """Hash, first and end byte of every word; text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z."""
    data = texts.data
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(BLANK[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data)
    return Words(Hashes(data).of(start, end), start, end, np.searchsorted(start, texts.bounds))


class Stretches(NamedTuple):
    """Runs of neighbouring windows whose smallest k-gram is the same one."""

    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray


# Bits of a key that give way to its place while keys are compared.
PLACE_BITS = 26


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` neighbouring keys, the first of equal ones.

    Long arrays are read in blocks that overlap by ``width`` - 1 keys, so that places fit.
    """
    places = np.uint64((1 << PLACE_BITS) - 1)
    count = len(keys) - width + 1
    step = (1 << PLACE_BITS) - width + 1
    found = []
    for first in range(0, count, step):
        part = keys[first:first + step + width - 1]
        order = (part & ~places) | np.arange(len(part), dtype=np.uint64)
        blocks = -(-len(order) // width)
        padded = np.full(blocks * width, np.uint64(2**64 - 1))
        padded[:len(order)] = order
        padded = padded.reshape(blocks, width)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - width + 1
        least = np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & places
        found.append(least + np.uint64(first))
    return found[0] if len(found) == 1 else np.concatenate(found)


def stretches(hashes: Hashes, bounds: np.ndarray, window: int, gram: int) -> Stretches | None:
    """All windows of ``window`` symbols inside one text, grouped by their smallest k-gram.

    ``anchor`` is the k-gram's hash, ``content`` that of all symbols in the run; ``start`` counts
    from the start of the text.
    """
    n = len(hashes.sums) - 1
    width = window - gram + 1
    count = n - window + 1
    if count <= 0:
        return None
    keys = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1))
    least = smallest(keys, width)
    # The text of each window, or none if it crosses an end.
    text = np.full(count, -1, np.int32)
    size = np.diff(bounds) - window + 1
    owner = np.flatnonzero(size > 0)
    valid = np.repeat(owner, size[owner])
    within = np.arange(len(valid)) - np.repeat(np.cumsum(size[owner]) - size[owner], size[owner])
    text[bounds[valid] + within] = valid
    change = np.ones(count, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(change)
    end = np.append(start[1:], count)
    inside = text[start] >= 0
    start, end = start[inside], end[inside]
    text = text[start]
    return Stretches(keys[least[start]].view(np.int64),
                     hashes.of(start, end + window - 1).view(np.int64),
                     text, start - bounds[text], end - start)
