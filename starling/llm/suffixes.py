"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

Suffixes are of type S or L: smaller or larger than the one that follows.  Only the leftmost S
suffixes (those after an L) are sorted by comparison: the short substrings between them are
ranked, and the ranks are ranked again in ever longer runs.  All other suffixes take their order
from them in one linear pass over the buckets for each type.
"""

from __future__ import annotations

import numpy as np

# Symbols: the end of the data, the end of a string, then the bytes.
END, STOP, FIRST_BYTE = 0, 1, 2
SYMBOLS = 258


def joined(strings: list[bytes]) -> np.ndarray:
    """The strings in a row, each followed by a stop, with one end mark."""
    sizes = np.array([len(s) for s in strings])
    out = np.zeros(sizes.sum() + len(strings) + 1, np.uint16)
    stops = np.cumsum(sizes + 1) - 1
    is_byte = np.ones(len(out), bool)
    is_byte[stops] = is_byte[-1] = False
    out[is_byte] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + FIRST_BYTE
    out[stops] = STOP
    return out


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for type S; equal neighbours share the type of the next different one."""
    change = np.flatnonzero(text[:-1] != text[1:])
    return np.append(np.repeat(text[change] < text[change + 1],
                               np.diff(change, prepend=-1)), True)


def _refine(rank: np.ndarray, which: np.ndarray, key: np.ndarray) -> None:
    """Split ties of ``rank`` among ``which`` by key; a rank is the place of its group's first."""
    order = np.lexsort((key, rank[which]))
    which, key = which[order], key[order]
    old = rank[which]
    group = np.ones(len(which), bool)
    group[1:] = old[1:] != old[:-1]
    new = group.copy()
    new[1:] |= key[1:] != key[:-1]
    at = np.arange(len(which))
    rank[which] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(
        np.where(group, at, 0))


def _tied(rank: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Positions of the leftmost S suffixes in order."""
    at = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    size = np.append(np.diff(at) + 1, 1)
    codes = np.append(text.astype(np.int64) * 2 + smaller, np.zeros(6, np.int64))
    rank = np.zeros(len(at), np.int64)
    which = np.arange(len(at))
    first = 0
    while len(which):
        key = np.zeros(len(which), np.int64)
        for k in range(first, first + 6):
            inside = k < size[which]
            key = key << 10 | np.where(inside, codes[np.minimum(at[which] + k, len(text))], 0)
        _refine(rank, which, key)
        which = _tied(rank)
        first += 6
        which = which[size[which] > first]
    run = 1
    while len(which := _tied(rank)):
        after = which + run
        _refine(rank, which, np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1))
        run *= 2
    return at[np.argsort(rank, kind="stable")]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All positions of ``text`` (see ``joined``) in order of their suffixes."""
    smaller = _smaller_than_next(text)
    leftmost = _sorted_leftmost(text, smaller)
    sizes = np.bincount(text, minlength=SYMBOLS)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    larger = np.bincount(text[~smaller], minlength=SYMBOLS)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    bounds = np.searchsorted(text[by_symbol], np.arange(SYMBOLS + 1))
    out = np.zeros(len(text), np.int64)

    def place(suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
        """Give the suffixes before these, if of the type in turn, the next free places."""
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == (step < 0)]
        if not len(before):
            return
        symbol = text[before]
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        count = np.bincount(symbol, minlength=SYMBOLS)
        nth = np.arange(len(before)) - np.repeat((np.cumsum(count) - count), count)
        out[free[symbol] + step * nth] = before
        free += step * count

    free = starts.copy()
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < free[symbol]:
            wave, done = out[done:free[symbol]].copy(), free[symbol]
            place(wave, free, 1)
        place(by_symbol[bounds[symbol]:bounds[symbol + 1]], free, 1)
    free = ends - 1
    for symbol in np.flatnonzero(sizes)[:0:-1]:
        done = ends[symbol] - 1
        while done > free[symbol]:
            wave, done = out[free[symbol] + 1:done + 1][::-1].copy(), free[symbol]
            place(wave, free, -1)
        place(out[starts[symbol]:starts[symbol] + larger[symbol]][::-1], free, -1)
    out[0] = len(text) - 1
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many symbols its suffix shares with the one before it in order.

    In text order this length falls by at most one per step, so it is measured only where the
    symbols before the two suffixes differ and follows from there for all others.
    """
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(len(text))
    measured = (previous <= 0) | (at == 0) | (text[at - 1] != text[previous - 1])
    fours = np.append(text, np.zeros(4, np.uint16)).astype(np.uint64)
    fours = fours[:-3] | fours[1:-2] << np.uint64(16) | fours[2:-1] << np.uint64(32) | (
        fours[3:] << np.uint64(48))
    shared = np.zeros(len(text), np.int64)
    which = np.flatnonzero(measured & (previous >= 0))
    while len(which):
        differ = fours[which + shared[which]] ^ fours[previous[which] + shared[which]]
        same = (differ & np.uint64(0xFFFF) == 0).astype(np.int64)
        same += differ & np.uint64(0xFFFFFFFF) == 0
        same += differ & np.uint64(0xFFFFFFFFFFFF) == 0
        same += differ == 0
        shared[which] += same
        which = which[same == 4]
    return np.maximum.accumulate(np.where(measured, at + shared, 0)) - at
