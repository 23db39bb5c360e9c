"""Burrows-Wheeler transform and common prefixes of a collection of strings, built column by column.

Each round puts the next symbol of every string, last symbol first, before the suffix
that the string added in the round before.  The transform of all suffixes so far gives
the new suffix its place among them, and the common prefixes of neighbours follow from
the lowest common prefix between their tails.
"""

from __future__ import annotations

import numpy as np

#: Stands before a suffix that is a whole string; no UTF-8 text has this byte.
WHOLE = 255

#: Bytes of a row of the transform: the symbol before the suffix, the prefix that the suffix
#: shares with the row above, its length, nothing, and four for the string it belongs to.
_SYMBOL, _SHARED, _SIZE = 0, 1, 2


def _lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of values[first..last] for each pair, ends included."""
    out = np.zeros(len(first), values.dtype)
    level = np.frexp(last - first + 1)[1] - 1
    table = values
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        if len(at):
            out[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def _rows(owner: np.ndarray, size: int, symbol: np.ndarray) -> np.ndarray:
    return owner.astype(np.uint64) << np.uint64(32) | np.uint64(size << 16) | symbol.astype(np.uint64)


def sorted_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the strings in order: the string each belongs to, its length, its common prefix with the one before.

    Strings are ``data[start : start + length]``, at most 254 bytes each.  Suffixes that
    are equal stand together, in no stated order.
    """
    m = len(start)

    def before(own: np.ndarray, size: int) -> np.ndarray:
        left = length[own] - size
        return np.where(left > 0, data[start[own] + np.maximum(left - 1, 0)], WHOLE)

    every = np.arange(m)
    rows = _rows(every, 0, before(every, 0) if len(data) else np.full(m, WHOLE))
    for column in range(1, int(length.max(initial=0)) + 1):
        parts = rows.view(np.uint8).reshape(-1, 8)
        symbol = parts[:, _SYMBOL].copy()
        # Suffixes of one symbol or more stand in the order of (first symbol, place of the tail).
        tail = np.argsort(symbol, kind="stable")
        tail = tail[: len(tail) - np.count_nonzero(symbol == WHOLE)]
        added = np.flatnonzero((parts[:, _SIZE] == column - 1)[tail])
        own = (rows[tail[added]] >> np.uint64(32)).astype(np.int64)
        # Common prefixes change only at the added suffixes and right behind them.
        near = np.zeros(len(tail) + 1, bool)
        near[added] = near[added + 1] = True
        near[0] = False
        near = np.flatnonzero(near[:-1])
        upper, lower = tail[near - 1], tail[near]
        same = symbol[upper] == symbol[lower]
        prefix = np.zeros(len(near), np.uint8)
        prefix[same] = 1 + _lowest(parts[:, _SHARED].copy(), upper[same] + 1, lower[same])
        grown = np.empty(m + len(tail), np.uint64)
        old = np.ones(len(grown), bool)
        old[m + added] = False
        grown[old] = rows
        grown[m + added] = _rows(own, column, before(own, column))
        grown.view(np.uint8).reshape(-1, 8)[m + near, _SHARED] = prefix
        rows = grown
    parts = rows.view(np.uint8).reshape(-1, 8)
    return (rows >> np.uint64(32)).astype(np.int64), parts[:, _SIZE].copy(), parts[:, _SHARED].copy()
