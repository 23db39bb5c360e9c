"""Texts of Arrow columns as NumPy byte arrays: slices, words and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that are worked on at once, so that the arrays beside them stay in the cache.
SLICE = 1 << 17

ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(ODD)
    x ^= x >> np.uint64(32)
    return x


#: A random-looking 64-bit number for each byte.
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))

#: Tab to carriage return, and the space.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Upper-case A-Z to lower case, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def spare(frame: DataFrame, name: str) -> str:
    """A name like the given one that no column of the frame has."""
    while name.lower() in (c.lower() for c in frame.columns):
        name += "_"
    return name


def table(batches: Iterable[pa.RecordBatch], **columns: pa.DataType) -> pa.Table:
    """All batches of a partition as one table, also where there is none."""
    batches = list(batches)
    return pa.Table.from_batches(batches) if batches else pa.schema(columns.items()).empty_table()


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of texts, in order, that together hold about ``size`` bytes, or one text that is longer."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def spans(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + length]``, end to end."""
    stop = np.cumsum(length)
    return values[np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - stop + length, length)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the rolling hash's base, and their inverses modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE + (1 << 16))
        steps = (1, _BASE), (1, pow(_BASE, -1, 1 << 64))
        _powers[:] = [np.cumprod(np.concatenate([np.array([a], np.uint64), np.full(size - 1, b, np.uint64)])) for a, b in steps]
    return _powers[0][:n], _powers[1][:n]


class Rolling:
    """Hashes of any substrings of ``data``; equal strings have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        out = self.sums[size:] - self.sums[:-size]
        out *= self.inverse[: len(out)]
        return mix(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not white space, and the n + 1 offsets of the texts among them."""
    solid = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start, stop = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1] | cut[1:-1]
    stop[:-1] &= ~solid[1:] | cut[1:-1]
    start = np.flatnonzero(start)
    return start, np.flatnonzero(stop) + 1, np.searchsorted(start, offsets)
