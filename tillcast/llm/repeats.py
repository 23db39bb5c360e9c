"""Removal of long byte strings that already stand in an earlier document.

A byte goes if a 50-byte string over it also starts in a document with a smaller id.
Texts are cut into pieces of neighbouring 50-byte strings by content, so that equal
strings meet in one bucket; there a suffix-sorted collection tells which strings are equal.
Around a very frequent phrase there are too many different pieces for one bucket, so their
50-byte strings go to buckets of their own, each string once per chunk of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .collection_bwt import sorted_suffixes
from .exchange import answered, asked, buckets, by_bucket, chunked, dump, load, to_buckets, told, unpacked
from .text import Rolling, mix, slices, spans, utf8

#: Bytes of a repeated string, of the grams that anchor it, and grams in such a string.
LONG, GRAM = 50, 20
GRAMS = LONG - GRAM + 1

#: Strings that are suffix-sorted together; those with one anchor always are.
TOGETHER = 4096

#: Pieces with one anchor, copies included, from about which on their strings are dealt out singly.
CROWD = 1 << 16


def pieces(data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts into runs of neighbouring 50-byte strings with one anchor.

    A string's anchor is its gram of lowest hash, the leftmost of equal ones, so equal
    strings have equal anchors at equal places.  Returns each run's first byte, its number
    of strings (31 at most), its anchor's hash and its text's row.
    """
    n = len(data) - LONG + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = rolling.grams(GRAM)
    lowest = hashes & np.uint64(0xFFFFFFFF00000000)
    lowest |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < GRAMS:
        step = min(width, GRAMS - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    whole = np.ones(n + 2 * LONG, bool)
    for back in range(1, LONG):
        whole[offsets[1:] + (LONG - back)] = False
    whole = whole[LONG:]
    first = whole[:n].copy()
    first[1:] &= (lowest[1:] != lowest[:-1]) | ~whole[: n - 1]
    start = np.flatnonzero(first)
    row = np.searchsorted(offsets, start, "right") - 1
    count = np.minimum(np.append(start[1:], n), offsets[row + 1] - LONG + 1) - start
    return start, count, hashes[(lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)], row


class Chunk:
    """The pieces of a chunk's texts, and its questions, which depend on nothing but the texts and ids."""

    def __init__(self, chunk: pa.Table, text: str, key: str) -> None:
        self.rows = unpacked(chunk, key)
        ids = self.rows.column(key).combine_chunks().cast(pa.int64())
        self.ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = utf8(self.rows.column(text))
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        for a, b in slices(self.offsets):
            base = self.offsets[a]
            data = self.data[base : self.offsets[b]]
            rolling = Rolling(data)
            start, count, anchor, row = pieces(data, self.offsets[a : b + 1] - base, rolling)
            string = rolling.of(start, start + count + LONG - 1)
            for out, x in zip(found, (start + base, count, anchor, row + a, string), strict=True):
                out.append(x)
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.start, self.count, self.anchor, self.row, self.string = (np.concatenate([e, *x]) for e, x in zip(empty, found, strict=True))
        self.anchor = mix(self.anchor)
        self.anchors, self.of_anchor = np.unique(self.anchor, return_inverse=True)

    def share(self, answers: list[tuple[np.ndarray, ...]]) -> None:
        """Keep the pieces whose anchor another document has, in this chunk or another, and group equal ones."""
        told = np.concatenate([np.zeros(0, np.uint8), *(x[0] for x in answers)])
        low, high = np.full(len(self.anchors), np.iinfo(np.int64).max), np.full(len(self.anchors), -1)
        np.minimum.at(low, self.of_anchor, self.row)
        np.maximum.at(high, self.of_anchor, self.row)
        keep = np.flatnonzero(((told & 1 > 0) | (low != high))[self.of_anchor])
        order = keep[np.lexsort((self.row[keep], self.string[keep], self.anchor[keep]))]
        crowded = (told > 1)[self.of_anchor[order]]
        self.start, self.count, self.anchor, self.row, self.string = (x[order] for x in (self.start, self.count, self.anchor, self.row, self.string))
        new = np.ones(len(order), bool)
        new[1:] = (self.string[1:] != self.string[:-1]) | (self.anchor[1:] != self.anchor[:-1])
        self.distinct, self.group = np.flatnonzero(new), np.cumsum(new) - 1
        self.crowded = crowded[self.distinct]
        self._single()

    def _single(self) -> None:
        """List what to ask for, by bucket: whole pieces, and each different string of the crowded ones."""
        whole, piece = self.distinct[~self.crowded], self.distinct[self.crowded]
        count = self.count[piece]
        self.ends = np.append(0, np.cumsum(count))
        self.place = np.arange(self.ends[-1]) - np.repeat(self.ends[:-1], count)
        length = count + LONG - 1
        text, edges = spans(self.data, self.start[piece], length), np.append(0, np.cumsum(length))
        at = np.repeat(edges[:-1], count) + self.place
        string = np.zeros(len(at), np.uint64)
        for a, b in slices(edges):
            mine = slice(self.ends[a], self.ends[b])
            first = at[mine] - edges[a]
            string[mine] = Rolling(text[edges[a] : edges[b]]).of(first, first + LONG)
        start, row = np.repeat(self.start[piece], count) + self.place, np.repeat(self.row[piece], count)
        order = np.lexsort((row, string))
        new = np.ones(len(order), bool)
        new[1:] = string[order[1:]] != string[order[:-1]]
        first = order[new]  # in the chunk's earliest document that has the string
        self.same = np.zeros(len(order), np.int64)
        self.same[order] = np.cumsum(new) - 1
        self.later = self.ids[row] > self.ids[row[first]][self.same]
        anchor = np.concatenate([self.anchor[whole], string[first]])
        self.asked = np.argsort(anchor, kind="stable")
        each = (self.start[whole], start[first]), (self.count[whole], np.ones(len(first), np.int64)), (self.row[whole], row[first])
        self.asks = anchor[self.asked], *(np.concatenate(x)[self.asked] for x in each)

    def bits(self, answers: np.ndarray) -> np.ndarray:
        """For each different piece, one bit per string: does a document before the piece's own have it?"""
        got = np.zeros(len(answers), np.uint32)
        got[self.asked] = answers
        out = np.zeros(len(self.distinct), np.uint32)
        wholes = np.count_nonzero(~self.crowded)
        out[~self.crowded] = got[:wholes]
        if self.crowded.any():
            single = (self.later | (got[wholes:][self.same] & 1 > 0)).astype(np.uint32) << self.place.astype(np.uint32)
            out[self.crowded] = np.bitwise_or.reduceat(single, self.ends[:-1])
        return out


def _cuts(hashes: np.ndarray, n: int) -> Iterator[tuple[int, int, int]]:
    """Each bucket that sorted hashes fall into, with the range of them."""
    bucket = to_buckets(hashes, n)
    edge = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
    yield from ((int(bucket[a]), a, b) for a, b in zip(edge, edge[1:]))


def _seen_elsewhere(payloads: list[bytes], crowd: int) -> list[bytes]:
    """For each chunk's anchors, 1 if another chunk asks for them too, plus 2 if they have about ``crowd`` pieces or more."""
    asks = [load(x) for x in payloads]
    _, place, times = np.unique(np.concatenate([x[0] for x in asks]), return_inverse=True, return_counts=True)
    number = np.bincount(place, np.ldexp(0.5, np.concatenate([x[1] for x in asks]).astype(np.int32)))
    told = (times > 1) + 2 * (number >= crowd).astype(np.uint8)
    return [dump(x) for x in np.split(told[place], np.cumsum([len(x[0]) for x in asks])[:-1])]


def _earliest(data: np.ndarray, start: np.ndarray, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each 50-byte string of each piece, the smallest id of a document that has it."""
    length = count + LONG - 1
    owner, size, shared = sorted_suffixes(data, start, length)
    first = np.flatnonzero(shared < LONG)
    of = np.minimum.reduceat(doc[owner], first)[np.cumsum(shared < LONG) - 1]
    out = np.repeat(doc[:, None], GRAMS + 1, axis=1)
    long = size >= LONG
    out[owner[long], (length[owner] - size)[long]] = of[long]
    return out


def _repeated(payloads: list[bytes]) -> list[bytes]:
    """For each chunk's pieces, one bit per 50-byte string: does an earlier document have it?"""
    asks = [load(x) for x in payloads]
    anchor, count, doc = (np.concatenate([x[k] for x in asks]).astype(np.int64) for k in range(3))
    text = np.concatenate([x[3] for x in asks])
    length = count + LONG - 1
    start = np.cumsum(length) - length
    string = np.zeros(len(start), np.uint64)
    edges = np.append(start, len(text))
    for a, b in slices(edges):
        string[a:b] = Rolling(text[edges[a] : edges[b]]).of(edges[a:b] - edges[a], edges[a + 1 : b + 1] - edges[a])
    order = np.lexsort((doc, string, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (string[order[1:]] != string[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]])
    distinct = order[new]  # with the smallest id of each piece
    of = np.zeros(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    earliest = np.repeat(doc[distinct][:, None], GRAMS + 1, axis=1)
    # A piece that shares its anchor with no other piece needs no sorting.
    same = np.diff(anchor[distinct], prepend=-1) == 0
    crowd = np.flatnonzero(same | np.append(same[1:], False))
    begin = np.flatnonzero(~same[crowd])
    last = 0
    for edge in np.append(begin[1:], len(crowd)):
        if edge - last >= TOGETHER or edge == len(crowd) > last:
            at = distinct[crowd[last:edge]]
            earliest[crowd[last:edge]] = _earliest(text, start[at], count[at], doc[at])
            last = edge
    bits = (earliest[of] < doc[:, None]) & (np.arange(GRAMS + 1) < count[:, None])
    bits = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return [dump(x) for x in np.split(bits, np.cumsum([len(x[0]) for x in asks])[:-1])]


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", crowd: int = CROWD) -> DataFrame:
    """Cut from every text the bytes of 50-byte strings that also start in a document with a smaller id.

    Adds ``kept`` (the remaining bytes, end to end), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (the maximal runs of removed bytes); columns with these names are replaced.
    Strings are judged on the texts as given, so a removed copy still counts.  A null text
    is empty and keeps nothing.  Documents with the same id leave each other alone, and a
    null id counts as later than all others.  An empty table gives an empty one.
    ``crowd`` changes how the work is dealt out, never the result.
    """
    n = buckets(documents)
    made = {"kept": "binary", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint"}
    documents = documents.drop(*(c for c in documents.columns if c.lower() in made))
    packed = chunked(documents, key)

    def ask_anchors(chunk: pa.Table) -> Iterator[tuple[int, bytes]]:
        of = Chunk(chunk, text, key)
        size = np.frexp(np.bincount(of.of_anchor, minlength=len(of.anchors)))[1].astype(np.uint8)  # binary digits of the number of pieces
        for bucket, a, b in _cuts(of.anchors, n):
            yield bucket, dump(of.anchors[a:b].astype(np.uint32), size[a:b])

    def ask_pieces(chunk: pa.Table, answers: pa.Table) -> Iterator[tuple[int, bytes]]:
        of = Chunk(chunk, text, key)
        of.share(by_bucket(answers))
        anchor, start, count, row = of.asks
        for bucket, a, b in _cuts(anchor, n):
            letters = spans(of.data, start[a:b], count[a:b] + LONG - 1)
            yield bucket, dump(anchor[a:b].astype(np.uint32), count[a:b].astype(np.uint8), of.ids[row[a:b]], letters)

    def cut(key_: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        of = Chunk(chunk, text, key)
        second = answers.column("second").to_numpy()
        of.share(by_bucket(answers.filter(~second)))
        bits = of.bits(np.concatenate([np.zeros(0, np.uint32), *(x[0] for x in by_bucket(answers.filter(second)))]))
        # The piece of the chunk's earliest document was asked for; the others all follow that one.
        earliest = of.ids[of.row[of.distinct]][of.group]
        bits = np.where(of.ids[of.row] > earliest, np.uint32(0xFFFFFFFF), bits[of.group])
        gone = np.zeros(len(of.data) + 1, np.int32)
        for k in range(GRAMS):
            gone[of.start[(bits >> np.uint32(k) & np.uint32(1)).astype(bool) & (k < of.count)] + k] = 1
        gone = np.cumsum(gone, dtype=np.int32)
        gone[LONG:] -= gone[:-LONG].copy()
        gone = gone[:-1] > 0
        run = gone.copy()
        run[1:] &= ~gone[:-1]
        edges = of.offsets[:-1][np.diff(of.offsets) > 0]
        run[edges] = gone[edges]
        total = [np.diff(np.append(0, np.cumsum(x))[of.offsets]) for x in (gone, run)]
        kept = np.append(0, np.cumsum(np.diff(of.offsets) - total[0]))
        kept = pa.Array.from_buffers(pa.large_binary(), len(of.ids), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(of.data[~gone])])
        out = of.rows
        for name, x in (("kept", kept.cast(pa.binary())), ("n_bytes", np.diff(of.offsets)), ("n_removed", total[0]), ("n_spans", total[1])):
            out = out.append_column(name, pa.array(x) if isinstance(x, np.ndarray) else x)
        return out

    first = answered(asked(packed, ask_anchors), partial(_seen_elsewhere, crowd=crowd)).checkpoint()
    second = answered(asked(packed, ask_pieces, first), _repeated)
    both = first.withColumn("second", F.lit(False)).unionByName(second.withColumn("second", F.lit(True)))
    schema = T.StructType([*documents.schema, *(T.StructField(k, T._parse_datatype_string(v)) for k, v in made.items())])
    return told(packed, both, cut, schema)
