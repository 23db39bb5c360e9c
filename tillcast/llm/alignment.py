"""Alignment of two tokenizers' tokens over the same texts.

Both token lists cut a text's bytes.  The shorter list of token ends drives a galloping search
into the longer: doubling steps from the last place, then halving.  Ends that both lists have
slice the text into groups; the ranks of neighbouring ends tell which tokens overlap.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import work_path

from .bpe import vocabulary
from .exchange import dump, load
from .text import slices, spans, spare, utf8

#: Bytes of text that are aligned at once, and links that are counted together.
TEXT, LINKS = 1 << 20, 1 << 22

#: Each so many-th end of a document is searched from the document's start, the others from there.
ANCHOR = 64

LINK = "array<struct<a: int, b: int, n: int>>"
ALIGNED = f"struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, links: {LINK}>"


class Pieces:
    """The bytes that each token id of a sentence-piece model stands for, and the model itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = []
        for k in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(k)
            texts.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode())
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.length = np.array([len(x) for x in texts])
        self.first = np.cumsum(self.length) - self.length

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the texts end to end, and how many each has."""
        ids = self.model.encode(texts, num_threads=1)
        size = np.array([len(x) for x in ids], np.int64)
        return np.fromiter(itertools.chain.from_iterable(ids), np.int64, size.sum()), size


@lru_cache(2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def gallop(values: np.ndarray, target: np.ndarray, low: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each target the first place from ``low`` to ``last`` whose value is not below it.

    Values rise between the two places, and the one at ``last`` is not below the target.
    """
    low, high = low.copy(), low.copy()
    left, step = np.flatnonzero(values[low] < target), 1
    while len(left):
        low[left] = high[left]
        high[left] = np.minimum(high[left] + step, last[left])
        left, step = left[values[high[left]] < target[left]], 2 * step
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        below = values[middle] < target[left]
        low[left[below]], high[left[~below]] = middle[below], middle[~below]
        left = left[high[left] - low[left] > 1]
    return high


def _same(words: Pieces, ids: np.ndarray, size: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the bytes of each text's tokens are those of the text."""
    length = words.length[ids]
    edge = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(size))]
    same = np.diff(edge) == np.diff(offsets)
    at = np.flatnonzero(same)
    joined, n = spans(words.letters, words.first[ids], length), np.diff(offsets)[at]
    wrong = np.flatnonzero(spans(joined, edge[at], n) != spans(data, offsets[at], n))
    same[at[np.searchsorted(np.cumsum(n), wrong, "right")]] = False
    return same


def overlaps(ends: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Common ends and overlapping tokens of texts that two lists of tokens cut.

    ``ends`` are each list's token ends over all texts together, ``sizes`` its tokens per text.
    Returns the places in both lists of all common ends, and of the two tokens of every overlap.
    """
    size = np.stack(sizes)
    start = np.cumsum(size, 1) - size
    start[1] += len(ends[0])
    values, text = np.concatenate(ends), np.arange(size.shape[1])
    short = (size[0] > size[1]).astype(np.int64)
    n, first, other = size[short, text], start[short, text], start[1 - short, text]
    driver = spans(np.arange(len(values)), first, n)
    place = np.arange(len(driver)) - np.repeat(np.cumsum(n) - n, n)
    low, last = np.repeat(other, n), np.repeat(other + size[1 - short, text] - 1, n)
    anchor = place % ANCHOR == 0
    rank = np.empty(len(driver), np.int64)
    rank[anchor] = gallop(values, values[driver[anchor]], low[anchor], last[anchor])
    near = rank[anchor][np.cumsum(anchor) - 1] if len(driver) else rank
    rank[~anchor] = gallop(values, values[driver[~anchor]], near[~anchor], last[~anchor])
    common = values[rank] == values[driver]
    begin = np.where(place == 0, low, np.roll(rank + common, 1))
    links = rank - begin + 1
    one, two = np.repeat(driver, links), spans(np.arange(len(values)), begin, links)
    pairs = (driver[common], rank[common]), (one, two)
    return tuple(f(x, y) - shift for x, y in pairs for f, shift in ((np.minimum, 0), (np.maximum, len(ends[0]))))


@lru_cache(1)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers below n in decimal digits, a comma behind each."""
    texts = [b"%d," % k for k in range(n)]
    length = np.array([len(x) for x in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length, length


def _written(ids: tuple[np.ndarray, np.ndarray], stops: tuple[np.ndarray, np.ndarray], groups: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``stops`` are the groups' last places, ``groups`` their number per text."""
    a, b = (np.diff(x, prepend=-1) for x in stops)
    out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    out[np.arange(len(ids[0])) + np.repeat(np.cumsum(b) - b, a)] = ids[0]
    out[np.arange(len(ids[1])) + np.repeat(np.cumsum(a), b)] = ids[1]
    letters, first, length = _decimals(1 << 17)
    text, edge = spans(letters, first[out], length[out]), np.cumsum(length[out])
    text[edge[np.cumsum(a + b) - b - 1] - 1] = ord("|")
    stop = edge[np.cumsum(a + b) - 1]
    text[stop - 1] = ord(";")
    last = np.append(0, stop)[np.cumsum(groups)]
    text = np.delete(text, last[groups > 0] - 1)
    offsets = np.append(0, last - np.cumsum(groups > 0))
    return pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def align(texts: pa.Array, tokenizer: str, model: bytes) -> pa.StructArray:
    """The groups and links of a column of texts, as :func:`with_alignment` describes them."""
    own, other = vocabulary(tokenizer), pieces(model)
    texts = texts.fill_null("").to_pylist()
    data, offsets = utf8(pa.array([" " + x if x else "" for x in texts], pa.large_string()))
    ids = [own.plain(data, offsets), other.encode(texts)]
    good = np.diff(offsets) > 0
    for words, (token, size) in zip((own, other), ids):
        good &= _same(words, token, size, data, offsets)
    ids = [(token[np.repeat(good, size)].astype(np.int64), size * good) for token, size in ids]
    (a, n_a), (b, n_b) = ids
    stop_a, stop_b, one, two = overlaps((np.cumsum(own.length[a]), np.cumsum(other.length[b])), (n_a, n_b))
    edges = np.cumsum(n_a)
    groups = np.diff(np.searchsorted(stop_a, edges), prepend=0)
    text = np.searchsorted(edges, one, "right")
    key, times = np.unique((text << 40) | (a[one] << 20) | b[two], return_counts=True)
    low = (1 << 20) - 1
    links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (key >> 20 & low, key & low, times)], ["a", "b", "n"])
    bounds = np.searchsorted(key >> 40, np.arange(len(texts) + 1))
    columns = [pa.array(x, pa.int64()) for x in (n_a, n_b, groups, np.bincount(text, minlength=len(texts)))]
    columns += [_written((a, b), (stop_a, stop_b), groups), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def with_alignment(frame: DataFrame, tokenizer: str, model: bytes, text: str = "text", into: str = "alignment") -> DataFrame:
    """Add the alignment of two tokenizers' tokens of each text, a struct; a column of that name is replaced.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer, which reads a space and the text;
    ``model`` the bytes of a sentence-piece model, which adds that space itself.  The names of
    special tokens within a text are plain text.  ``groups`` has the tokens of both between common
    ends, as ``a1,a2|b1;a3|b2,b3``; ``links`` each pair of ids whose tokens overlap and how often;
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlaps.  A text that is
    null, empty or not given back by both tokenizers has no tokens: zeros, '' and no links.
    """
    rows = frame.drop(into)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            _, offsets = utf8(texts)
            for a, b in slices(offsets, TEXT):
                part = batch.slice(a, b - a)
                columns = [*part.columns[:-1], align(part.columns[-1], tokenizer, model)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], into])

    return frame.withColumn(spare(frame, "own"), F.col(text).cast("string")).drop(into).mapInArrow(run, StructType([*rows.schema, *StructType.fromDDL(f"`{into}` {ALIGNED}")]))


def with_pair_counts(frame: DataFrame, links: str = "links") -> DataFrame:
    """Replace ``links`` by what the whole table knows of its pairs.

    A pair's count is the number of rows that hold it.  ``n_best`` is how many of a row's links have
    the highest count of their ``a``, ties included; ``count_sum`` adds the counts of all its links.
    Both are 0 for a row without links.  Repeated rows count each time.

    Rows are stored in chunks, each with its different pairs once, so a pair that every row holds
    is one row per chunk in the joins.
    """
    spark, path = frame.sparkSession, work_path(frame.sparkSession, f"pairs-{uuid.uuid4()}")
    rest = frame.drop(links)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            for first, last in slices(offsets - offsets[0], LINKS):
                part = batch.slice(first, last - first)
                bounds = offsets[first : last + 1]
                a, b, n = (x.to_numpy()[bounds[0] : bounds[-1]].astype(np.int64) for x in lists.values.flatten())
                pair, place, rows = np.unique(a << 32 | b, return_inverse=True, return_counts=True)
                sink = pa.BufferOutputStream()
                kept = pa.RecordBatch.from_arrays(part.columns[:-1], part.schema.names[:-1])
                with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(kept)
                numbers = dump(np.diff(bounds).astype(np.int32), place.astype(np.int32), n.astype(np.int32))
                columns = [pa.array([chunk], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([numbers], pa.binary())]
                columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int64())) for x in (pair, rows)]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "rows", "links", "pair", "times"])
                chunk += 1

    schema = "chunk bigint, rows binary, links binary, pair array<bigint>, times array<bigint>"
    frame.withColumn(spare(frame, "own"), F.col(links)).drop(links).mapInArrow(packed, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    pairs = stored.select("chunk", F.posexplode(F.arrays_zip("pair", "times")).alias("place", "x")).select("chunk", "place", "x.pair", "x.times")
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    counts = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("best"))
    known = pairs.join(counts, "pair").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
    known = known.select("chunk", F.col("known.count").alias("count"), F.col("known.best").alias("best"))

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, links, count, best = (x[k] for x in batch.columns)
                rows = pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()
                size, place, n = load(links.as_py())
                count, best = (np.zeros(0, np.int64) if x.values is None else x.values.to_numpy(zero_copy_only=False).astype(np.int64) for x in (count, best))
                edge = np.append(0, np.cumsum(size))
                sums = [np.diff(np.append(0, np.cumsum(n * of[place]))[edge]) for of in (best, count)]
                for name, x in zip(("n_best", "count_sum"), sums):
                    rows = rows.append_column(name, pa.array(x, pa.int64()))
                yield from rows.to_batches()

    whole = StructType([*rest.schema, *StructType.fromDDL("n_best bigint, count_sum bigint")])
    return stored.select("chunk", "rows", "links").join(known, "chunk", "left").select("rows", "links", "count", "best").mapInArrow(unpacked, whole)
