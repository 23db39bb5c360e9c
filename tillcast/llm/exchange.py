"""Questions from chunks of rows to buckets of hashes, and the answers back.

Some operators need to know, for every short string of a text, where else it occurs.
One row per string would cost many times the text.  Here each chunk of documents asks
each bucket once, with packed arrays: ``chunked`` deals the rows to chunks, ``asked``
lets each chunk write its questions, ``answered`` lets each bucket see all questions put
to it, and ``told`` hands the answers to the chunks.  A string is asked for once per chunk
however often it occurs there, so a frequent one makes no bucket much larger than others.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import checkpoint_dir

from .text import table

MESSAGE = "chunk int, bucket int, payload binary"


def dump(*arrays: np.ndarray) -> bytes:
    """Compress arrays of numbers with all their first bytes first, then all second ones: high bytes are mostly alike."""
    parts = []
    for x in arrays:
        x = np.ascontiguousarray(x)
        parts.append((x.dtype, x.shape, x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes() if x.size else b""))
    return zstandard.compress(pickle.dumps(parts), 3)


def load(payload: bytes) -> tuple[np.ndarray, ...]:
    parts = pickle.loads(zstandard.decompress(payload))
    return tuple(np.frombuffer(x, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).reshape(shape) for kind, shape, x in parts)


def buckets(frame: DataFrame) -> int:
    """One bucket per shuffle partition: the session's setting grows with the data."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket of each 64-bit hash; rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))
    for batch in batches:
        chunk = batch.column(0).to_numpy()
        order = np.argsort(chunk, kind="stable")
        chunk = chunk[order]
        rows = pa.RecordBatch.from_struct_array(batch.column(1)).take(pa.array(order))
        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        packed = []
        for a, b in zip(first, [*first[1:], len(chunk)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows.slice(a, b - a))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(chunk[first], pa.int32()), pa.array(packed, pa.binary())], ["chunk", "rows"])


def chunked(frame: DataFrame, by: str) -> DataFrame:
    """The frame's rows in compressed chunks by the hash of a column, stored so that the chunks are never shuffled again."""
    checkpoint_dir(frame.sparkSession)
    chunk = F.pmod(F.xxhash64(by), F.lit(2 * buckets(frame))).cast("int")
    packed = frame.select(chunk.alias("chunk"), F.struct(*(F.col(f"`{c}`") for c in frame.columns)).alias("row"))
    return stored(packed.mapInArrow(_pack, "chunk int, rows binary"))


def stored(frame: DataFrame) -> DataFrame:
    """The frame dealt by chunk and kept in the shared checkpoint folder, without the shuffle files that led to it.

    Spark would hold those files on the executors' disks until the end of the job.  Without
    adaptive execution the checkpoint stays partitioned by chunk, so that chunks meet their
    answers without another shuffle.
    """
    conf = frame.sparkSession.conf
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.adaptive.enabled": "false"}
    before = {name: conf.get(name) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        # A frame keeps the cleanup setting it was made under, so a new one is made here.
        return frame.repartition(buckets(frame), "chunk").checkpoint()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def unpacked(chunk: pa.Table, by: str) -> pa.Table:
    """The rows of one chunk in ascending order of a column, nulls last."""
    rows = pa.concat_tables(pa.ipc.open_stream(x).read_all() for x in chunk.column("rows").to_pylist())
    return rows.sort_by([(by, "ascending")]).combine_chunks()


def _messages(chunk: int, to: Iterable[tuple[int, bytes]]) -> pa.Table:
    to = list(to)
    return pa.table(
        [pa.array([chunk] * len(to), pa.int32()), pa.array([b for b, _ in to], pa.int32()), pa.array([p for _, p in to], pa.binary())],
        ["chunk", "bucket", "payload"],
    )


def asked(packed: DataFrame, ask: Callable[..., Iterable[tuple[int, bytes]]], answers: DataFrame | None = None) -> DataFrame:
    """What each chunk asks: ``ask(chunk)``, or ``ask(chunk, answers)`` where it has answers, yields buckets and payloads."""
    if answers is None:
        return packed.groupBy("chunk").applyInArrow(lambda key, chunk: _messages(key[0].as_py(), ask(chunk)), MESSAGE)
    return told(packed, answers, lambda key, chunk, got: _messages(key[0].as_py(), ask(chunk, got)), MESSAGE)


def answered(questions: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """The answers of each bucket, which sees all the questions put to it at once."""

    def partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks = table(batches, chunk=pa.int32(), bucket=pa.int32(), payload=pa.binary())
        if len(asks):
            payloads = pa.array(answer(asks.column("payload").to_pylist()), pa.binary())
            yield from asks.set_column(2, "payload", payloads).combine_chunks().to_batches()

    return questions.repartitionById(buckets(questions), "bucket").mapInArrow(partition, MESSAGE)


def told(packed: DataFrame, answers: DataFrame, finish: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``finish(key, chunk, answers)`` for every chunk of rows and the answers to its questions."""
    return packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema)


def by_bucket(answers: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """The answers in the order in which a chunk asked: by bucket."""
    return [load(x) for x in answers.sort_by("bucket").column("payload").to_pylist()]
