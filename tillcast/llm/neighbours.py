"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a vector, and
the hash is the nearest of the signed axes.  Near vectors often share an axis, in one of several
tables if not in the first.  A query also probes the axes next to its own, and every vector found
is ranked by its true inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rotations, each with a table of its own.
TABLES = 4

#: How many vectors and queries, the ones with the smallest hash of their key, the number of probes is fitted to.
SAMPLE, ASKED = 8192, 256

#: The recall that the probes reach on the sample.  In the whole table neighbours are nearer, so it is higher there.
RECALL = 0.94

#: A bucket with more vectors or queries than this is cut into parts that are compared separately.
PART = 1 << 16

#: Scores that are worked out at once, quickly and exactly.
SCORES, STEP = 1 << 18, 1 << 14


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, whose length is a power of two; lengths stay as they are."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


@dataclass(frozen=True)
class Polytope:
    """Hash tables for vectors of ``wide`` numbers, none longer than ``longest``."""

    wide: int
    longest: float
    signs: np.ndarray

    @classmethod
    def of(cls, wide: int, longest: float, seed: int = 0) -> Polytope:
        size = 1 << wide.bit_length()  # room for one more coordinate
        return cls(wide, longest, np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 3, size)))

    @property
    def buckets(self) -> int:
        return 2 * self.signs.shape[2]

    def axes(self, vectors: np.ndarray, table: int, ask: bool) -> np.ndarray:
        """How near each unit vector is to each signed axis.

        One more coordinate gives all stored vectors the same length, so that the largest inner
        product with a query is the smallest distance from it.
        """
        out = np.zeros((len(vectors), self.signs.shape[2]))
        scale = np.sqrt((vectors**2).sum(1)) if ask else np.full(len(vectors), self.longest)
        out[:, : self.wide] = vectors / scale[:, None]
        if not ask:
            out[:, self.wide] = np.sqrt(np.maximum(1 - (out[:, : self.wide] ** 2).sum(1), 0))
        for signs in self.signs[table]:
            out = hadamard(out * signs)
        return np.concatenate([out, -out], 1)


def fitted_probes(tables: Polytope, data: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray, k: int, recall: float) -> int:
    """The fewest axes per table that a query must probe to find that part of its k best vectors."""
    score = np.where(asked_ids[:, None] == ids, -np.inf, asked @ data.T)
    best = np.argsort(-score, axis=1)[:, : min(k, len(ids) - 1)]
    needed = np.full(best.shape, tables.buckets)
    for t in range(TABLES):
        own = tables.axes(data, t, False).argmax(1)
        place = np.argsort(np.argsort(-tables.axes(asked, t, True), axis=1), axis=1)
        needed = np.minimum(needed, np.take_along_axis(place, own[best], 1) + 1)
    return int(np.quantile(needed, recall, method="higher")) if needed.size else tables.buckets


def best_products(asked: np.ndarray, asked_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each query the k largest inner products with other keys, ties to the smaller key: queries, keys and scores."""
    step = max(1, SCORES // max(1, len(ids)))
    reach = np.sqrt((data**2).sum(1).max(initial=0))
    for a in range(0, len(asked), step):
        part, own = asked[a : a + step], asked_ids[a : a + step]
        score = part @ data.T
        score[own[:, None] == ids] = -np.inf
        least = np.partition(score, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(part), -np.inf)
        # The quick product may round equal vectors differently: near ties are compared by sums in a fixed order.
        least -= 1e-12 * reach * np.sqrt((part**2).sum(1))
        row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
        exact = np.empty(len(row))
        for i in range(0, len(row), STEP):
            exact[i : i + STEP] = (part[row[i : i + STEP]] * data[column[i : i + STEP]]).sum(1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield own[row[keep]], ids[column[keep]], exact[keep]


def _numbers(column: pa.Array, wide: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, wide).astype(np.float64)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, vector: str = "vector", key: str = "vec_id", recall: float = RECALL) -> DataFrame:
    """For each row where ``queries`` holds, about the k other rows with the largest inner product.

    ``vector`` is an array of doubles or floats.  Rows with a null key take no part, nor do those
    whose vector is null, zero, holds a null or non-finite number, or is not as long as most usable
    ones are (the greatest length, if several are equally common).  A query with no more than k
    other rows gets them all; rows that share a key count as one, with its best score.  Scores are exact
    and ties go to the smaller key; what is approximate is that a near vector may be missed.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    result = "query_id bigint, rank int, vec_id bigint, score double"
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("ask"))
    rows = rows.where(F.col("id").isNotNull() & finite)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sizes = rows.groupBy(F.size("vector").alias("wide")).agg(F.count("*").alias("n"), F.count_if("ask").alias("asked"), F.max(square).alias("top"))
    size = sizes.orderBy(F.desc("n"), F.desc("wide")).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    wide, few = size["wide"], size["n"] <= k + 1
    rows = rows.where(F.size("vector") == wide)
    tables = Polytope.of(wide, float(np.sqrt(size["top"])))

    def sample(part: DataFrame, n: int, of: int) -> tuple[np.ndarray, np.ndarray]:
        lot = F.pmod(F.xxhash64("id"), F.lit(max(1, of // n // 2)))  # about 2 n rows or all, wherever they lie
        found = part.where(lot == 0).orderBy(F.xxhash64("id"), "id").limit(n).select("id", "vector").collect()
        return np.array([r["id"] for r in found], np.int64), np.array([r["vector"] for r in found], np.float64).reshape(-1, wide)

    (ids, data), (asked_ids, asked) = sample(rows, SAMPLE, size["n"]), sample(rows.where("ask"), ASKED, size["asked"])
    probes = tables.buckets if few else fitted_probes(tables, data, ids, asked, asked_ids, k, recall)

    def hashed(part: np.ndarray, table: int, ask: bool) -> np.ndarray:
        """The buckets of each vector in one table: its own axis, or the axes that a query probes."""
        near = tables.axes(part, table, ask)
        own = np.argpartition(-near, probes - 1, axis=1)[:, :probes] if ask and probes < tables.buckets else None
        if own is None:
            own = np.tile(np.arange(tables.buckets), (len(part), 1)) if ask else near.argmax(1)[:, None]
        return own + table * tables.buckets

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, TABLES * tables.buckets), np.int64)
        for batch in batches:
            part, ask = _numbers(batch.column(1), wide), batch.column(2).to_numpy(zero_copy_only=False)
            for t in range(TABLES):
                for side, own in enumerate((part, part[ask])):
                    n[side] += np.bincount(hashed(own, t, bool(side)).ravel(), minlength=n.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n.shape[1])), pa.array(n[0]), pa.array(n[1])], ["bucket", "data", "asked"])

    count = rows.mapInArrow(counted, "bucket bigint, data bigint, asked bigint").groupBy("bucket").agg(F.sum("data"), F.sum("asked"))
    parts = np.ones((2, TABLES * tables.buckets), np.int64)
    for bucket, *n in count.collect():  # one row for each signed axis
        parts[:, bucket] = [max(1, -(-x // PART)) for x in n]
    cells = np.append(0, np.cumsum(parts[0] * parts[1]))

    kind = "<f4" if dict(rows.dtypes)["vector"] == "array<float>" else "<f8"

    def dealt(side: int):
        """The vectors of each cell in blocks.  A cell compares one part of a bucket's vectors with one part of its queries."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, part = batch.column(0).to_numpy(), _numbers(batch.column(1), wide)
                if side:
                    ask = batch.column(2).to_numpy(zero_copy_only=False)
                    ids, part = ids[ask], part[ask]
                for t in range(TABLES):
                    own = hashed(part, t, bool(side))
                    row, own = np.repeat(np.arange(len(part)), own.shape[1]), own.ravel()
                    mine, others = parts[side, own], parts[1 - side, own]
                    at = np.repeat(np.arange(len(row)), others)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(others) - others, others)
                    one = (ids[row] % mine)[at]
                    cell = cells[own[at]] + (one * others[at] + other if side == 0 else other * mine[at] + one)
                    order = np.argsort(cell, kind="stable")
                    cell, row = cell[order], row[at[order]]
                    first = np.flatnonzero(np.diff(cell, prepend=-1))
                    stop = np.append(first[1:], len(cell))
                    for a in range(0, len(first), 64):
                        begin = first[a : a + 64]
                        blocks = np.split(row[begin[0] : stop[a : a + 64][-1]], begin[1:] - begin[0])
                        columns = [cell[begin], [ids[x].tobytes() for x in blocks], [part[x].astype(kind).tobytes() for x in blocks]]
                        yield pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["cell", "ids", "vectors"])

        return rows.mapInArrow(run, "cell bigint, ids binary, vectors binary").groupBy("cell")

    def joined(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, data = (b"".join(side.column(c).to_pylist()) for c in ("ids", "vectors"))
        return np.frombuffer(data, kind).reshape(-1, wide).astype(np.float64), np.frombuffer(ids, np.int64)

    def solved(asked: pa.Table, data: pa.Table) -> pa.Table:
        found = list(best_products(*joined(asked), *joined(data), k)) if len(asked) and len(data) else []
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(x, y) for x, y in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = dealt(1).cogroup(dealt(0)).applyInArrow(solved, "query_id bigint, vec_id bigint, score double")
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
