"""Exact top-k search by inner product as a Voronoi join.

With one more coordinate that gives all data vectors the same length, the largest inner
product is the smallest distance.  Queries gather around pivots.  From summaries (how far a
pivot's queries lie, and how near the k-th neighbour must be) follows how far from the pivot
a data vector can be and still matter; each group gets only those, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Pivots, and vectors that are compared at once: one block of each side.
PIVOTS, QUERIES, DATA = 24, 256, 1024

#: Scores that are worked out at once.
SCORES = 1 << 18


def _matrix(column: pa.Array, wide: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), wide), np.int64)
    out[np.arange(wide) < size[:, None]] = column.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From each vector, with its further coordinate, to each pivot."""
    both = np.column_stack([vectors.astype(np.float64), last])
    square = (both**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * both @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _blocks(group: np.ndarray, ids: np.ndarray, vectors: np.ndarray, size: int) -> Iterator[tuple[int, bytes, bytes]]:
    for own in range(PIVOTS):
        rows = np.flatnonzero(group == own) if group.ndim == 1 else np.flatnonzero(group[:, own])
        for a in range(0, len(rows), size):
            yield own, ids[rows[a : a + size]].tobytes(), vectors[rows[a : a + size]].tobytes()


def _best(k: int, wide: int):
    """The k best data vectors of each query within each pair of blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query, q, vec, v = (np.frombuffer(c[row].as_buffer(), np.int64) for c in batch.columns)
                q, v = q.reshape(-1, wide), v.reshape(-1, wide)
                exact = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * wide < 2**53
                step = max(1, SCORES // max(1, len(v)))  # even if all scores tie, no more pairs than that are kept at once
                for a in range(0, len(q), step):
                    yield best(query[a : a + step], q[a : a + step], vec, v, exact)

    def best(query: np.ndarray, q: np.ndarray, vec: np.ndarray, v: np.ndarray, exact: bool) -> pa.RecordBatch:
        score = (q.astype(np.float64) @ v.T.astype(np.float64)).astype(np.int64) if exact else q @ v.T
        own = query[:, None] == vec
        lowest = np.iinfo(np.int64).min
        score[own] = lowest
        least = np.partition(score, -k, axis=1)[:, -k] if k < score.shape[1] else np.full(len(score), lowest)
        row, column = np.nonzero((score >= least[:, None]) & ~own)
        order = np.lexsort((vec[column], -score[row, column], row))
        row, column = row[order], column[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[keep], column[keep]
        return pa.RecordBatch.from_arrays([pa.array(query[row]), pa.array(vec[column]), pa.array(score[row, column])], ["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: Column, k: int = 5, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """For each row where ``queries`` holds, the k other rows with the largest inner product.

    ``vector`` is an array of whole numbers.  Ties go to the smaller key; a query with fewer
    than k other rows gets them all.  Rows with a null key or vector, or a null in it, take no
    part.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    top, wide = rows.agg(F.max(square), F.max(F.size("vector"))).first()
    top, wide = top or 0.0, max(wide or 0, 1)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.zeros((PIVOTS, wide + 1))
    for k_, r in enumerate(chosen):
        pivots[k_, : len(r["vector"])] = r["vector"]
    pivots[:, -1] = np.sqrt(np.maximum(top - (pivots**2).sum(1), 0))

    def placed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        own = _matrix(batch.column(1), wide)
        ask = batch.column(2).to_numpy(zero_copy_only=False)
        last = np.sqrt(np.maximum(top - (own.astype(np.float64) ** 2).sum(1), 0))
        return batch.column(0).to_numpy(), own, ask, _distances(own, last, pivots), _distances(own[ask], np.zeros(ask.sum()), pivots)

    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far, near = np.full(PIVOTS, -1.0), np.full((k + 1, PIVOTS), np.inf)
        for batch in batches:
            _, _, _, data, asks = placed(batch)
            near = np.sort(np.concatenate([near, data]), axis=0)[: k + 1]
            np.maximum.at(far, asks.argmin(1), asks.min(1))
        pivot = np.repeat(np.arange(PIVOTS), k + 1)
        yield pa.RecordBatch.from_arrays([pa.array(pivot), pa.array(near.T.ravel()), pa.array(np.repeat(far, k + 1))], ["pivot", "near", "far"])

    sums = rows.mapInArrow(summary, "pivot bigint, near double, far double")
    order = Window.partitionBy("pivot").orderBy("near")
    sums = sums.withColumn("place", F.row_number().over(order)).groupBy("pivot").agg(F.max("far").alias("far"), F.max(F.when(F.col("place") == k + 1, F.col("near"))).alias("near"))
    reach = np.full(PIVOTS, -np.inf)
    for r in sums.collect():  # one row for each pivot
        if r["far"] >= 0:
            # A query's k-th neighbour is no farther than far + near, so no neighbour is farther from the pivot than this.
            reach[r["pivot"]] = (2 * r["far"] + r["near"]) * (1 + 1e-9) + 1e-6

    def dealt(ask: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, own, asks, data, far = placed(batch)
                blocks = _blocks(far.argmin(1), ids[asks], own[asks], QUERIES) if ask else _blocks(data <= reach, ids, own, DATA)
                blocks = list(blocks)
                if blocks:
                    kinds = pa.int32(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*blocks), kinds)], ["pivot", "ids", "vectors"])

        return rows.mapInArrow(run, "pivot int, ids binary, vectors binary")

    asks = dealt(True).select("pivot", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = asks.join(dealt(False), "pivot").select("query_ids", "queries", "ids", "vectors")
    found = pairs.mapInArrow(_best(k, wide), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
