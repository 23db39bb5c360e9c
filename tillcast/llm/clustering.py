"""Centroid clustering of whole-number vectors by a tournament of bisectors.

Between two centroids lies a plane of points that are equally near to both.  Its normal and
threshold are whole numbers, so one sign tells which centroid loses.  k - 1 such tests leave
each vector its nearest centroid; only to that one a distance is worked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import checkpoint_dir

from .text import spare

#: Components lie between -LIMIT and LIMIT, so that no sum over up to 64 of them leaves 64 bits.
LIMIT = 1 << 27

#: Vectors that are compared at once.
ROWS = 1 << 14


@dataclass(frozen=True)
class Bisectors:
    """Normals and thresholds of the planes between every two of k centroids, all whole numbers."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> Bisectors:
        square = (centroids**2).sum(1)
        return cls(centroids, 2 * (centroids - centroids[:, None]), square - square[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller of equally near ones."""
        best = np.zeros(len(vectors), np.int64)
        for k in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, k]) - self.thresholds[best, k]
            best[side > 0] = k  # on the plane the earlier centroid stays
        return best

    def distance(self, vectors: np.ndarray, best: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[best]) ** 2).sum(1)


def _parts(batches: Iterable[pa.RecordBatch], wide: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch in slices, with its last column as rows of numbers."""
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, wide).astype(np.int64)


def _totals(rows: DataFrame, planes: Bisectors) -> dict[int, tuple[int, int, list[int]]]:
    """Of each centroid's vectors: their number, the sum of their distances, and the sum of each component."""
    k, wide = planes.centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, wide + 2), np.int64)
        for _, vectors in _parts(batches, wide):
            best = planes.nearest(vectors)
            distance = planes.distance(vectors, best)
            for own in np.unique(best):
                mine = best == own
                total[own] += np.array([mine.sum(), distance[mine].sum(), *vectors[mine].sum(0)])
        own = np.flatnonzero(total[:, 0])
        size = wide + 2
        columns = np.repeat(own, size), np.tile(np.arange(size), len(own)), total[own].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["cluster", "place", "value"])

    sums = rows.mapInArrow(run, "cluster bigint, place bigint, value bigint").groupBy("cluster", "place")
    found: dict[int, dict[int, int]] = {}
    for r in sums.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():  # k times as many numbers as a vector has
        found.setdefault(r["cluster"], {})[r["place"]] = int(r["value"])
    return {c: (x[0], x[1], [x[i + 2] for i in range(wide)]) for c, x in found.items()}


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, wide: int = 64, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """Assign every vector to the nearest of k centroids that follow their vectors' means for some rounds.

    ``vector`` holds whole numbers.  Rows take no part if their key is null, or their vector is
    null, has not ``wide`` components, or has one that is null or beyond ``LIMIT``.  Centroids start
    as the vectors with the smallest SHA-256 of ``seed:key``, repeated keys in the order of their
    vectors; fewer vectors than k make fewer centroids, and an empty table gives no rows.  Each round
    moves every centroid that has vectors to their mean, each component rounded down.  Distances are
    squared; equally near centroids leave a vector to the smaller number.

    Returns the rows with ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` (sums of
    distances over the cluster and over all) and ``centroid``; those names must be free.
    """
    if wide > 64:
        raise ValueError("sums over more than 64 components may not fit 64 bits")
    checkpoint_dir(vectors.sparkSession)
    usable = F.col(key).isNotNull() & (F.size(vector) == wide) & F.forall(vector, lambda x: F.coalesce(x.between(-LIMIT, LIMIT), F.lit(False)))
    own = spare(vectors, "own")
    # The checkpoint keeps small numbers: every round reads them again, also after an executor is lost.
    rows = vectors.where(usable).withColumn(own, F.col(vector).cast("array<int>")).checkpoint()
    start = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), own).limit(k).select(own).collect()
    centroids = np.array([r[0] for r in start], np.int64).reshape(-1, wide)
    found = StructType.fromDDL("cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    schema = StructType([*rows.drop(own).schema, *found])
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    numbers = rows.select(own)
    for _ in range(rounds):
        for c, (n, _, total) in _totals(numbers, Bisectors.of(centroids)).items():
            centroids[c] = [x // n for x in total]
    planes = Bisectors.of(centroids)
    inertia = np.zeros(len(centroids), np.int64)
    for c, (_, distance, _) in _totals(numbers, planes).items():
        inertia[c] = distance

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _parts(batches, wide):
            best = planes.nearest(own)
            figures = best, planes.distance(own, best), inertia[best], np.full(len(best), inertia.sum())
            columns = [pa.array(x, kind) for x, kind in zip(figures, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            middle = pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1) * wide, pa.int32()), pa.array(planes.centroids[best].ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns, middle], schema.names)

    return rows.mapInArrow(assigned, schema)
