"""Clusters and approximate neighbours against direct computations."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.llm import clustering, jobs, neighbours


def clusters(data: dict[int, list[int]], k: int, rounds: int, seed: int = 3) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """The same clustering with Python's whole numbers and every distance."""
    near = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(middles))
    middles = [data[i] for i in sorted(data, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        groups = [[] for _ in middles]
        for x in data.values():
            groups[near(x)[1]].append(x)
        middles = [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, middles)]
    return {i: near(x)[::-1] for i, x in data.items()}, middles


@pytest.mark.parametrize("size", [4, clustering.LIMIT])
def test_clusters_equal_a_search_over_all_centroids(spark, size):
    random = np.random.default_rng(size)
    data = {k: x for k, x in enumerate(random.integers(-size, size + 1, (150, 4)).tolist())}
    data |= {200 + k: [1, 1, 0, 0] for k in range(40)}
    odd = [(300, None), (301, [1, 2, 3]), (302, [1, None, 3, 4]), (303, [1, 2, 3, clustering.LIMIT + 1]), (None, [0, 0, 0, 0]), (304, [])]
    rows = spark.createDataFrame([(k, x, "a") for k, x in [*data.items(), *odd]], "vec_id long, vector array<long>, own string").repartition(5)
    want, middles = clusters(data, 6, 4)
    got = clustering.cluster(rows, k=6, rounds=4, wide=4).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(data)
    for r in got:
        assert r.vector == data[r.vec_id] and r.own == "a" and r.centroid == middles[r.cluster]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())


def test_few_vectors_make_few_clusters(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert {(r.vec_id, r.distance) for r in clustering.cluster(rows, wide=2).collect()} == {(1, 0), (2, 0)}
    none = clustering.cluster(rows.limit(0), wide=2)
    assert none.count() == 0 and "cluster_inertia" in none.columns


def test_clustered_embeddings_round_down_and_leave_out_odd_vectors(spark, scratch_dir):
    random = np.random.default_rng(4)
    vectors = {k: x for k, x in enumerate(random.normal(size=(60, 64)).astype(np.float32).tolist())}
    odd = [(100, None), (101, [1.0] * 63), (102, [math.nan] * 64), (103, [math.inf] + [0.0] * 63), (104, [None] + [0.0] * 63)]
    spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    want, middles = clusters({k: [math.floor(1024 * v) for v in x] for k, x in vectors.items()}, 8, 10)
    rows = {r.vec_id: r for r in jobs.clustered_embeddings(spark, scratch_dir).collect()}
    assert {k: (r.cluster, r.distance) for k, r in rows.items()} == want
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest() for r in rows.values())


def every_score(vectors: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    ids, data = np.array(list(vectors)), np.array(list(vectors.values()), float)
    out = {}
    for q in queries:
        score = (data * np.array(vectors[q], float)).sum(1)
        out[q] = [(int(ids[i]), score[i]) for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
    return out


def found(rows) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for r in sorted(rows.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_neighbours_are_found_and_ranked_by_their_true_score(spark, monkeypatch):
    root = os.path.join(data_root(), "sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    want = every_score(vectors, [k for k in vectors if k % 20 == 0], 20)
    for part in (neighbours.PART, 5):  # a low limit cuts every bucket into parts
        monkeypatch.setattr(neighbours, "PART", part)
        got = found(jobs.approximate_neighbours(spark, root))
        assert got.keys() == want.keys()
        hits = [len({*got[q]} & {*want[q]}) / 20 for q in want]
        assert np.mean(hits) >= 0.9
        for q, near in got.items():
            assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))


def test_vectors_of_any_length_and_equal_ones(spark):
    random = np.random.default_rng(5)
    vectors = {k: (x * 10.0 ** random.integers(-2, 3)).tolist() for k, x in enumerate(random.normal(size=(300, 10)))}
    vectors |= {1000 + k: vectors[7] for k in range(300)}
    odd = [(3000, None), (3001, [0.0] * 10), (3002, [math.nan] + [1.0] * 9), (3003, [None] * 10), (3004, []), (None, [1.0] * 10), (3005, [1.0])]
    table = spark.createDataFrame([(k, x, 1) for k, x in [*vectors.items(), *odd]], "vec_id long, vector array<double>, id int").repartition(4)
    queries = [k for k in vectors if k % 10 == 0]
    got, want = found(neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5)), every_score(vectors, queries, 5)
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in queries]) >= 0.9
    equal = [q for q in queries if q >= 1000]
    assert all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in equal if {i for i, _ in got[q]} == {i for i, _ in want[q]})


def test_few_vectors_are_all_neighbours(spark):
    rows = spark.createDataFrame([(k, [float(k), -1.0]) for k in range(4)] * 2, "vec_id long, vector array<double>")
    near = found(neighbours.nearest(rows, F.lit(True), 20))
    assert {q: sorted(i for i, _ in x) for q, x in near.items()} == {q: [i for i in range(4) if i != q] for q in range(4)}
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(rows, F.lit(False)).count() == 0
