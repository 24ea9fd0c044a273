"""Clustering of vectors against a version that computes every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from footprints.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def brute_force(rows, size: int, k: int, rounds: int):
    points = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    heads, table = np.array([p[1] for p in order[:k]]), np.array([p[1] for p in points])
    for turn in range(rounds + 1):
        distances = ((table[:, None] - heads) ** 2).sum(axis=2)
        label = distances.argmin(axis=1)
        for j in set(label) if turn < rounds else ():
            heads[j] = table[label == j].sum(axis=0) // (label == j).sum()
    best = distances.min(axis=1)
    return sorted((p[0], int(a), int(d), int(best[label == a].sum()), int(best.sum()), heads[a].tolist()) for p, a, d in zip(points, label, best))


def test_clusters_equal_brute_force(spark):
    random = np.random.default_rng(5)
    middles = random.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + random.normal(scale=0.3, size=8)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # a third of all vectors are one
    odd = [(2000, None), (2001, [1.0] * 7), (2002, [1.0] * 7 + [None]), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (2005, [1e30] * 8)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in [*rows, rows[3], *odd]], SCHEMA).repartition(5)
    found = centroids.cluster_vectors(table, size=8, k=12, rounds=3, pivots=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force([*rows, rows[3]], 8, 12, 3)


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [9.0, 9.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.distance, r.cluster_inertia) for r in centroids.cluster_vectors(table, size=2).collect()}
    assert found == {1: (0, 0), 2: (0, 0), None: (0, 0)}
    assert centroids.cluster_vectors(table.limit(0), size=2).count() == 0


def test_bounds_spare_distances_but_lose_none():
    random = np.random.default_rng(1)
    points, heads = random.integers(-50, 50, (500, 6)), random.integers(-50, 50, (20, 6))
    heads[7] = heads[3]  # of equal centroids the first wins
    pivots = centroids.spread_out(heads, 5)
    reach = np.sqrt(centroids.squared(points[:, None], pivots))
    label, best = centroids.nearest(points, reach, heads, pivots)
    distances = centroids.squared(points[:, None], heads)
    assert (label == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
