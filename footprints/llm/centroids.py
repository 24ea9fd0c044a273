"""Assign vectors to their nearest centroids without comparing each with all of them.

A pivot table (LAESA) is made once: the distance of every vector to a few fixed pivots. In
each round the centroids' distances to the pivots are known too, and by the triangle
inequality the difference of the two bounds the distance from vector to centroid from below.
Only centroids whose bound does not exceed the best distance so far get an exact distance,
in whole numbers, so results do not depend on how the vectors are spread.

Vectors are kept as whole numbers, ``floor(64 * x)`` for each component x. The table of
vectors and pivot distances is stored in the shared folder and read once a round; what is
shuffled and reaches Spark's driver are the sums of each cluster, a row for each centroid and
task, then one for each centroid. Centroids and pivots are broadcast, as their number is a parameter.

Defined results: a vector is used if it has exactly ``size`` components, all of them finite
and below 2**21 in size (larger ones would take a distance beyond 64 bits); others get no
row. Repeated rows are clustered like others; a NULL id never names a first centroid while
other vectors are left. With fewer vectors than centroids each vector gives one; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprints.session import store_table

SCALE = 64
LARGEST = 1 << 21  # of a component, before scaling
SLACK = 1e-9  # relative room for the rounding of square roots


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, size: int) -> DataFrame:
    """``vec_id, point``: usable vectors with their components in whole numbers."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    point = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(usable).select(F.col(vec_id).alias("vec_id"), point.alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose ids have the least hashes, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    return np.array([r["point"] for r in rows], "i8")


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those chosen before it."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(squared(points[:, None], points[chosen]).min(axis=1).argmax()))
    return points[chosen]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return np.square(a - b).sum(axis=-1)


def column_matrix(column: pa.Array, kind: str) -> np.ndarray:
    """An array column without NULLs, whose arrays have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def nearest(points: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; of equal ones the first."""
    reach = np.sqrt(squared(centroids[:, None], pivots))
    room = SLACK * (table.max(axis=1)[:, None] + reach.max(axis=1))
    bounds = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(table[:, p, None] - reach[:, p]), out=bounds)
    bounds = np.square(np.maximum(bounds - room, 0))
    label = bounds.argmin(axis=1)
    best = squared(points, centroids[label])
    for j in range(len(centroids)):
        left = np.flatnonzero((bounds[:, j] <= best) & (label != j))
        distance = squared(points[left], centroids[j])
        better = (distance < best[left]) | ((distance == best[left]) & (j < label[left]))
        label[left[better]], best[left[better]] = j, distance[better]
    return label, best


def cluster_sums(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``cluster, n, place, total``: size and component sums of every cluster that has points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), "i8"), np.zeros_like(centroids)
        for batch in batches:
            points = column_matrix(batch["point"], "i8")
            label, _ = nearest(points, column_matrix(batch["reach"], "f8"), centroids, pivots)
            for j in np.unique(label):
                counts[j] += (label == j).sum()
                sums[j] += points[label == j].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = table.mapInArrow(run, "cluster long, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    return parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))


def assign(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, best = nearest(column_matrix(batch["point"], "i8"), column_matrix(batch["reach"], "f8"), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(label.astype("i4")), pa.array(best)], names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(run, f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``reach``: the distances of each point to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = column_matrix(batch["point"], "i8")
            reach = np.stack([np.sqrt(squared(vectors, p)) for p in pivots], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(reach), pa.list_(pa.float64()))], names=["vec_id", "point", "reach"])

    return points.mapInArrow(run, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, point array<int>, reach array<double>")


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, k: int = 16, rounds: int = 3, pivots: int = 8, seed: int = 1
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: one row for each usable vector.

    In each round every vector goes to its nearest centroid, and every centroid that has
    vectors moves to the floor of their mean. ``distance`` is squared, the inertias are its
    sums over the cluster and over all vectors; ``centroid`` holds whole numbers.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, vec_id, vector, size)
    centroids = first_centroids(points, k, seed)
    kind = vectors.schema[vec_id].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    fixed = spread_out(centroids, pivots)
    table = store_table(with_pivots(points, fixed), "centroid-table")
    for _ in range(rounds):
        for row in cluster_sums(table, centroids, fixed).collect():  # k x size rows
            centroids[row["cluster"], row["place"]] = row["total"] // row["n"]
    assigned = store_table(assign(table, centroids, fixed), "centroid-clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # k rows
    total = sum(r["cluster_inertia"] for r in inertia)
    found = [(r["cluster"], r["cluster_inertia"], total, centroids[r["cluster"]].tolist()) for r in inertia]
    clusters = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
