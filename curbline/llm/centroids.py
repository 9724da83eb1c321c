"""Exact k-means over integer vectors, sped up by a LAESA pivot table.

A few vectors serve as pivots.  The distances of every vector to them are
computed once and stored beside the vectors.  By the triangle inequality, the
distances of a vector and of a centroid to the same pivot differ by no more
than the two lie apart, so the table bounds every centroid from below in each
round.  Only centroids whose bound does not exceed the best distance found get
an exact distance.  All distances are integers; bounds are rounded down.

Vectors of another length, and those with a null, non-finite or very large
component (beyond ``LARGEST``, where squared distances leave 64 bits), take no
part.  Repeated rows each count.  With fewer vectors than centroids, each vector
starts one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import read
from curbline.storage import run_folder

LARGEST = 1 << 27
PIVOTS = 8
# Share of a distance that covers the rounding errors of the square roots.
MARGIN = 1e-12


def integer_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) with each component x turned into floor(scale * x)."""
    limit = LARGEST / scale
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return embeddings.where((F.size("embedding") == size) & usable).select("vec_id", whole.alias("vector"))


def first_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors with the smallest sha256 of ``seed:vec_id``, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each as far as possible from those before."""
    chosen = points[:1]
    while 0 < len(chosen) < count:
        nearest = np.min([distances(points, p) for p in chosen], axis=0)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their squared distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _rows(batch["vector"], pivots.shape[1])
                to_pivots = np.stack([distances(found, p) for p in pivots], axis=1)
                ends = np.arange(len(found) + 1, dtype=np.int32) * len(pivots)
                yield batch.append_column("to_pivots", pa.ListArray.from_arrays(ends, to_pivots.ravel()))

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<long>")


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the squared distance to it."""
    own = np.sqrt(to_pivots)
    floor = np.zeros((len(vectors), len(centroids)))
    for k, pivot in enumerate(pivots):
        other = np.sqrt(distances(centroids, pivot))
        least = np.abs(own[:, k, None] - other) - MARGIN * (own[:, k, None] + other)
        np.maximum(floor, least, out=floor)
    floor *= floor * (1 - MARGIN)
    # Start with the most promising centroid, which rules out most of the others.
    cluster = floor.argmin(axis=1)
    best = np.einsum("ij,ij->i", vectors - centroids[cluster], vectors - centroids[cluster])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((floor[:, number] <= best) & (cluster != number))
        exact = distances(vectors[left], centroid)
        nearer = (exact < best[left]) | ((exact == best[left]) & (number < cluster[left]))
        cluster[left[nearer]], best[left[nearer]] = number, exact[nearer]
    return cluster, best


def _assigned(batches, pivots: np.ndarray, centroids: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            found = _rows(batch["vector"], pivots.shape[1])
            to_pivots = _rows(batch["to_pivots"], len(pivots))
            yield batch, found, *nearest_centroids(found, to_pivots, pivots, centroids)


def moved_centroids(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the componentwise floor of its vectors' mean; empty ones stay."""
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        total = np.zeros((len(centroids), width + 1), np.int64)
        for _, found, cluster, _ in _assigned(batches, pivots, centroids):
            for number in np.unique(cluster):
                own = found[cluster == number]
                total[number] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    parts = table.mapInArrow(add_up, "cluster long, place long, total long")
    total = np.zeros((len(centroids), width + 1), np.int64)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        total[r.cluster, r.place] = r.total
    count = total[:, width:]
    return np.where(count > 0, total[:, :width] // np.maximum(count, 1), centroids)


def nearest_assignment(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) for every vector of the pivot table."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, best in _assigned(batches, pivots, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"]
            )

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def clusters(
    spark: SparkSession, embeddings: DataFrame, size: int = 64, scale: int = 64, count: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """The assignment of every vector after ``rounds`` rounds, and the final centroids.

    The pivot table and the assignment are written to the shared checkpoint folder.
    """
    vectors = integer_vectors(embeddings, size, scale)
    centroids = first_vectors(vectors, count, seed).reshape(-1, size)
    pivots = far_apart(centroids, PIVOTS)
    path = run_folder(spark, "centroids")
    pivot_table(vectors, pivots).write.parquet(f"{path}/pivot_table")
    table = spark.read.parquet(f"{path}/pivot_table")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(table, pivots, centroids)
    nearest_assignment(table, pivots, centroids).write.parquet(f"{path}/assignment")
    return spark.read.parquet(f"{path}/assignment"), centroids


def _by_cluster(values: list, kind: str) -> Column:
    table = F.array(*map(F.lit, values)).cast(f"array<{kind}>")
    return F.get(table, F.col("cluster"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia and a digest of its centroid."""
    assigned, centroids = clusters(spark, read(spark, folder, "embeddings"))
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    return assigned.select(
        "*",
        _by_cluster([sums.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.sha2(_by_cluster(texts, "string").cast("binary"), 256).alias("centroid_sha256"),
    )
