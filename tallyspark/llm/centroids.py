"""Clusters around centroids (k-means) in whole numbers, with distances from lookup tables.

Scaled embeddings take few different whole numbers in a dimension. For each dimension, a table
holds the squared difference between every number that occurs and every centroid; a vector's
distances are then rows taken from these tables and added up, without a multiplication per
entry. Sums are whole numbers, so the result is the same however the rows are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.vectors import blocks, matrix_sum, whole_numbers


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every vector (row of x) to every centroid. The tables cover the
    numbers that occur in x, so their size is bounded by that of x."""
    out = np.zeros((len(x), len(centroids)), np.int64)
    for column, centres in zip(x.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - centres) ** 2
        out += table[place]
    return out


def first_centroids(stored: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors of the k ids whose SHA-256 with the seed is smallest, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = stored.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: str = "1", id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id column, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    Each round puts every vector to the nearest centroid (ties: the smaller number) and moves
    each centroid to the floor of its vectors' mean; a centroid without vectors stays. cluster is
    the nearest of the final centroids and distance the squared distance to it, in scaled whole
    numbers; cluster_inertia and inertia sum the distances over the cluster and over all.

    `whole_numbers` says which vectors are left out. Fewer than k vectors give as many clusters;
    a table without any gives no rows. Repeated rows count each time. Other columns are ignored."""
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    stored = whole_numbers(vectors, dimensions, id_column, vector_column, scale)
    centroids = first_centroids(stored, k, seed)
    n = len(centroids)
    for _ in range(rounds if n else 0):

        def sums(x: np.ndarray, centroids=centroids) -> np.ndarray:
            nearest = distances(x, centroids).argmin(1)
            order = np.argsort(nearest, kind="stable")
            members = np.bincount(nearest, minlength=n)
            total = np.zeros((n, dimensions), np.int64)
            total[members > 0] = np.add.reduceat(x[order], (np.cumsum(members) - members)[members > 0])
            return np.vstack([members, total.T])

        members, *total = matrix_sum(stored, dimensions, sums, (dimensions + 1, n))
        full = members > 0
        centroids = centroids.copy()
        centroids[full] = np.array(total).T[full] // members[full, None]

    def assign(batches):
        for part, x in blocks(batches, dimensions):
            found = distances(x, centroids)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found.argmin(1), pa.int32()), pa.array(found.min(1))], ["id", "cluster", "distance"])

    assigned = stored.mapInArrow(assign, f"id {kind}, cluster int, distance long").checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    # One row for each of the k clusters.
    rows = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = assigned.join(F.broadcast(clusters), "cluster")
    return joined.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
