"""K-means with cosine distance on sparse, L2-normalized ``features``.

MLlib collects every centroid as a dense vector on each iteration: k * vocabulary size values,
nearly all zero or unchanged. This module uses it only to initialize the centroids. Each
iteration then collects per-term centroid deltas from just the rows that changed cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, expr, lit, unwrap_udt

MAX_ITERATIONS = 10

# Convergence threshold: stop once no centroid moves by more than this cosine distance.
TOLERANCE = 1e-4


def fit_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Return up to ``num_clusters`` centroids, one per row. Empty clusters keep their centroid."""
    initial_model = KMeans(
        k=num_clusters, distanceMeasure="cosine", maxIter=0, seed=seed
    ).fit(vectors)
    centroids = np.array(initial_model.clusterCenters())
    weight_sums = np.zeros(centroids.shape)
    doc_counts = np.zeros(centroids.shape, np.int64)
    old_cluster = lit(-1)
    for _ in range(MAX_ITERATIONS):
        new_cluster = nearest_centroid(vectors.sparkSession, centroids)
        cluster_idx, term_idx, weight_delta, count_delta = map(
            np.asarray,
            _compute_centroid_deltas(vectors, old_cluster, new_cluster).toArrow(),
        )
        weight_sums[cluster_idx, term_idx] += weight_delta
        doc_counts[cluster_idx, term_idx] += count_delta
        # Clear the floating-point residue of terms that no longer occur in a cluster.
        weight_sums[doc_counts == 0] = 0
        has_members = doc_counts.any(axis=1)
        new_centroids = _l2_normalize(weight_sums[has_members])
        shifts = 1 - (new_centroids * _l2_normalize(centroids[has_members])).sum(axis=1)
        centroids[has_members], old_cluster = new_centroids, new_cluster
        if shifts.max() <= TOLERANCE:
            break
    return centroids


def nearest_centroid(spark: SparkSession, centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to ``features``; ties go to the lowest index."""
    shape = centroids.T.shape
    nonzero_coords = centroids.T.nonzero()
    centroids_bc = spark.sparkContext.broadcast(
        (np.array(nonzero_coords, np.int32), centroids.T[nonzero_coords])
    )
    # Sum in term order so that near ties resolve the same way as in MLlib.
    centroid_norms = np.sqrt(np.cumsum(centroids**2, axis=1)[:, -1])

    @arrow_udf("int")
    def find_nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        weights_by_term, (coords, weights) = np.zeros(shape), centroids_bc.value
        weights_by_term[tuple(coords)] = weights
        flat_indices = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        row_sizes = indices.value_lengths().to_numpy()
        row_offsets = np.cumsum(row_sizes) - row_sizes
        assignments = np.zeros(len(row_sizes), np.int32)
        for size in np.unique(row_sizes):
            row_indices = np.flatnonzero(row_sizes == size)
            dot_products = np.zeros((len(row_indices), len(centroid_norms)))
            squared_norms = np.zeros((len(row_indices), 1))
            for positions in row_offsets[row_indices] + np.arange(size)[:, None]:
                dot_products += (
                    flat_values[positions, None]
                    * weights_by_term[flat_indices[positions]]
                )
                squared_norms += flat_values[positions, None] ** 2
            assignments[row_indices] = (
                1 - dot_products / centroid_norms / np.sqrt(squared_norms)
            ).argmin(axis=1)
        return pa.array(assignments)

    vector = unwrap_udt("features")
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on it.
    return find_nearest.asNondeterministic()(vector["indices"], vector["values"])


def _compute_centroid_deltas(
    vectors: DataFrame, old_cluster: Column, new_cluster: Column
) -> DataFrame:
    """Aggregate weight and row-count deltas per centroid and term over the reassigned rows."""
    vector = unwrap_udt("features")
    entries = arrays_zip(vector["indices"], vector["values"])
    return (
        vectors.select(
            old_cluster.alias("before"), new_cluster.alias("now"), "features"
        )
        .filter("before != now")
        .select(
            entries.alias("entries"),
            expr("stack(2, before, -1, now, 1) AS (centre, sign)"),
        )
        .filter("centre >= 0")
        .selectExpr("centre", "sign", "inline(entries) AS (term, share)")
        .groupBy("centre", "term")
        .agg(expr("sum(sign * share) AS weight"), expr("sum(sign) AS rows"))
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
