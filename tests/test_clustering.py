"""Tests comparing k-means on sparse vectors with the MLlib implementation."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from postlytics.classifier.clustering import (
    MAX_ITERATIONS,
    fit_centroids,
    nearest_centroid,
)


def unit_vectors(spark, num_rows: int, num_copies: int):
    rng, vectors = random.Random(7), []
    for i in range(num_rows):
        terms = {*rng.sample(range(i % 6 * 5, i % 6 * 5 + 8), 3), rng.randrange(300)}
        weights = np.array([rng.uniform(1, 2) for _ in terms])
        vectors.append(
            (Vectors.sparse(300, sorted(terms), weights / np.linalg.norm(weights)),)
        )
    return (
        spark.createDataFrame(vectors * num_copies, ["features"])
        .coalesce(2)
        .checkpoint()
    )


@pytest.mark.parametrize("rows, copies", [(500, 1), (4, 3), (1, 1)])
def test_centroids_and_cluster_assignments_match_mllib(spark, rows, copies):
    vectors = unit_vectors(spark, rows, copies)
    model = KMeans(k=12, distanceMeasure="cosine", maxIter=MAX_ITERATIONS, seed=1).fit(
        vectors
    )
    centroids = fit_centroids(vectors, 12, seed=1)
    np.testing.assert_allclose(centroids, model.clusterCenters(), rtol=1e-9)
    assignments = model.transform(vectors).withColumn(
        "nearest", nearest_centroid(spark, centroids)
    )
    assert assignments.filter("nearest != prediction").isEmpty()
