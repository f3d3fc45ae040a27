"""Logistic regression on sparse binary features, trained with Spark ML."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from postlytics.llm.arrays import build_struct_array
from postlytics.llm.batches import Batches

_VALUES_PER_PARTITION = 1_000_000


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict each row's positive-class probability from sparse (row, feature) index pairs."""
        margins = (
            np.bincount(row_indices, self.weights[feature_indices], num_rows)
            + self.bias
        )
        return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    train_df: DataFrame, feature_scales: np.ndarray, l2_penalty: float
) -> LinearModel:
    """Fit a logistic regression model on materialized ``(features, label, weight)`` rows.

    ``features`` holds sorted, distinct indices, whose values come from ``feature_scales``.
    The objective is the summed loss plus ``l2_penalty`` times half the squared coefficients.
    With no features or only one class, the model always predicts the smoothed positive rate.
    """
    label = col("label").cast("double")
    agg_exprs = (
        F.sum("weight"),
        F.sum(col("weight") * label),
        F.sum(F.size("features")),
    )
    total_weight, positive_weight, num_values = train_df.agg(
        *map(zeroifnull, agg_exprs)
    ).first()
    if not num_values or not 0 < positive_weight < total_weight:
        return LinearModel(
            np.zeros(len(feature_scales)),
            math.log((positive_weight + 1) / (total_weight - positive_weight + 1)),
        )

    def to_sparse_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["features"]
            values = pa.ListArray.from_arrays(
                indices.offsets, feature_scales[indices.values.to_numpy()]
            )
            sparse_type = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), len(feature_scales), np.int32)
            vectors = build_struct_array(
                type=sparse_type, size=size, indices=indices, values=values
            )
            yield batch.set_column(
                0, "features", vectors.cast(to_arrow_type(VectorUDT()))
            )

    input_df = train_df.select("features", label, col("weight").cast("double"))
    schema = StructType([StructField("features", VectorUDT()), *input_df.schema[1:]])
    vectors_df = input_df.repartition(
        num_values // _VALUES_PER_PARTITION + 2
    ).mapInArrow(to_sparse_vectors, schema)
    model = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    ).fit(vectors_df)
    return LinearModel(model.coefficients.toArray() * feature_scales, model.intercept)
