"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes.

Each n-gram indicator is scaled by its log-count ratio between the classes, so the n-grams that
naive Bayes finds most discriminative are regularized least. See Wang and Manning,
"Baselines and bigrams" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, lower, make_valid_utf8

from postlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_row,
    build_list_array,
    offsets_to_row_indices,
)
from postlytics.llm.batches import sum_over_texts, make_text_udf
from postlytics.llm.logistic import LinearModel, fit_logistic
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace

NGRAM_LENGTHS = (4, 6, 8)

_BUCKET_BITS = 21
_CHUNK_BYTES = 1 << 17
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``feature_of`` maps n-gram hash buckets to feature indices (-1 if unused)."""

    feature_of: np.ndarray
    classifier: LinearModel

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        label_col: str,
        max_features: int = 4096,
        penalty: float = 3.0,
    ) -> ToxicityModel:
        """Train on the full ``text`` of all rows where ``label_col`` is 0 or 1.

        Rows are deduplicated by text and label, and class weights are balanced. Of the n-grams
        with a significant log-count ratio, the top ``max_features`` are selected. With fewer
        than two classes, all texts get the same score.
        """
        train_df = labelled.select(
            _lowercase_text(), col(label_col).cast("int").alias("label")
        )
        with Workspace(labelled.sparkSession, "toxicity") as workspace:
            train_df = workspace.table(train_df.filter("label IN (0, 1)").distinct())
            counts = sum_over_texts(
                train_df, _count_ngrams, (2, 1 << _BUCKET_BITS), _CHUNK_BYTES
            )
            selected_buckets, ratios = _select_discriminative_buckets(
                counts, max_features
            )
            feature_of = np.full(1 << _BUCKET_BITS, -1, np.int32)
            feature_of[selected_buckets] = np.arange(len(selected_buckets))
            extract = partial(_build_feature_lists, feature_of)
            features = make_text_udf(extract, "array<int>", _CHUNK_BYTES)("text")
            examples = train_df.select(
                features.alias("features"), "label", _balanced_class_weight(train_df)
            )
            return cls(
                feature_of, fit_logistic(workspace.table(examples), ratios, penalty)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Reads only ``text``, treating null as empty. Requires no shuffle.
        """
        classify = partial(_predict_probabilities, self.feature_of, self.classifier)
        score_udf = make_text_udf(classify, "double", _CHUNK_BYTES)
        scored = docs.withColumn("score", score_udf(_lowercase_text()))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _lowercase_text() -> Column:
    return lower(make_valid_utf8("text")).alias("text")


def _balanced_class_weight(df: DataFrame) -> Column:
    class_counts = dict(df.groupBy("label").count().collect())
    weights = [
        sum(class_counts.values())
        / max(len(class_counts), 1)
        / class_counts.get(label, 1)
        for label in (0, 1)
    ]
    return get(lit(weights), "label").alias("weight")


def _ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash all n-grams of each text, replacing punctuation and padding both ends with spaces."""
    code_points, offsets = texts.translated(_PUNCTUATION_AS_SPACE).characters()
    pad_width = max(NGRAM_LENGTHS) - 1
    padded = np.insert(code_points, np.repeat(offsets, 2 * pad_width), ord(" "))[
        pad_width:
    ].astype(np.uint64)
    offsets = offsets + 2 * pad_width * np.arange(len(offsets))
    hashes = np.zeros(offsets[-1], np.uint64)
    buckets = np.empty((len(hashes), len(NGRAM_LENGTHS)), np.int32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes += padded[length - 1 :][: len(hashes)]
        hashes *= GOLDEN_RATIO_64
        if length in NGRAM_LENGTHS:
            buckets[:, NGRAM_LENGTHS.index(length)] = hashes >> np.uint64(
                64 - _BUCKET_BITS
            )
    return buckets.ravel(), offsets * len(NGRAM_LENGTHS)


def _count_ngrams(total: np.ndarray, batch: pa.RecordBatch, texts: Texts) -> None:
    buckets, offsets = distinct_per_row(*_ngram_buckets(texts))
    class_offsets = np.repeat(
        batch["label"].to_numpy() << _BUCKET_BITS, np.diff(offsets)
    )
    np.add.at(total.ravel(), class_offsets + buckets, 1.0)


def _select_discriminative_buckets(
    counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets and their log-count ratios, ranked by |ratio| - 2 standard errors."""
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth in proportion to the class totals so that rare n-grams get a log ratio near zero.
    smoothed = counts[:, nonempty_buckets] + totals / totals.min()
    log_prob_clean, log_prob_toxic = np.log(smoothed / totals)
    ratios = log_prob_toxic - log_prob_clean
    std_errors = np.sqrt((1 / smoothed).sum(axis=0))
    lower_bounds = np.abs(ratios) - 2 * std_errors
    top_indices = np.argsort(-lower_bounds, kind="stable")[
        : min(limit, (lower_bounds > 0).sum())
    ]
    return nonempty_buckets[top_indices], ratios[top_indices]


def _extract_features(
    feature_of: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    buckets, offsets = _ngram_buckets(texts)
    features = feature_of.take(buckets)
    valid_indices = np.flatnonzero(features >= 0)
    features, offsets = distinct_per_row(
        features[valid_indices], np.searchsorted(valid_indices, offsets)
    )
    return offsets_to_row_indices(offsets), features


def _build_feature_lists(feature_of: np.ndarray, texts: Texts) -> pa.Array:
    row_indices, features = _extract_features(feature_of, texts)
    return build_list_array(row_indices, len(texts), pa.array(features))


def _predict_probabilities(
    feature_of: np.ndarray, classifier: LinearModel, texts: Texts
) -> pa.Array:
    return pa.array(
        classifier.probabilities(*_extract_features(feature_of, texts), len(texts))
    )
