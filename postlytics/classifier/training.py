"""Fit and evaluate a multinomial logistic regression classifier on term and metadata features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get, lit

from postlytics.classifier.features import (
    METADATA_FEATURES,
    TermOptions,
    count_terms,
    build_feature_pipeline,
    collect_vocabulary,
    checkpoint_for_training,
    prepare_model_input,
    require_input_columns,
    with_terms,
)
from postlytics.functions.keywords import CLASSES
from postlytics.operators.labelling import class_weight, with_keyword_label, with_split
from postlytics.operators.metrics import build_confusion_matrix
from postlytics.session import truncate_lineage, run_concurrently

MAX_ITERATIONS = 40
L2_STRENGTH = 0.2

# Declare the class count so the model outputs four probabilities even if a class has no examples.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline with the options and vocabulary used to train it."""

    pipeline: PipelineModel
    options: TermOptions
    vocabulary: list[Row]


class LabelledDataset:
    """Posts with a ``label`` and a ``split``, tokenized once and cached inside a ``with`` block.

    The vocabulary and model are fitted on ``train`` rows only. Class weights are computed from
    all rows, or from training rows only if ``weigh_test_rows`` is false. Evaluation results are
    grouped by the ``group_by`` columns.
    """

    def __init__(
        self,
        posts: DataFrame,
        stop_words: DataFrame,
        weigh_test_rows: bool = True,
        group_by: tuple[str, ...] = (),
    ):
        columns = ("label", "split", "terms", *METADATA_FEATURES, *group_by)
        self.rows = with_terms(prepare_model_input(posts)).select(*columns)
        self.train = self.rows.filter("split = 'train'")
        self.test = self.rows.filter("split = 'test'")
        self._stop_words = stop_words
        self._weighed = ("train", "test") if weigh_test_rows else ("train",)
        self._group_by = group_by

    @classmethod
    def by_keywords(cls, posts: DataFrame, stop_words: DataFrame) -> LabelledDataset:
        """Label prepared posts with the built-in keyword rules and hold out 20% by id.

        The keywords are also features, so metrics on this dataset measure agreement with the
        rules rather than with human annotators.
        """
        require_input_columns(posts)
        return cls(with_split(with_keyword_label(posts)), stop_words)

    def __enter__(self) -> LabelledDataset:
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    @cached_property
    def _sizes(self) -> Counter:
        label_counts = self.rows.groupBy("split", "label").count().collect()
        return Counter({(split, label): count for split, label, count in label_counts})

    @property
    def training_rows(self) -> int:
        return sum(self._sizes["train", label] for label in CLASSES)

    @property
    def term_counts(self) -> DataFrame:
        """Term counts for the training set. IDF and class weights share the cached row counts."""
        document_count = sum(
            count for (split, _), count in self._sizes.items() if split == "train"
        )
        return count_terms(self.train, self._stop_words, document_count)

    def fit(
        self, options: TermOptions = TermOptions(), candidates: DataFrame | None = None
    ) -> Classifier:
        """Fit a classifier with a vocabulary from ``term_counts`` or its subset ``candidates``."""
        if not self.training_rows:
            raise ValueError("There are no training rows to fit the classifier to")
        candidates = self.term_counts if candidates is None else candidates
        vocabulary = collect_vocabulary(candidates, options)
        feature_pipeline = build_feature_pipeline(vocabulary, options.binary_cv)
        class_counts = [
            sum(self._sizes[split, label] for split in self._weighed)
            for label in CLASSES
        ]
        weight = class_weight(
            get(lit(class_counts), "label").cast("long"), lit(sum(class_counts))
        )
        vectors = feature_pipeline.transform(
            self.train.withColumn("weight", weight)
        ).select(
            col("label").alias("label", metadata=_LABEL_METADATA), "weight", "features"
        )
        lr_model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            regParam=L2_STRENGTH,
        ).fit(checkpoint_for_training(vectors, self.training_rows))
        return Classifier(
            PipelineModel([*feature_pipeline.stages, lr_model]), options, vocabulary
        )

    def fit_each(self, param_grid: Sequence[TermOptions]) -> list[Classifier]:
        """Fit one classifier per option set concurrently, counting rows and terms only once."""
        min_doc_freq = min(options.min_df_tokens for options in param_grid)
        candidates = truncate_lineage(
            self.term_counts.filter(col("doc_freq") >= min_doc_freq)
        )
        fit = partial(self.fit, candidates=candidates)
        return run_concurrently(self.rows.sparkSession, fit, param_grid)

    def evaluate(self, classifier: Classifier) -> DataFrame:
        """Return the test set's confusion ``matrix``, materialized while the rows are cached."""
        predictions = classifier.pipeline.transform(self.test)
        return truncate_lineage(
            build_confusion_matrix(predictions, *self._group_by, pred="prediction")
        )
