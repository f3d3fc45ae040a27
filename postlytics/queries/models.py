"""Classifier training, scoring and evaluation.

``train_classifier`` saves a model, and the queries that take a ``model_folder`` load it and fail
if there is none. By default each data directory has its own model folder in the shared folder.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from postlytics.classifier import monitoring, scoring, studies, topics
from postlytics.classifier.features import TermOptions
from postlytics.classifier.store import ModelStore
from postlytics.classifier.training import LabelledDataset
from postlytics.operators.metrics import (
    class_metrics,
    explode_confusion_matrix,
    with_overall_metrics,
)
from postlytics.plans.modelling import store_scores, train_and_save
from postlytics.queries.features import WITH_TERMS
from postlytics.queries.inputs import hand_labels, prepared, stop_words
from postlytics.session import new_scratch_path, get_shared_folder
from postlytics.sources.tables import literal_table, read_table


def _load_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return prepared(spark, data_dir), stop_words(spark, data_dir)


def model_store(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> ModelStore:
    data_dir_hash = sha256(data_dir.encode()).hexdigest()
    return ModelStore(
        spark, model_folder or f"{get_shared_folder(spark)}/models-{data_dir_hash}"
    )


def train_classifier(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Train and save the classifier; return its held-out confusion matrix and overall metrics.

    The metrics measure agreement with the keyword rules, not with hand labels.
    """
    matrix = train_and_save(
        *_load_model_inputs(spark, data_dir), model_store(spark, data_dir, model_folder)
    )
    cells = explode_confusion_matrix(with_overall_metrics(matrix))
    return cells.select("label", "pred", "n", "label_total", "accuracy", "macro_f1")


def classifier_class_metrics(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Return the saved model's held-out confusion counts, precision, recall and F1 per class."""
    model = model_store(spark, data_dir, model_folder).load()
    matrix = LabelledDataset.by_keywords(*_load_model_inputs(spark, data_dir)).evaluate(
        model
    )
    return class_metrics(matrix).drop("support", "predicted")


def classifier_calibration(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Return the saved model's agreement with hand labels per class and 10% confidence bin."""
    model = model_store(spark, data_dir, model_folder).load()
    return monitoring.calibration(
        prepared(spark, data_dir), hand_labels(spark, data_dir), model
    )


def predict_requests(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Return the saved model's class and four probabilities for each prediction request."""
    model = model_store(spark, data_dir, model_folder).load()
    return scoring.score_requests(
        read_table(spark, data_dir, "score_requests"), model
    ).select(
        "request_id", "predicted_class_index", "predicted_class_name", "probabilities"
    )


def retrain_model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a model store's status when empty, with a small model, and retrained with defaults."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    statuses = [store.status()]
    with LabelledDataset.by_keywords(*_load_model_inputs(spark, data_dir)) as dataset:
        classifiers = dataset.fit_each(
            [TermOptions(50, 500, binary_cv=False), TermOptions()]
        )
    for classifier in classifiers:
        store.save(classifier)
        statuses.append(store.status())
    return literal_table(
        spark,
        ({"step": step, **status} for step, status in enumerate(statuses)),
        "step int, model_present boolean, min_df_tokens int, vocab_size int, binary_cv boolean,"
        " classes array<string>, keywords array<struct<keyword string>>, vocabulary_terms int",
    ).withColumns({name: array_size(name) for name in ("classes", "keywords")})


MODEL_STATUSES_SQL = f"""{WITH_TERMS}
SELECT step, step > 0 AS model_present, min_df_tokens, vocab_size, binary_cv, classes, keywords,
    CASE WHEN step > 0 THEN least(
        vocab_size, (SELECT count(*) FROM term_counts WHERE doc_freq >= min_df_tokens))::INT
    END AS vocabulary_terms
FROM (VALUES (0, NULL, NULL, NULL, NULL, NULL), (1, 50, 500, false, 4, 39),
             (2, 10, 5000, true, 4, 39))
    steps(step, min_df_tokens, vocab_size, binary_cv, classes, keywords)
"""


def score_posts(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Store the saved model's class and probabilities for every post, and read them back."""
    store = model_store(spark, data_dir, model_folder)
    return store_scores(
        prepared(spark, data_dir), store, new_scratch_path(spark, "scores")
    )


def missed_requests(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Return the 100 posts most likely to be requests among those that match no keyword."""
    model = model_store(spark, data_dir, model_folder).load()
    return scoring.find_missed_requests(prepared(spark, data_dir), model)


def compare_train_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out metrics across four vocabulary configurations."""
    return studies.compare_options(*_load_model_inputs(spark, data_dir))


def class_top_terms(
    spark: SparkSession, data_dir: str, model_folder: str = ""
) -> DataFrame:
    """Return the 20 highest-weighted terms for each class in the saved model."""
    return studies.top_terms(spark, model_store(spark, data_dir, model_folder).load())


def evaluate_later_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the earlier days and evaluate it on each later day."""
    return studies.score_later_days(*_load_model_inputs(spark, data_dir))


def train_without_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics of a classifier whose features exclude the labelling keywords."""
    return studies.score_keyword_ablation(*_load_model_inputs(spark, data_dir))


def train_on_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class F1 of a classifier trained on hand labels against the keyword rules."""
    return studies.train_on_hand_labels(
        prepared(spark, data_dir),
        hand_labels(spark, data_dir),
        stop_words(spark, data_dir),
        new_scratch_path(spark, "models"),
    )


def discover_other_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics among posts labelled "other", each with representative terms and an example."""
    return topics.discover_topics(
        prepared(spark, data_dir), stop_words(spark, data_dir)
    )
