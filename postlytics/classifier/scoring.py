"""Apply a fitted classifier to posts or prediction requests, in batch or streaming mode."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from postlytics.classifier.features import (
    INPUT_COLUMNS,
    prepare_model_input,
    with_terms,
)
from postlytics.classifier.training import Classifier
from postlytics.functions.keywords import OTHER, REQUEST, class_name
from postlytics.operators.labelling import (
    filter_originals_by_class,
    with_keyword_label,
    with_split,
)
from postlytics.operators.selection import get_latest_captures, top_ranked

PREDICTION_COLUMNS = ("probabilities", "predicted_class_index", "predicted_class_name")


def with_prediction(df: DataFrame, model: Classifier) -> DataFrame:
    """Add the four class ``probabilities`` and the predicted class; ties go to the lowest index.

    Null inputs are scored as empty or 0, but the input columns are returned unchanged.
    """
    backup_names = {
        name: f"_given_{name}" for name in INPUT_COLUMNS if name in df.columns
    }
    with_backups = df.withColumns(
        {backup: col(name) for name, backup in backup_names.items()}
    )
    restore_exprs = (
        f"`{backup_names.get(name, name)}` AS `{name}`" for name in df.columns
    )
    argmax_expr = "int(array_position(probabilities, array_max(probabilities))) - 1"
    return (
        model.pipeline.transform(with_terms(prepare_model_input(with_backups)))
        .withColumn("probabilities", vector_to_array(col("probability")))
        .selectExpr(*restore_exprs, "probabilities")
        .withColumn("predicted_class_index", expr(argmax_expr))
        .withColumn("predicted_class_name", class_name("predicted_class_index"))
    )


def score_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Score requests, deduplicating retries by ``request_id``."""
    return with_prediction(requests.dropDuplicates(["request_id"]), model)


def score_archive(captures: DataFrame, model: Classifier) -> DataFrame:
    """Score the latest capture of each post and include its keyword ``label`` and ``split``."""
    posts = with_split(
        with_keyword_label(get_latest_captures(captures, *INPUT_COLUMNS))
    )
    return with_prediction(posts, model).select(
        "id", "label", "split", *PREDICTION_COLUMNS
    )


def find_missed_requests(
    captures: DataFrame, model: Classifier, limit: int = 100
) -> DataFrame:
    """Rank original posts that match no keyword rule by their predicted request probability."""
    scored = with_prediction(filter_originals_by_class(captures, OTHER), model)
    probability = expr(f"probabilities[{REQUEST}] AS request_probability")
    candidates = get_latest_captures(
        captures, probability, "text_full", "place_norm", among=scored
    )
    ranked = top_ranked(candidates, [desc("request_probability"), "id"], limit)
    return ranked.select("rank", *candidates.columns)
