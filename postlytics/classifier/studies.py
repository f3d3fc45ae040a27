"""Classifier experiments: hyperparameters, term importance, model drift and rule comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, expr, lit, unix_date, when

from postlytics.classifier.features import (
    INPUT_COLUMNS,
    TermOptions,
    prepare_model_input,
    with_terms,
)
from postlytics.classifier.store import ModelStore
from postlytics.classifier.training import Classifier, LabelledDataset
from postlytics.functions.keywords import CLASSES, OTHER, PHRASES, RULES
from postlytics.functions.times import utc_day
from postlytics.operators.labelling import (
    get_hand_labelled_posts,
    with_keyword_label,
    with_split,
)
from postlytics.operators.metrics import (
    class_metrics,
    build_confusion_matrix,
    with_overall_metrics,
)
from postlytics.operators.selection import filter_with_timestamp, top_per_group
from postlytics.session import truncate_lineage, run_concurrently
from postlytics.sources.tables import literal_table

MAX_KEYWORD_LENGTH = 30

OPTIONS_TO_COMPARE = (
    TermOptions(),
    TermOptions(binary_cv=False),
    TermOptions(vocab_size=500),
    TermOptions(min_df_tokens=50),
)


def compare_options(
    posts: DataFrame,
    stop_words: DataFrame,
    param_grid: Sequence[TermOptions] = OPTIONS_TO_COMPARE,
) -> DataFrame:
    """Evaluate one classifier per option set; ``best`` flags the first with the highest macro F1.

    Posts are labelled, tokenized and counted once for the whole grid.
    """
    with LabelledDataset.by_keywords(posts, stop_words) as dataset:

        def evaluate_trial(classifier: Classifier) -> dict:
            metrics = with_overall_metrics(dataset.evaluate(classifier)).first()
            return asdict(classifier.options) | {
                "vocabulary_terms": len(classifier.vocabulary),
                "test_rows": metrics.posts,
                "accuracy": metrics.accuracy,
                "macro_f1": metrics.macro_f1,
            }

        trials = run_concurrently(
            posts.sparkSession, evaluate_trial, dataset.fit_each(param_grid)
        )
    best_trial = max(trials, key=lambda trial: trial["macro_f1"])
    return literal_table(
        posts.sparkSession,
        (trial | {"best": trial is best_trial} for trial in trials),
        "min_df_tokens int, vocab_size int, binary_cv boolean, vocabulary_terms int,"
        " test_rows bigint, accuracy double, macro_f1 double, best boolean",
    )


def top_terms(
    spark: SparkSession, classifier: Classifier, terms_per_class: int = 20
) -> DataFrame:
    """Return the terms with the highest coefficients for each class.

    Coefficients are mean-centred across classes, since only their differences affect predictions.
    """
    coef_matrix = classifier.pipeline.stages[-1].coefficientMatrix.toArray()
    rows = []
    for class_idx, coefs in zip(
        CLASSES, (coef_matrix - coef_matrix.mean(axis=0)).tolist()
    ):
        ranked_terms = sorted(
            zip(coefs, classifier.vocabulary), key=lambda pair: (-pair[0], pair[1].term)
        )
        rows += [
            {
                "class_idx": class_idx,
                "rank": rank,
                "coefficient": coef,
                **entry.asDict(),
            }
            for rank, (coef, entry) in enumerate(
                ranked_terms[:terms_per_class], start=1
            )
        ]
    return literal_table(
        spark,
        rows,
        "class_idx int, rank int, term string, coefficient double, doc_freq bigint",
    )


def score_later_days(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Measure model drift: train on the first half of the days and evaluate on each later day."""
    dated_posts = filter_with_timestamp(posts).withColumn("day", utc_day("ts"))
    epoch_day = unix_date("day")
    daily_counts = dated_posts.groupBy(epoch_day.alias("number")).agg(
        expr("count(*) AS posts")
    )
    days = sorted(daily_counts.collect())
    training_days = days[: len(days) // 2]
    if not training_days:
        return literal_table(
            posts.sparkSession,
            [],
            "day date, train_rows bigint, test_rows bigint, correct bigint, accuracy double,"
            " macro_f1 double",
        )
    split = when(epoch_day <= training_days[-1].number, "train").otherwise("test")
    labelled = with_keyword_label(dated_posts).withColumn("split", split)
    with LabelledDataset(
        labelled, stop_words, weigh_test_rows=False, group_by=("day",)
    ) as dataset:
        confusion_matrices = dataset.evaluate(dataset.fit())
    return with_overall_metrics(confusion_matrices).selectExpr(
        "day",
        f"{sum(day.posts for day in training_days)}L AS train_rows",
        "posts AS test_rows",
        "correct",
        "accuracy",
        "macro_f1",
    )


def score_keyword_ablation(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Train without terms that match a keyword rule to measure what is learned beyond the rules."""
    term = col("term")
    term_as_tags = array("term")
    matches_rule = reduce(or_, (rule.matches(term, term_as_tags) for rule in RULES))
    with LabelledDataset.by_keywords(posts, stop_words) as dataset:
        classifier = dataset.fit(candidates=dataset.term_counts.filter(~matches_rule))
        confusion_matrix = dataset.evaluate(classifier)
    vocab_size = lit(len(classifier.vocabulary)).alias("vocabulary_terms")
    return class_metrics(confusion_matrix).select(
        "class_idx", vocab_size, "support", "predicted", "tp", "f1"
    )


def train_on_hand_labels(
    captures: DataFrame,
    hand_labels: DataFrame,
    stop_words: DataFrame,
    model_folder: str,
) -> DataFrame:
    """Train on hand labels and evaluate both the model and the keyword rules against them.

    The model is saved as ``hand_label_model``, separately from the keyword-trained model. If
    no training post has a hand label, no model is trained and ``model_f1`` is 0.
    """
    posts = truncate_lineage(
        with_split(get_hand_labelled_posts(captures, hand_labels, *INPUT_COLUMNS))
    )
    confusion_matrices = {
        split: build_confusion_matrix(
            posts.filter(col("split") == split), pred="keyword_label"
        )
        for split in ("train", "test")
    }
    with LabelledDataset(posts, stop_words) as dataset:
        if dataset.training_rows:
            classifier = dataset.fit()
            confusion_matrices["model"] = dataset.evaluate(classifier)
            ModelStore(captures.sparkSession, model_folder, "hand_label_model").save(
                classifier
            )

    tagged_matrices = (
        matrix.withColumn("scored", lit(name))
        for name, matrix in confusion_matrices.items()
    )
    return (
        class_metrics(reduce(DataFrame.union, tagged_matrices))
        .groupBy("class_idx")
        .agg(
            expr("max(support) FILTER (WHERE scored = 'train') AS train_posts"),
            expr("max(support) FILTER (WHERE scored = 'test') AS test_posts"),
            expr("max(f1) FILTER (WHERE scored = 'test') AS rules_f1"),
            expr("coalesce(max(f1) FILTER (WHERE scored = 'model'), 0) AS model_f1"),
        )
    )


def suggest_keywords(
    captures: DataFrame,
    hand_labels: DataFrame,
    stop_words: DataFrame,
    min_posts: int = 3,
    min_precision: float = 0.8,
    keywords_per_class: int = 20,
) -> DataFrame:
    """Suggest keyword rules for posts labelled ``OTHER`` by the rules but not by annotators.

    Among hand-labelled posts that match no rule, ``posts`` counts the candidate rule's matches
    and ``gained`` its true positives. As with existing rules, ``kind`` is ``text`` for a substring
    match or ``tag`` for an exact hashtag match. A candidate must occur as a whole token or hashtag
    in at least ``min_posts`` posts of the class, and words have at most ``MAX_KEYWORD_LENGTH``
    characters. Candidates that meet ``min_precision`` are ranked by ``gained``.
    """
    posts = get_hand_labelled_posts(captures, hand_labels, *INPUT_COLUMNS)
    # An alphanumeric string occurs in a text if and only if it is a substring of one of its tokens.
    substrings_expr = f"""flatten(transform(array_distinct(tokens), token -> flatten(transform(
        sequence(1, length(token) - 1), at -> transform(
            sequence(2, least({MAX_KEYWORD_LENGTH}, length(token) - at + 1)),
            width -> substr(token, at, width))))))"""
    class_counts_expr = ", ".join(
        f"struct(count_if(label = {label}) AS gained, count_if(label = {label} AND whole) AS own)"
        for label in PHRASES
    )
    candidates = (
        with_terms(prepare_model_input(posts.filter(f"keyword_label = {OTHER}")))
        .selectExpr(
            "label",
            f"""inline(array(
                ('text' AS kind, true AS whole, tokens AS matching),
                ('text' AS kind, false AS whole, array_except({substrings_expr}, tokens) AS matching),
                ('tag' AS kind, true AS whole, array_remove(hashtags_arr, '') AS matching)))""",
        )
        .selectExpr(
            "label", "kind", "whole", "explode(array_distinct(matching)) AS term"
        )
        .groupBy("kind", "term")
        .agg(expr("count(*) AS posts"), expr(f"array({class_counts_expr}) AS tallies"))
        .selectExpr(
            "kind", "term", "posts", "posexplode(tallies) AS (class_idx, tally)"
        )
        .selectExpr("*", "tally.gained", "tally.gained / posts AS precision")
        .filter((col("tally.own") >= min_posts) & (col("precision") >= min_precision))
        .join(stop_words, "term", "left_anti")
    )
    order_by = [desc("gained"), "posts", "term", "kind"]
    ranked = top_per_group(candidates, "class_idx", order_by, keywords_per_class)
    return ranked.select(
        "class_idx", "rank", "kind", "term", "gained", "posts", "precision"
    )
