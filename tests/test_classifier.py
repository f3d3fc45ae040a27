"""Tests for model training, persistence and scoring, using held-out accuracy and exact invariants."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from postlytics.classifier import scoring, studies
from postlytics.classifier.features import (
    TermOptions,
    prepare_model_input,
    build_stop_words,
)
from postlytics.classifier.topics import discover_topics
from postlytics.classifier.training import L2_STRENGTH, LabelledDataset
from postlytics.functions.keywords import CLASS_NAMES
from postlytics.operators.labelling import get_latest_hand_labels, with_keyword_label
from postlytics.queries import inputs, models
from postlytics.queries.labels import WITH_HAND_LABELLED_POSTS
from postlytics.sources.schemas import SCORE_REQUEST
from postlytics.sources.tables import read_table
from tests.builders import make_df, make_post, prepared, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.measuring import collect_task_metrics


def assert_counts(result, data_dir, sql):
    assert_matches_sql(result, data_dir, f"{WITH_HAND_LABELLED_POSTS} {sql}")


def assert_is_prediction(row):
    assert len(row.probabilities) == 4 and sum(row.probabilities) == pytest.approx(1)
    assert row.predicted_class_index == row.probabilities.index(max(row.probabilities))
    assert row.predicted_class_name == CLASS_NAMES[row.predicted_class_index]


def fit(spark, posts, options=TermOptions(min_df_tokens=1)):
    with LabelledDataset.by_keywords(posts, build_stop_words(spark)) as dataset:
        return dataset.fit(options)


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    """Train and save a model on the sample tables, and return the training result."""
    return models.train_classifier(spark, sample_dir)


def test_error_lists_all_missing_input_columns(spark):
    with pytest.raises(
        ValueError, match="hashtags_arr, mentions_count, verified, hour_of_day"
    ):
        prepare_model_input(spark.sql("SELECT '' AS text_full, true AS is_rt"))


def test_rejects_invalid_term_options():
    with pytest.raises(ValueError, match="vocab_size"):
        TermOptions(vocab_size=0)


def test_parallel_fits_reuse_row_and_term_counts(spark, tmp_path):
    captures = [
        make_post(id, "need water" if id % 2 else "all fine") for id in range(200)
    ]
    posts = inputs.prepared(spark, write_tables(tmp_path, raw_posts=captures))
    # Nothing is cached outside a ``with`` block, so every pass shows up as a table scan.
    dataset = LabelledDataset.by_keywords(posts, build_stop_words(spark))
    param_grid = [TermOptions(50, 2, binary_cv=False), TermOptions()]
    tasks = collect_task_metrics(spark, lambda: dataset.fit_each(param_grid))
    assert sum(task.rows_read == len(captures) for task in tasks) == 2 + len(param_grid)


def test_idf_counts_duplicate_null_and_empty_training_rows(spark):
    edge_cases = [make_post(1, "boat boat")] * 2 + [
        make_post(None, None),
        make_post(2, ""),
        make_post(3, "the"),
    ]
    posts = prepared(spark, *edge_cases, make_post(4, "boat")).selectExpr(
        "*", "if(id = 4, 'test', 'train') AS split", "int(id * 2) AS label"
    )
    counts = LabelledDataset(posts, build_stop_words(spark)).term_counts
    assert collect_rows(counts) == [("boat", 2, 4, pytest.approx(math.log(6 / 3)))]
    assert (
        collect_rows(
            LabelledDataset(posts.limit(0), build_stop_words(spark)).term_counts
        )
        == []
    )


def test_calibration_matches_reference_computed_from_scored_posts(
    spark, sample_dir, trained
):
    hand_labels = get_latest_hand_labels(inputs.hand_labels(spark, sample_dir))
    scored = (
        models.score_posts(spark, sample_dir)
        .drop("label")
        .join(hand_labels, "id")
        .collect()
    )
    expected = []
    for label in range(4):
        probs = np.array([row.probabilities[label] for row in scored])
        y_true = np.array([row.label == label for row in scored])
        for bin in range(10):
            y_pred = probs >= bin / 10
            in_bin = y_pred & ((probs < (bin + 1) / 10) | (bin == 9))
            counts = [
                int(mask.sum()) for mask in (in_bin, in_bin & y_true, y_pred, y_true)
            ]
            subsets = (probs[in_bin], y_true[in_bin], y_true[y_pred], y_pred[y_true])
            means = [
                float(subset.mean()) if len(subset) else None for subset in subsets
            ]
            bin_stats = (*counts[:2], *means[:2])
            threshold_stats = (counts[2], *means[2:])
            expected.append(
                (
                    label,
                    bin,
                    bin / 10,
                    *bin_stats,
                    *threshold_stats,
                    counts[3],
                    len(scored),
                )
            )
    assert_same_rows(
        collect_rows(models.classifier_calibration(spark, sample_dir)), expected
    )


def test_model_agrees_with_keyword_labels_on_held_out_posts(spark, sample_dir, trained):
    assert_counts(
        trained.select("label", "label_total").distinct(),
        sample_dir,
        "SELECT label, count(*) AS label_total FROM posts WHERE bucket >= 80 GROUP BY 1",
    )
    cells = trained.orderBy("label", "pred").collect()
    confusion = np.reshape([cell.n for cell in cells], (4, 4))
    f1 = 2 * confusion.diagonal() / (confusion.sum(axis=0) + confusion.sum(axis=1))
    assert cells[0].accuracy == pytest.approx(confusion.trace() / confusion.sum())
    assert cells[0].macro_f1 == pytest.approx(f1.mean())
    assert min(cells[0].accuracy, cells[0].macro_f1) >= 0.88
    saved_metrics = models.model_store(spark, sample_dir).record()["metrics"]
    assert saved_metrics["matrix"] == confusion.tolist()
    class_metrics = models.classifier_class_metrics(spark, sample_dir).collect()
    assert [row.f1 for row in class_metrics] == pytest.approx(f1)
    assert [row.tp + row.fp + row.fn + row.tn for row in class_metrics] == [
        confusion.sum()
    ] * 4


def test_fit_minimizes_weighted_l2_regularized_log_loss(spark, odd_dir):
    with LabelledDataset.by_keywords(
        inputs.prepared(spark, odd_dir), build_stop_words(spark)
    ) as dataset:
        pipeline = dataset.fit().pipeline
        rows = pipeline.transform(dataset.rows).collect()
    class_counts = np.bincount([row.label for row in rows])
    train = [row for row in rows if row.split == "train"]
    x = np.array([row.features.toArray() for row in train])
    weights = np.array(
        [math.sqrt(len(rows) / (4 * class_counts[row.label])) for row in train]
    )
    residuals = np.array(
        [row.probability.toArray() - np.eye(4)[row.label] for row in train]
    )
    residuals *= (weights / weights.sum())[:, None]
    variance = np.cov(x, rowvar=False, aweights=weights).diagonal()
    l2_gradient = (
        L2_STRENGTH * pipeline.stages[-1].coefficientMatrix.toArray() * variance
    )
    assert np.abs(residuals.T @ x + l2_gradient).max() < 1e-3
    assert np.abs(residuals.sum(axis=0)).max() < 1e-3


def test_request_predictions_mostly_match_keyword_labels(spark, sample_dir, trained):
    requests = read_table(spark, sample_dir, "score_requests").distinct()
    predictions = models.predict_requests(spark, sample_dir)
    rows = predictions.join(with_keyword_label(requests), "request_id").collect()
    assert len(rows) == requests.count()
    assert np.mean([row.predicted_class_index == row.label for row in rows]) >= 0.85


def test_prediction_ignores_text_case_and_missing_inputs_but_not_hashtag_case(
    spark, sample_dir, trained
):
    requests = [
        {"text_full": "need water", "hashtags_arr": [], "is_rt": 0.0},
        {"text_full": "NEED Water the", "hashtags_arr": [None, "FLOOD"]},
        {"text_full": "need water", "hashtags_arr": ["flood"]},
    ]
    model = models.model_store(spark, sample_dir).load()
    rows = scoring.with_prediction(
        make_df(spark, requests, SCORE_REQUEST), model
    ).collect()
    assert rows[0].probabilities == rows[1].probabilities != rows[2].probabilities
    assert rows[1].is_rt is None


def test_missed_requests_are_consistent_with_scored_posts(spark, sample_dir, trained):
    scored = models.score_posts(spark, sample_dir)
    assert_counts(
        scored.select("id", "label", "split"),
        sample_dir,
        "SELECT id, label, if(bucket < 80, 'train', 'test') AS split FROM latest",
    )
    rows = scored.collect()
    for row in rows:
        assert_is_prediction(row)
    assert (
        np.mean([r.predicted_class_index == r.label for r in rows if r.split == "test"])
        >= 0.88
    )

    captures = (
        inputs.prepared(spark, sample_dir).orderBy("collected_at").select("id", "is_rt")
    )
    is_repost = dict(collect_rows(captures))
    unlabelled = [row for row in rows if row.label == 3 and not is_repost[row.id]]
    candidates = sorted((-row.probabilities[0], row.id) for row in unlabelled)
    missed = models.missed_requests(spark, sample_dir).select(
        "rank", "id", "request_probability"
    )
    assert collect_rows(missed) == [
        (n, id, -p) for n, (p, id) in enumerate(candidates[:100], start=1)
    ]


def test_temporal_split_trains_on_earlier_days_and_scores_later_days(spark, sample_dir):
    result = models.evaluate_later_days(spark, sample_dir)
    assert_counts(
        result.select("day", "train_rows", "test_rows"),
        sample_dir,
        """, days AS (
            SELECT ts::DATE AS day, count(*) AS n,
                row_number() OVER (ORDER BY day) <= count(*) OVER () // 2 AS early
            FROM posts WHERE ts IS NOT NULL GROUP BY day)
        SELECT day, (SELECT sum(n)::BIGINT FROM days WHERE early) AS train_rows, n AS test_rows
        FROM days WHERE NOT early""",
    )
    assert result.selectExpr("sum(correct) / sum(test_rows)").first()[0] >= 0.85


def test_score_later_days_is_empty_for_single_day(spark):
    assert (
        studies.score_later_days(
            prepared(spark, make_post(1)), build_stop_words(spark)
        ).count()
        == 0
    )


def test_model_trained_on_hand_labels_outperforms_keyword_rules(
    spark, large_sample_dir
):
    result = models.train_on_hand_labels(spark, large_sample_dir)
    assert_counts(
        result.drop("model_f1"),
        large_sample_dir,
        """SELECT truth AS class_idx, count(*) FILTER (bucket < 80) AS train_posts,
            count(*) FILTER (bucket >= 80) AS test_posts,
            2 * count(*) FILTER (bucket >= 80 AND label = truth) / (test_posts +
                (SELECT count(*) FROM judged o WHERE o.bucket >= 80 AND o.label = j.truth)
            ) AS rules_f1
        FROM judged j GROUP BY truth""",
    )
    rules_f1, model_f1 = result.selectExpr("avg(rules_f1)", "avg(model_f1)").first()
    assert model_f1 >= 0.85 and model_f1 > rules_f1


def test_all_classes_score_zero_without_hand_labels(spark, empty_dir):
    scores = sorted(collect_rows(models.train_on_hand_labels(spark, empty_dir)))
    assert scores == [(class_idx, 0, 0, 0.0, 0.0) for class_idx in range(4)]


def test_training_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no training rows"):
        fit(spark, prepared(spark))


def test_discovers_synthetic_topics(spark):
    rng = random.Random(3)
    stems = ("cat", "bus", "sun", "tea", "oak")
    topic_terms = [[stem + letter for letter in "abcdef"] for stem in stems]
    noise = [f"filler{i}" for i in range(200)]
    posts = [
        make_post(
            id,
            " ".join(
                rng.sample(topic_terms[id % 5], 4) + rng.sample(noise, 2) + ["storm"]
            ),
        )
        for id in range(400)
    ]
    excluded = [make_post(500 + n, "viral goat", repost_of=1) for n in range(200)]
    excluded += [make_post(800 + n, "need rescue boat") for n in range(100)]
    rows = discover_topics(
        prepared(spark, *posts, *excluded), build_stop_words(spark), 5, 6
    ).collect()
    assert sorted(sorted(row.terms) for row in rows) == sorted(topic_terms)
    assert [row[:3] for row in rows] == [(topic, 80, 0.2) for topic in range(1, 6)]
    assert all(row.example.split()[0] in row.terms for row in rows)


def test_discovers_rare_topic_in_imbalanced_data(spark):
    rng = random.Random(4)
    sizes = {"cat": 3000, "bus": 1000, "sun": 1000, "tea": 1000, "oak": 5}
    noise = [f"filler{i}" for i in range(200)]
    texts = [
        " ".join(
            [stem + letter for letter in rng.sample("abcde", 4)] + rng.sample(noise, 1)
        )
        for stem, size in sizes.items()
        for _ in range(size)
    ]
    posts = prepared(
        spark, *(make_post(id, text) for id, text in enumerate([*texts, "", "unique"]))
    )
    rows = discover_topics(posts, build_stop_words(spark), topics=8).collect()
    actual_sizes = Counter()
    for row in rows:
        actual_sizes[row.topic and row.example[:3]] += row.posts
    # The three extra clusters form around filler words and absorb a few posts.
    assert actual_sizes == pytest.approx({**sizes, None: 2}, rel=0.03)


def test_topic_discovery_collects_fewer_bytes_than_dense_centroids(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(8000)]
    texts = [rng.sample(words, 30) for _ in range(400)]
    posts = prepared(
        spark, *(make_post(id, " ".join(text)) for id, text in enumerate(texts))
    )
    options = TermOptions(min_df_tokens=1, vocab_size=len(words))
    num_topics = 40
    tasks = collect_task_metrics(
        spark,
        lambda: discover_topics(
            posts, build_stop_words(spark), num_topics, options=options
        ).collect(),
    )
    dense_bytes = 8 * 3 * num_topics * len(set().union(*texts))
    assert sum(task.result_bytes for task in tasks) < dense_bytes


def test_topic_counts_sum_to_candidate_post_count(spark, data_dir):
    result = models.discover_other_topics(spark, data_dir)
    expected_sql = "SELECT count(*) AS posts FROM latest WHERE label = 3 AND NOT is_rt"
    assert_counts(
        result.selectExpr("coalesce(sum(posts), 0) AS posts"), data_dir, expected_sql
    )
    assert all(bool(row.terms) == bool(row.topic) for row in result.collect())
