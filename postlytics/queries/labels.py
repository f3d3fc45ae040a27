"""Keyword labels, proposed rules, training weights and splits, and agreement with hand labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.classifier import studies
from postlytics.functions.keywords import class_name
from postlytics.operators import labelling, metrics
from postlytics.operators.word_lists import with_rule_label
from postlytics.queries.features import TERMS
from postlytics.queries.inputs import (
    load_captures,
    hand_labels,
    load_labelled_posts,
    prepared,
    stop_words,
)
from postlytics.queries.shared_sql import WITH_POSTS
from postlytics.session import truncate_lineage
from postlytics.sources.tables import read_table

RULE_MATCH_CONDITION = """CASE kind WHEN 'text' THEN contains(lower(text_full), keyword)
    ELSE list_contains(hashtags_arr, keyword) END"""


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each capture using the built-in phrases and hashtags."""
    return load_labelled_posts(spark, data_dir).select(
        "id", "label", class_name("label").alias("class_name")
    )


KEYWORD_LABEL_SQL = f"""{WITH_POSTS}
SELECT id, label, class_name FROM posts JOIN classes ON class_idx = label
"""


def label_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in rules with the number of captures each one matches."""
    return labelling.label_catalogue(prepared(spark, data_dir))


LABEL_CATALOGUE_SQL = f"""{WITH_POSTS},
caught AS (
    SELECT class_idx, kind, keyword, label, count(*) OVER (PARTITION BY nth) AS rules_matched
    FROM (SELECT *, row_number() OVER () AS nth FROM posts) JOIN rules ON {RULE_MATCH_CONDITION})
SELECT class_idx, class_name, kind, keyword, count(label) AS hits,
    count(*) FILTER (label = class_idx) AS won, count(*) FILTER (rules_matched = 1) AS sole
FROM rules JOIN classes USING (class_idx) LEFT JOIN caught USING (class_idx, kind, keyword)
GROUP BY ALL
"""


def relabel_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each capture's label under the proposed ``keyword_rules`` with its built-in label."""
    posts = with_rule_label(
        load_labelled_posts(spark, data_dir),
        read_table(spark, data_dir, "keyword_rules"),
    )
    return posts.selectExpr(
        "id", "label", "new_label", "matched_rules", "label != new_label AS changed"
    )


RELABELLED_POSTS_SQL = f"""{WITH_POSTS},
usable AS (
    SELECT DISTINCT class_idx, kind, lower(keyword) AS keyword FROM keyword_rules
    WHERE class_idx IN (0, 1, 2) AND kind IN ('text', 'tag') AND keyword <> '')
SELECT id, label, coalesce(min(class_idx), 3) AS new_label, count(kind)::INT AS matched_rules,
    label <> new_label AS changed
FROM (SELECT *, row_number() OVER () AS nth FROM posts) LEFT JOIN usable ON {RULE_MATCH_CONDITION}
GROUP BY nth, id, label
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's training weight, which is larger for rarer classes."""
    labelled_posts = truncate_lineage(
        load_labelled_posts(spark, data_dir).select("id", "label")
    )
    return labelling.with_class_weights(labelled_posts).select(
        "id", "label", "class_rows", "weight"
    )


CLASS_WEIGHTS_SQL = f"""{WITH_POSTS}
SELECT id, label, count(*) OVER (PARTITION BY label) AS class_rows,
    sqrt(count(*) OVER () / (4 * class_rows)) AS weight
FROM posts
"""


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each capture to train or test using a deterministic 80/20 split."""
    return labelling.with_split(load_captures(spark, data_dir).select("id"))


HASH_SPLIT_SQL = f"""{WITH_POSTS}
SELECT id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM posts
"""


def _keyword_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelling.get_hand_labelled_posts(
        prepared(spark, data_dir), hand_labels(spark, data_dir)
    )
    return metrics.build_confusion_matrix(posts, pred="keyword_label")


WITH_HAND_LABELLED_POSTS = f"""{WITH_POSTS},
judged AS (
    SELECT p.*, h.class_idx AS truth
    FROM hand_labels h JOIN latest p ON p.id = h.post_id WHERE h.class_idx BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY labeled_at DESC, h.class_idx) = 1),
outcomes AS (
    SELECT class_idx, class_name,
        (SELECT count(*) FROM judged WHERE truth = class_idx AND label = class_idx) AS tp,
        (SELECT count(*) FROM judged WHERE truth <> class_idx AND label = class_idx) AS fp,
        (SELECT count(*) FROM judged WHERE truth = class_idx AND label <> class_idx) AS fn,
        (SELECT count(*) FROM judged WHERE truth <> class_idx AND label <> class_idx) AS tn
    FROM classes),
scores AS (
    SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM outcomes)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4x4 confusion matrix of hand labels against keyword labels, one row per cell."""
    cells = metrics.explode_confusion_matrix(_keyword_confusion_matrix(spark, data_dir))
    return cells.select("label", "pred", "label_name", "pred_name", "n")


CONFUSION_MATRIX_SQL = f"""{WITH_HAND_LABELLED_POSTS}
SELECT t.class_idx AS label, p.class_idx AS pred, t.class_name AS label_name,
    p.class_name AS pred_name,
    (SELECT count(*) FROM judged j WHERE j.truth = t.class_idx AND j.label = p.class_idx) AS n
FROM range(16) cells(cell)
JOIN classes t ON t.class_idx = cell // 4 JOIN classes p ON p.class_idx = cell % 4
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics of the keyword rules, with hand labels as ground truth."""
    return metrics.class_metrics(_keyword_confusion_matrix(spark, data_dir)).drop(
        "support", "predicted"
    )


PER_CLASS_METRICS_SQL = f"{WITH_HAND_LABELLED_POSTS} SELECT * FROM scores"


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro F1 of the keyword rules, with hand labels as ground truth."""
    scores = metrics.with_overall_metrics(_keyword_confusion_matrix(spark, data_dir))
    return scores.select("posts", "accuracy", "macro_f1")


OVERALL_METRICS_SQL = f"""{WITH_HAND_LABELLED_POSTS}
SELECT sum(tp + fn)::BIGINT AS posts, sum(tp) / greatest(sum(tp + fn), 1) AS accuracy,
    avg(f1) AS macro_f1
FROM scores
"""


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each built-in rule's precision against hand labels, to find noisy keywords."""
    return labelling.rule_precision(
        prepared(spark, data_dir), hand_labels(spark, data_dir)
    )


RULE_PRECISION_SQL = f"""{WITH_HAND_LABELLED_POSTS}
SELECT class_idx, class_name, kind, keyword, count(id) AS posts,
    count(*) FILTER (truth = class_idx) AS confirmed, avg((truth = class_idx)::INT) AS precision
FROM rules JOIN classes USING (class_idx) LEFT JOIN judged ON {RULE_MATCH_CONDITION}
GROUP BY ALL
"""


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules for hand-labelled requests, offers and damage reports that match no rule."""
    return studies.suggest_keywords(
        prepared(spark, data_dir),
        hand_labels(spark, data_dir),
        stop_words(spark, data_dir),
    )


SUGGESTED_KEYWORDS_SQL = f"""{WITH_HAND_LABELLED_POSTS}, {TERMS},
missed AS (
    SELECT DISTINCT id, truth, d.text_full, d.hashtags_arr, tokens, ignored
    FROM judged JOIN documents d USING (id, collected_at) WHERE label = 3),
proposed AS (
    SELECT truth AS class_idx, kind, keyword
    FROM (SELECT id, truth, ignored, 'text' AS kind, unnest(tokens) AS keyword FROM missed
          UNION SELECT id, truth, ignored, 'tag', unnest(hashtags_arr) FROM missed)
    WHERE truth <> 3 AND keyword <> '' AND NOT list_contains(ignored, keyword)
        AND (kind = 'tag' OR length(keyword) <= 30)
    GROUP BY ALL HAVING count(*) >= 3),
counted AS (
    SELECT class_idx, kind, keyword AS term, count(*) FILTER (truth = class_idx) AS gained,
        count(*) AS holders
    FROM proposed JOIN missed ON {RULE_MATCH_CONDITION} GROUP BY 1, 2, 3)
SELECT class_idx, (row_number() OVER best_first)::INT AS rank, kind, term, gained,
    holders AS posts, gained / holders AS precision
FROM counted WHERE 5 * gained >= 4 * holders
WINDOW best_first AS (PARTITION BY class_idx ORDER BY gained DESC, holders, term, kind)
QUALIFY rank <= 20
"""
