"""Keyword-based and hand-assigned class labels for posts, plus training helpers."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lower, sqrt, try_divide, when

from postlytics.functions.keywords import CLASS_NAMES, CLASSES, RULES, keyword_class
from postlytics.operators.selection import (
    compute_once,
    get_latest_captures,
    prefilter_by_ids,
)
from postlytics.session import built_once
from postlytics.sources.tables import literal_table

TRAIN_PERCENT = 80


def with_keyword_label(posts: DataFrame) -> DataFrame:
    """Add ``label``, the class assigned to each prepared post by the built-in keyword rules."""
    return compute_once(_with_lower_text(posts), "label", _keyword_label_expr()).drop(
        "_lower_text"
    )


def filter_originals_by_class(posts: DataFrame, *labels: int) -> DataFrame:
    """Drop reposts, add the keyword ``label`` and keep posts whose label is in ``labels``."""
    return with_keyword_label(posts.filter("NOT is_rt")).filter(
        col("label").isin(*labels)
    )


def _with_lower_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("_lower_text", lower("text_full"))


@built_once
def _keyword_label_expr() -> Column:
    return keyword_class(col("_lower_text"), col("hashtags_arr"))


@built_once
def _matched_rules_bitmask() -> Column:
    """Return a bitmask with one bit per built-in rule, set when the rule matches."""
    text = col("_lower_text")
    tags = col("hashtags_arr")
    bits = (
        when(rule.matches(text, tags), 1 << rule_idx).otherwise(0)
        for rule_idx, rule in enumerate(RULES)
    )
    return reduce(add, bits)


def with_matched_rules(posts: DataFrame) -> DataFrame:
    """Add the ``matched`` bitmask, where bit ``n`` is set if built-in rule ``n`` matches."""
    return (
        _with_lower_text(posts)
        .withColumn("matched", _matched_rules_bitmask())
        .drop("_lower_text")
    )


def aggregate_by_matched_rule(match_counts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate rows per built-in rule in their ``matched`` bitmask. Unmatched rules get zeros.

    ``agg_exprs`` may reference the rule's ``class_idx`` and ``stronger``, the bitmask of rules
    from higher-priority classes.
    """
    catalogue = literal_table(
        match_counts.sparkSession,
        (
            {
                **rule._asdict(),
                "rule": rule_idx,
                "class_name": CLASS_NAMES[rule.class_idx],
                "stronger": (
                    1 << sum(other.class_idx < rule.class_idx for other in RULES)
                )
                - 1,
            }
            for rule_idx, rule in enumerate(RULES)
        ),
        "rule int, stronger bigint, class_idx int, class_name string, kind string, keyword string",
    )
    exploded_rules = match_counts.selectExpr(
        "*", f"explode(sequence(0, {len(RULES) - 1})) AS rule"
    )
    rule_totals = (
        exploded_rules.filter("getbit(matched, rule) = 1")
        .join(broadcast(catalogue), "rule")
        .groupBy("rule")
        .agg(*agg_exprs)
    )
    return (
        catalogue.join(broadcast(rule_totals), "rule", "left")
        .drop("rule", "stronger")
        .fillna(0)
    )


def label_catalogue(posts: DataFrame) -> DataFrame:
    """List the built-in rules with their match counts.

    ``hits`` counts all matching posts, ``won`` those that match no higher-priority class, and
    ``sole`` those that match no other rule.
    """
    return aggregate_by_matched_rule(
        with_matched_rules(posts).groupBy("matched").agg(expr("count(*) AS posts")),
        expr("sum(posts) AS hits"),
        expr("sum(if((matched & stronger) = 0, posts, 0)) AS won"),
        expr("sum(if(bit_count(matched) = 1, posts, 0)) AS sole"),
    )


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that partially corrects for class imbalance."""
    class_counts_sql = ", ".join(f"count_if(label = {label})" for label in CLASSES)
    weights = (
        labelled.selectExpr(
            f"array({class_counts_sql}) AS sizes", "count(*) AS all_rows"
        )
        .selectExpr("posexplode(sizes) AS (label, class_rows)", "all_rows")
        .withColumn("weight", class_weight(col("class_rows"), col("all_rows")))
        .drop("all_rows")
    )
    return labelled.join(broadcast(weights), "label")


def class_weight(class_count: Column, total_count: Column) -> Column:
    """Return the square root of the balanced (inverse-frequency) class weight."""
    return sqrt(try_divide(total_count, class_count * len(CLASSES)))


def with_split(posts: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` (``train`` or ``test``) from the MD5 of the id.

    Unlike a random split, this is deterministic across clusters and assigns all captures of a
    post to the same split, so training rows cannot leak into the test set.
    """
    digest = "cast(conv(left(md5(cast(id AS STRING)), 8), 16, 10) AS BIGINT)"
    bucketed = posts.withColumn(
        "bucket", expr(f"coalesce(cast({digest} % 100 AS INT), 0)")
    )
    split = when(col("bucket") < train_percent, "train").otherwise("test")
    return bucketed.withColumn("split", split)


def get_latest_hand_labels(hand_labels: DataFrame) -> DataFrame:
    """Return each post's latest valid hand label as ``id, label``. Ties go to the lowest class."""
    return (
        hand_labels.filter(col("class_idx").between(CLASSES[0], CLASSES[-1]))
        .groupBy(col("post_id").alias("id"))
        .agg(expr("max_by(class_idx, struct(labeled_at, -class_idx)) AS label"))
    )


def get_hand_labelled_posts(
    captures: DataFrame, hand_labels: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per hand-labelled post, with the hand label as ``label`` plus
    ``keyword_label`` and ``columns`` from the post's latest capture.
    """
    captures = prefilter_by_ids(captures, hand_labels.select("post_id"))
    keyword_labelled = with_keyword_label(captures).withColumnRenamed(
        "label", "keyword_label"
    )
    posts = get_latest_captures(keyword_labelled, "keyword_label", *columns)
    return posts.join(get_latest_hand_labels(hand_labels), "id")


def rule_precision(captures: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Compute the precision of each built-in rule against the hand labels.

    ``posts`` counts the hand-labelled posts a rule matches, and ``confirmed`` those whose hand
    label equals the rule's class. ``precision`` is their ratio, or null if nothing matches.
    """
    posts = get_hand_labelled_posts(captures, hand_labels, "text_full", "hashtags_arr")
    match_counts = (
        with_matched_rules(posts).groupBy("matched", "label").agg(expr("count(*) AS n"))
    )
    return aggregate_by_matched_rule(
        match_counts,
        expr("sum(n) AS posts"),
        expr("sum(if(label = class_idx, n, 0)) AS confirmed"),
    ).withColumn("precision", try_divide("confirmed", "posts"))
