"""Reconstruct uncaptured original posts from the copies embedded in their reposts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    max_by,
    struct,
    try_add,
    when,
)

from postlytics.functions.posts import ENGAGEMENT_COLUMNS, device_name
from postlytics.functions.times import parse_post_time
from postlytics.operators.labelling import with_keyword_label


def find_missing_originals(captures: DataFrame) -> DataFrame:
    """Return one labelled row for each reposted original missing from the raw captures.

    Each field takes its last non-null value, ordered by collection time and then repost id.
    ``reposts`` counts distinct reposts and ``first_seen`` is their earliest capture time.
    Partial aggregation reduces a viral original to one row per task before the shuffle.
    """
    reposts_by_original = captures.filter("retweeted_status.id IS NOT NULL").groupBy(
        col("retweeted_status.id").alias("original")
    )
    originals = reposts_by_original.agg(
        _last_non_null("user.id").alias("user_id"),
        _last_non_null("created_at").alias("created_at"),
        coalesce(_last_non_null("full_text"), _last_non_null("text")).alias(
            "text_full"
        ),
        _last_non_null("lang").alias("lang"),
        device_name(_last_non_null("source")).alias("device_norm"),
        try_add(*map(_last_non_null, ENGAGEMENT_COLUMNS)).alias("engagement"),
    )
    repost_stats = reposts_by_original.agg(
        expr("count(DISTINCT id) AS reposts"), expr("min(collected_at) AS first_seen")
    )
    captured_ids = captures.selectExpr("id AS original").distinct()
    missing = originals.join(captured_ids, "original", "left_anti").join(
        repost_stats, "original"
    )
    return with_keyword_label(missing.withColumn("hashtags_arr", array())).select(
        col("original").alias("id"),
        "user_id",
        parse_post_time(col("created_at")).alias("ts"),
        "text_full",
        "lang",
        "device_norm",
        "engagement",
        "label",
        "reposts",
        "first_seen",
    )


def _last_non_null(field: str) -> Column:
    value = col(f"retweeted_status.{field}")
    return max_by(value, when(value.isNotNull(), struct("collected_at", "id")))
