"""Per-file data quality checks that detect dirty data and schema drift before reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, expr, lit, map_from_arrays

from postlytics.functions.aggregates import tot_engagement
from postlytics.functions.times import is_late_capture
from postlytics.sources.schemas import has_field

# Fields whose absence silently empties a prepared column or a report.
MONITORED_FIELDS = (
    "created_at",
    "text",
    "source",
    "extended_tweet.full_text",
    "user.verified",
    "user.location",
    "retweeted_status.id",
    "retweeted_status.text",
    "entities.hashtags",
    "entities.user_mentions",
    "entities.symbols",
    "place.full_name",
)

_QUALITY_COUNTS = (
    "tweets",
    "no_id",
    "copies",
    "recaptures",
    "no_time",
    "no_engagement",
    "no_place",
    "late",
)


def field_presence(
    posts: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Count non-null values per file for each dotted field path."""
    non_null_counts = [
        count(field if has_field(posts.schema, field) else lit(None))
        for field in fields
    ]
    counts_by_field = map_from_arrays(lit(list(fields)), array(*non_null_counts))
    return (
        posts.groupBy("file_name")
        .agg(expr("count(*) AS posts"), counts_by_field.alias("per_field"))
        .selectExpr("file_name", "posts", "explode(per_field) AS (field, filled)")
        .selectExpr("file_name", "field", "posts", "filled", "filled > 0 AS present")
    )


def control_totals(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row of totals for reconciling stages, including engagement if present."""
    engagement_aggs = [tot_engagement()] if "engagement" in posts.columns else []
    count_aggs = (expr("count(*) AS posts"), expr("count(DISTINCT id) AS distinct_ids"))
    return posts.agg(*count_aggs, *engagement_aggs, *extra_aggs)


def file_summary(posts: DataFrame) -> DataFrame:
    """Summarize prepared posts by source file."""
    return posts.groupBy("file_name").agg(
        expr("count(*) AS tweets"),
        expr("count_if(is_rt) AS reposts"),
        expr("count(ts) AS timed"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        tot_engagement(),
        expr("sum(size(hashtags_arr)) AS hashtag_uses"),
        expr("count(DISTINCT nullif(place_norm, '')) AS places"),
    )


def ingest_quality(captures: DataFrame) -> DataFrame:
    """Count notices (rows without an id), duplicates, late rows and missing values per file.

    Recaptures are computed as rows with an id minus first-capture rows, which avoids joining
    each row to its post's capture history.
    """
    per_file = captures.groupBy("file_name").agg(
        expr("count(*) AS tweets"),
        expr("count_if(id IS NULL) AS no_id"),
        expr("count(*) - count(ts) AS no_time"),
        expr("count(*) - count(engagement) AS no_engagement"),
        expr("count_if(place_norm = '') AS no_place"),
        count_if(is_late_capture()).alias("late"),
    )
    capture_counts = captures.groupBy("id", "collected_at", "file_name").agg(
        expr("count(*) AS n")
    )
    duplicate_counts = capture_counts.selectExpr(
        "file_name", "n - 1 AS copies", "if(id IS NULL, 0, n) AS recaptures"
    )
    first_capture_adjustments = (
        capture_counts.groupBy("id")
        .agg(expr("min_by(struct(file_name, n), collected_at) AS first"))
        .selectExpr("first.file_name", "if(id IS NULL, 0, -first.n) AS recaptures")
    )
    return (
        per_file.unionByName(duplicate_counts, allowMissingColumns=True)
        .unionByName(first_capture_adjustments, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*(expr(f"sum({name}) AS {name}") for name in _QUALITY_COUNTS))
    )
