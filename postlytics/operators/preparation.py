"""Preparation: derive the thirteen flat columns used by the reports and the classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from postlytics.functions import posts as facts
from postlytics.functions.places import canonical_place
from postlytics.functions.times import (
    HOUR,
    parse_post_time,
    period_start,
    utc_hour_of_day,
)
from postlytics.operators.cleaning import CLEANED_POST
from postlytics.operators.selection import EXPENSIVE_METADATA
from postlytics.session import built_once
from postlytics.sources.schemas import (
    BOOLEAN,
    INT,
    LONG,
    POST,
    TEXT,
    TIMESTAMP,
    narrow,
    record,
    merge_schemas,
)

DERIVED_SCHEMA = record(
    ts=TIMESTAMP,
    hour_ts=TIMESTAMP,
    hour_of_day=INT,
    text_full=TEXT,
    verified=BOOLEAN,
    is_rt=BOOLEAN,
    engagement=LONG,
    device_norm=TEXT,
    hashtags_arr=ArrayType(TEXT),
    mentions_count=INT,
    has_mentions=BOOLEAN,
    place=TEXT,
    place_norm=TEXT,
)

# The derived string column "place" replaces the geotag struct of the same name.
PREPARED_POST = StructType(
    [*(field for field in CLEANED_POST if field.name != "place"), *DERIVED_SCHEMA]
)

_SOURCE_SCHEMA = narrow(
    POST,
    (
        "created_at",
        "text",
        "source",
        "favorite_count",
        "retweet_count",
        "extended_tweet.full_text",
        "user.verified",
        "user.location",
        "retweeted_status.id",
        "retweeted_status.favorite_count",
        "retweeted_status.retweet_count",
        "entities.hashtags.text",
        "entities.user_mentions.id",
        "place.full_name",
        "place.name",
    ),
)


def prepare(posts: DataFrame) -> DataFrame:
    """Add the ``DERIVED_SCHEMA`` columns to raw or cleaned posts, batch or streaming.

    No rows are added or removed, missing fields are treated as null, and malformed values never
    fail the job. Columns that are unused downstream are never computed.
    """
    merged_schema = merge_schemas(posts.schema, _SOURCE_SCHEMA)
    if merged_schema != posts.schema:
        posts = posts.to(merged_schema)
    return posts.withColumns(_base_derived_columns()).withColumns(
        _dependent_derived_columns()
    )


@built_once
def _base_derived_columns() -> dict[str, Column]:
    return {
        "ts": _mark_expensive(parse_post_time(col("created_at"))),
        "text_full": facts.full_post_text(),
        "verified": col("user.verified").eqNullSafe(True),
        "is_rt": facts.is_repost(),
        "engagement": facts.engagement(),
        "device_norm": facts.device_name(col("source")),
        "hashtags_arr": facts.hashtags(),
        "mentions_count": facts.mention_count(),
        "place": facts.reported_location(),
    }


@built_once
def _dependent_derived_columns() -> dict[str, Column]:
    return {
        "hour_ts": _mark_expensive(period_start("ts", HOUR)),
        "hour_of_day": _mark_expensive(utc_hour_of_day("ts")),
        "has_mentions": col("mentions_count") > 0,
        "place_norm": _mark_expensive(canonical_place(col("place"))),
    }


def _mark_expensive(column: Column) -> Column:
    return column.alias("derived", metadata=EXPENSIVE_METADATA)
