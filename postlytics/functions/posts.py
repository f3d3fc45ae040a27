"""Column expressions that extract attributes from a post's nested fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_add,
)

ENGAGEMENT_COLUMNS = ("favorite_count", "retweet_count")


def full_post_text() -> Column:
    """Return the untruncated text of an extended post, falling back to ``text``."""
    return coalesce("extended_tweet.full_text", "text")


def is_repost() -> Column:
    """Return true for a native repost or a manual ``RT @`` repost; never null."""
    # The id predicate is logically redundant, but lets Parquet check the struct using one field.
    has_original = (col("retweeted_status.id") > 0) | isnotnull("retweeted_status")
    return (has_original | col("text").startswith("RT @")).eqNullSafe(True)


def root_id() -> Column:
    """Return the original post's id for a repost, otherwise the post's own id."""
    return coalesce("retweeted_status.id", "id")


def engagement() -> Column:
    """Return likes plus reposts, preferring the original post's counts; null if either is null."""
    return try_add(
        *(coalesce(f"retweeted_status.{name}", name) for name in ENGAGEMENT_COLUMNS)
    )


def device_name(source: Column) -> Column:
    """Extract the client app's name from its HTML link."""
    link_text = regexp_replace(source, "<[^>]+>", "")
    return array_join(regexp_extract_all(link_text, lit(r"\S+"), 0), " ")


def hashtags() -> Column:
    """Return a non-null array of lowercased hashtags, preserving order, duplicates and nulls."""
    return transform(
        coalesce("entities.hashtags.text", array()), lambda tag: lower(tag)
    )


def mention_count() -> Column:
    return coalesce(array_size("entities.user_mentions.id"), lit(0))


def reported_location() -> Column:
    """Return the geotag, falling back to the author's profile location."""
    return coalesce("place.full_name", "place.name", "user.location")
