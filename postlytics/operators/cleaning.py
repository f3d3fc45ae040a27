"""Prune posts to the columns and nested fields needed for analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postlytics.sources.schemas import POST, narrow

# Columns that are redundant or not used by any report.
DROPPED_COLUMNS = (
    "contributors",
    "favorited",
    "retweeted",
    "display_text_range",
    "id_str",
    "quoted_status_id_str",
    "quoted_status",
    "extended_entities",
    "in_reply_to_status_id",
    "in_reply_to_status_id_str",
    "in_reply_to_user_id_str",
)

# Fields to keep in each struct column, in their stored order.
KEPT_FIELDS = {
    "user": (
        "id",
        "name",
        "screen_name",
        "location",
        "description",
        "verified",
        "created_at",
    ),
    "retweeted_status": (
        "created_at",
        "favorite_count",
        "retweet_count",
        "id",
        "geo",
        "filter_level",
        "full_text",
        "text",
        "truncated",
        "source",
    ),
    "entities": (
        "user_mentions.id",
        "user_mentions.name",
        "user_mentions.screen_name",
        "hashtags.text",
        "symbols",
    ),
}


def prune_schema(
    schema: StructType,
    dropped_columns: Sequence[str] = DROPPED_COLUMNS,
    kept: Mapping[str, Sequence[str]] = KEPT_FIELDS,
    drop_if_empty: bool = True,
) -> StructType:
    """Return the output schema of ``prune_columns`` for the input ``schema``."""
    fields = []
    for field in schema:
        if field.name in dropped_columns:
            continue
        if field.name in kept:
            pruned = narrow(
                schema, [f"{field.name}.{path}" for path in kept[field.name]]
            )
            fields.extend(pruned if pruned or drop_if_empty else [field])
        else:
            fields.append(field)
    return StructType(fields)


def prune_columns(
    posts: DataFrame,
    dropped_columns: Sequence[str] = DROPPED_COLUMNS,
    kept: Mapping[str, Sequence[str]] = KEPT_FIELDS,
    drop_if_empty: bool = True,
) -> DataFrame:
    """Drop unused columns and prune structs to the fields listed in ``kept``.

    Missing columns and fields are ignored. A struct with none of its listed fields is dropped,
    or left unchanged if ``drop_if_empty`` is false. Null structs stay null, which downstream
    code relies on to distinguish originals from reposts.
    """
    return posts.to(prune_schema(posts.schema, dropped_columns, kept, drop_if_empty))


CLEANED_POST = prune_schema(POST)
