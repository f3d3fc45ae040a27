"""Document key and join helpers that work regardless of a DataFrame's other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from postlytics.operators.selection import MAX_BROADCAST_IDS

FieldBuilder = Callable[[Column], dict[str, Column]]


def doc_key() -> Column:
    """Return a non-null join key that distinguishes texts with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("content")
    )


def doc_sort_key(doc: Column, *tiebreakers: Column | str) -> Column:
    """Return a sort key ordering by id (nulls last), then text hash, then ``tiebreakers``."""
    return struct(
        doc["doc_id"].isNull().alias("unnamed"), doc.alias("doc"), *tiebreakers
    )


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text for use in equality comparisons."""
    return unhex(substring(sha2(text, 256), 1, 32))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, expr: Column, build_fields: FieldBuilder
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``build_fields`` derives from it."""
    temp_col = unused_column_name(docs, "_value")
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(build_fields(col(temp_col)))
        .drop(temp_col)
    )


def join_doc_attributes(
    docs: DataFrame, attrs_df: DataFrame, build_fields: FieldBuilder
) -> DataFrame:
    """Left join ``attrs_df`` to ``docs`` and add the columns returned by ``build_fields``.

    ``build_fields`` receives the matching row as a struct, or null for unmatched documents.
    The ``doc`` column of ``attrs_df`` must contain unique ``doc_key`` values.
    """
    key_col = unused_column_name(docs, "_doc")
    attrs_col = unused_column_name(docs, "_fact")
    lookup_df = attrs_df.select(col("doc").alias(key_col), struct("*").alias(attrs_col))
    joined_df = docs.withColumn(key_col, doc_key()).join(lookup_df, key_col, "left")
    return joined_df.withColumns(build_fields(col(attrs_col))).drop(key_col, attrs_col)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``df`` has at most ``max_rows`` rows.

    Triggers a count. Row size is not checked, so use this only for narrow DataFrames.
    """
    return broadcast(df) if df.count() <= max_rows else df
