"""Shared filtering, deduplication and top-k helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    explode_outer,
    isnotnull,
    row_number,
    struct,
)

MAX_BROADCAST_IDS = 2_000_000

# Column metadata marking a derived column as expensive to compute. Stores do not persist it.
EXPENSIVE_METADATA = {"costly": True}


def compute_once(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter. Spark does not do this
    for generator output, hence the single-element ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def _with_filter_column(
    posts: DataFrame, output_column: str, source_column: str
) -> DataFrame:
    """Copy a column, blocking predicate pushdown only if it has ``EXPENSIVE_METADATA``."""
    if posts.schema[source_column].metadata == EXPENSIVE_METADATA:
        return compute_once(posts, output_column, source_column)
    return posts.withColumn(output_column, col(source_column))


def filter_with_place(posts: DataFrame) -> DataFrame:
    """Keep prepared posts with a canonical place, and overwrite ``place`` with it."""
    return _with_filter_column(posts, "place", "place_norm").filter("place != ''")


def filter_with_timestamp(posts: DataFrame, time_column: str = "ts") -> DataFrame:
    """Keep prepared posts with a non-null ``time_column``; pass the column used downstream."""
    return _with_filter_column(posts, time_column, time_column).filter(
        isnotnull(time_column)
    )


def explode_hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` and ``hashtag`` for each occurrence of a non-empty hashtag."""
    return (
        posts.select(*columns, "hashtags_arr")
        .withColumn("hashtag", explode_outer("hashtags_arr"))
        .filter("hashtag != ''")
        .drop("hashtags_arr")
    )


def prefilter_by_ids(captures: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop captures that a later join on the single-column ``ids`` would discard.

    This uses a broadcast semi join. If there are too many ids to broadcast, the captures are
    returned unchanged and the later join does the filtering.
    """
    if ids.count() > MAX_BROADCAST_IDS:
        return captures
    return captures.join(broadcast(ids.toDF("id")), "id", "left_semi")


def get_latest_captures(
    captures: DataFrame, *columns: Column | str, among: DataFrame | None = None
) -> DataFrame:
    """Return ``id`` and ``columns`` from the latest capture of each non-null post id.

    Using an aggregate instead of a window reduces duplicates before the shuffle.
    ``among`` is a filtered subset of ``captures``; if given, only posts whose latest capture is
    in it are returned. The other captures contribute only ``id`` and ``collected_at``.
    """
    if among is None:
        return _deduplicate_by_id(
            _pack_captures(captures, columns), "max_by(capture, collected_at)"
        )
    capture_keys = captures.select("id", "collected_at")
    candidates = _pack_captures(among, columns).unionByName(
        capture_keys, allowMissingColumns=True
    )
    return _deduplicate_by_id(
        candidates, "max_by(capture, struct(collected_at, capture IS NOT NULL))"
    )


def get_first_captures(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from the first capture of each non-null post id."""
    return _deduplicate_by_id(
        _pack_captures(captures, columns), "min_by(capture, collected_at)"
    )


def _pack_captures(captures: DataFrame, columns: tuple[Column | str, ...]) -> DataFrame:
    return captures.select("id", "collected_at", struct(*columns).alias("capture"))


def _deduplicate_by_id(packed_captures: DataFrame, agg_expr: str) -> DataFrame:
    return (
        packed_captures.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr(f"{agg_expr} AS capture"))
        .filter("capture IS NOT NULL")
        .select("id", "capture.*")
    )


def top_per_group(
    df: DataFrame, group_by: str | list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a ``rank`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows
    per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_ranked(df: DataFrame, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, computing ``rank`` after the limit."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)
