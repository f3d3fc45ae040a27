"""The eleven standard reports over prepared posts.

Repeated captures are not deduplicated. Each report has a total ordering, so ties at the limit
are broken deterministically, and each is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    isnull,
    length,
    struct,
)

from postlytics.functions.aggregates import (
    avg_engagement,
    engagement_final_aggs,
    engagement_partial_aggs,
    tot_engagement,
)
from postlytics.functions.posts import root_id
from postlytics.operators.selection import explode_hashtags, filter_with_place

MAX_LIMIT = 2000
MAX_VIRAL_POSTS = 50
MAX_TAG_LENGTH = 100
MAX_EARLY_HOURS = 48
MAX_THRESHOLD = 100_000


def validate_range(name: str, value: int, max_value: int) -> int:
    """Return ``value`` after validating that it is an integer from 1 to ``max_value``."""
    if not isinstance(value, int) or not 1 <= value <= max_value:
        raise ValueError(
            f"{name} must be a whole number from 1 to {max_value}, not {value!r}"
        )
    return value


def _order_and_limit(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    return df.orderBy(*order_by).limit(validate_range("limit", limit, MAX_LIMIT))


def _count(alias: str) -> Column:
    return expr(f"count(*) AS {alias}")


def tot_rows(posts: DataFrame) -> DataFrame:
    """Count the posts."""
    return posts.agg(_count("tot_rows"))


def top_viral_post(posts: DataFrame, limit: int = 1) -> DataFrame:
    """Return the top posts by engagement, grouping each original with its reposts."""
    return get_viral_posts(
        posts, posts.select(root_id().alias("root_id"), "engagement"), limit
    )


def get_top_viral_roots(roots: DataFrame, limit: int = 1) -> DataFrame:
    """Return the ``root_id`` and peak ``engagement`` of the top originals by engagement."""
    valid_roots = roots.dropna(subset=["root_id", "engagement"])
    peaks = valid_roots.groupBy("root_id").agg(F.max("engagement").alias("engagement"))
    return _order_and_limit(
        peaks,
        validate_range("limit", limit, MAX_VIRAL_POSTS),
        desc("engagement"),
        "root_id",
    )


def _tiebreak_order() -> list[Column]:
    """Return sort keys for rows tied at peak engagement: original first, then smallest id."""
    return [col("is_rt"), isnull("id"), col("id")]


def find_viral_post_files(roots: DataFrame, top_roots: DataFrame) -> DataFrame:
    """Return the ``file_name`` of the row that ``get_viral_posts`` selects for each top root.

    ``roots`` must also include each post's ``id``, ``is_rt`` and ``file_name``. A root has several
    files only if their peak-engagement rows tie on id, as with repeated captures.
    """
    sort_key = struct(*_tiebreak_order())
    return (
        roots.join(broadcast(top_roots), ["root_id", "engagement"], "left_semi")
        .groupBy("root_id", "file_name", "is_rt")
        .agg(F.min("id").alias("id"))
        .withColumn(
            "leads", sort_key == F.min(sort_key).over(Window.partitionBy("root_id"))
        )
        .filter("leads")
        .select("file_name")
    )


def get_viral_posts(posts: DataFrame, roots: DataFrame, limit: int = 1) -> DataFrame:
    """Return one representative row from ``posts`` for each of the top roots by engagement.

    ``roots`` holds each post's ``root_id`` and ``engagement``. Among a root's rows with peak
    engagement, the original is preferred, then the repost with the smallest id.
    """
    posts_with_root = posts.withColumn("root_id", root_id())
    top_roots = get_top_viral_roots(roots, limit)

    capture_time = ["collected_at"] if "collected_at" in posts.columns else []
    text = expr("coalesce(retweeted_status.text, text_full) AS text_full")
    details = expr("""struct(lang, device_norm, created_at, user.name AS user_name,
        user.screen_name AS user_handle) AS details""")
    best_row = F.min(struct(*_tiebreak_order(), *capture_time, text, details))
    # All reposts of a root may tie, and min(struct) alone would use a sort-based aggregate.
    # A single-value collect_set makes Spark use object hash aggregation, with one buffer per root.
    peak_engagement = array_max(collect_set("engagement"))
    top_posts = (
        posts_with_root.join(
            broadcast(top_roots), ["root_id", "engagement"], "left_semi"
        )
        .groupBy("root_id")
        .agg(best_row.alias("best"), peak_engagement.alias("engagement"))
        .select("root_id", "best.text_full", "engagement", "best.details.*")
    )
    return _order_and_limit(top_posts, limit, desc("engagement"), "root_id")


def tweets_per_hour(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Count posts per UTC hour of the day, grouping those without a timestamp under null."""
    hourly_counts = posts.groupBy(col("hour_of_day").alias("hour")).agg(
        _count("tweets")
    )
    return _order_and_limit(hourly_counts, limit, "hour")


def top_hashtags(posts: DataFrame, min_len: int = 1, limit: int = 100) -> DataFrame:
    """List the most used hashtags of at least ``min_len`` characters."""
    meets_min_len = length("hashtag") >= validate_range(
        "min_len", min_len, MAX_TAG_LENGTH
    )
    hashtag_counts = (
        explode_hashtags(posts)
        .filter(meets_min_len)
        .groupBy("hashtag")
        .agg(_count("uses"))
    )
    return _order_and_limit(hashtag_counts, limit, desc("uses"), "hashtag")


def top_places(posts: DataFrame, limit: int = 100) -> DataFrame:
    """List the canonical places with the most posts."""
    place_counts = filter_with_place(posts).groupBy("place").agg(_count("tweets"))
    return _order_and_limit(place_counts, limit, desc("tweets"), "place")


def sensitive_stats(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Count posts by ``possibly_sensitive``, treating null as false."""
    is_sensitive = (
        col("possibly_sensitive").eqNullSafe(True).alias("possibly_sensitive")
    )
    counts = posts.groupBy(is_sensitive).agg(_count("tweets"))
    return _order_and_limit(counts, limit, desc("tweets"), "possibly_sensitive")


def efficient_hashtags(
    posts: DataFrame, min_uses: int = 100, limit: int = 10
) -> DataFrame:
    """Rank hashtags with at least ``min_uses`` uses by the average engagement of their posts."""
    frequent_hashtags = (
        explode_hashtags(posts, "engagement")
        .groupBy("hashtag")
        .agg(_count("uses"), avg_engagement(), tot_engagement())
        .filter(col("uses") >= validate_range("min_uses", min_uses, MAX_THRESHOLD))
    )
    return _order_and_limit(frequent_hashtags, limit, desc("avg_engagement"), "hashtag")


def geo_temporal_hotspots(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Rank combinations of place and hour of the day by post volume."""
    place_hour_stats = (
        filter_with_place(posts)
        .groupBy("place", col("hour_of_day").alias("hour"))
        .agg(_count("volume"), avg_engagement())
    )
    return _order_and_limit(
        place_hour_stats, limit, desc("volume"), desc("avg_engagement"), "place", "hour"
    )


def early_vs_late(posts: DataFrame, hours: int = 2, limit: int = 100) -> DataFrame:
    """Compare the first ``hours`` active clock hours with all remaining posts.

    Posts are scanned once. All hourly totals start as late, then those of the first hours are
    subtracted from late and added to early, so no cutoff has to be computed beforehand.
    """
    hourly = posts.groupBy("hour_ts").agg(*engagement_partial_aggs())
    first_hours = hourly.orderBy(asc_nulls_last("hour_ts")).limit(
        validate_range("hours", hours, MAX_EARLY_HOURS)
    )
    base_totals = hourly.selectExpr("'late' AS phase", "tweets", "rated", "total")
    adjustments = first_hours.filter("hour_ts IS NOT NULL").selectExpr(
        "stack(2, 'early', tweets, rated, total, 'late', -tweets, -rated, -total)"
    )
    phases = (
        base_totals.union(adjustments)
        .groupBy("phase")
        .agg(*engagement_final_aggs())
        .filter("tweets > 0")
    )
    return _order_and_limit(phases, limit, "phase")


def mentions_impact(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Compare engagement by whether the author is verified and the post has mentions."""
    group_stats = posts.groupBy("verified", "has_mentions").agg(
        _count("volume"), avg_engagement()
    )
    return _order_and_limit(group_stats, limit, "verified", desc("has_mentions"))


def top_hours_by_engagement(
    posts: DataFrame, min_volume: int = 20, limit: int = 100
) -> DataFrame:
    """Rank the hours of the day with at least ``min_volume`` posts by average engagement."""
    high_volume_hours = (
        posts.groupBy(col("hour_of_day").alias("hour"))
        .agg(_count("volume"), avg_engagement(), tot_engagement())
        .filter(
            col("volume") >= validate_range("min_volume", min_volume, MAX_THRESHOLD)
        )
    )
    return _order_and_limit(high_volume_hours, limit, desc("avg_engagement"), "hour")


REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        tot_rows,
        top_viral_post,
        tweets_per_hour,
        top_hashtags,
        top_places,
        sensitive_stats,
        efficient_hashtags,
        geo_temporal_hotspots,
        early_vs_late,
        mentions_impact,
        top_hours_by_engagement,
    )
}
