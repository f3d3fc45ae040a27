"""Approximate aggregations that use sketches or samples to avoid shuffling all distinct values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from postlytics.functions.times import utc_day
from postlytics.operators.selection import explode_hashtags, filter_with_timestamp

# HyperLogLog with 2**14 registers: at most 16 KB per group and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_MERGE_SALT_BUCKETS = 1000


def _with_merge_salt(df: DataFrame) -> DataFrame:
    """Add a salt to spread the merge of a hot key, since each task emits one sketch per group."""
    return df.withColumn("branch", spark_partition_id() % _MERGE_SALT_BUCKETS)


def _build_author_sketches(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    partial_sketches = (
        _with_merge_salt(df)
        .groupBy(*keys, "branch")
        .agg(
            expr("count(*) AS n"),
            hll_sketch_agg("author", HLL_LG_CONFIG_K).alias("authors"),
        )
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("n").alias(count_col), hll_union_agg("authors").alias("authors")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate an HLL sketch's cardinality. The self-union forces an order-independent estimate."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def authors_per_hashtag(posts: DataFrame) -> DataFrame:
    """Count uses and estimate distinct authors per hashtag, to tell topics from heavy posters."""
    hashtag_authors = explode_hashtags(posts, col("user.id").alias("author"))
    sketches = _build_author_sketches(hashtag_authors, "uses", "hashtag")
    return sketches.withColumn("authors", _estimate_distinct_count(col("authors")))


def daily_author_sketches(labelled: DataFrame) -> DataFrame:
    """Return ``day, label, tweets, authors``; ``authors`` is a storable, bounded-size sketch."""
    posts_with_author = labelled.selectExpr("ts", "label", "user.id AS author").filter(
        "author IS NOT NULL"
    )
    posts_with_day = filter_with_timestamp(posts_with_author).withColumn(
        "day", utc_day("ts")
    )
    return _build_author_sketches(posts_with_day, "tweets", "day", "label")


def rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate each class's distinct authors per day and per trailing week from daily sketches."""
    week_window = (
        Window.partitionBy("label").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.withColumn(
        "week", hll_union_agg("authors").over(week_window)
    ).select(
        "day",
        "label",
        "tweets",
        _estimate_distinct_count(col("authors")).alias("authors_day"),
        _estimate_distinct_count(col("week")).alias("authors_week"),
    )


def engagement_quantiles(labelled: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 engagement per class, separately for originals and reposts.

    Each estimate is an actual value from its group, with a relative rank error of at most
    ``rank_error``.
    """
    quantiles = percentile_approx(
        "engagement", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        labelled.filter("engagement IS NOT NULL")
        .groupBy("label", "is_rt")
        .agg(
            expr("count(*) AS n"),
            expr("max(engagement) AS max_engagement"),
            quantiles.alias("at"),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def frequent_hashtags(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every hashtag with at least ``min_share`` of all uses, in one pass.

    Each task builds a fixed-size frequent-items sketch, so rare tags are never shuffled,
    and the sketches are merged in two stages. The count error is below ``min_share / 10``
    of all uses, and no tag with a share below ``0.8 * min_share`` is returned.
    """
    error_margin = min_share / 10
    # The sketch's error stays below 4 / max_items_tracked of all uses.
    max_items_tracked = math.ceil(4 / error_margin)
    top_k = math.ceil(1 / (min_share - 2 * error_margin))
    partial_sketches = (
        _with_merge_salt(explode_hashtags(posts))
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(hashtag, {max_items_tracked}) AS sketch"),
            expr("count(*) AS uses"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches is an error.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(uses) AS total_uses"),
        )
        .selectExpr(f"approx_top_k_estimate(sketch, {top_k}) AS top", "total_uses")
        .selectExpr("inline(top) AS (hashtag, uses_estimate)", "total_uses")
        .filter(col("uses_estimate") >= col("total_uses") * (min_share - error_margin))
    )


def sample_stored_rows(posts: DataFrame, downsample_factor: int) -> DataFrame:
    """Sample one in ``downsample_factor`` rows. ``posts`` must be read directly from Parquet.

    Sampling hashes each row's id, file name and row index, so it is deterministic across
    clusters and exact duplicates are sampled independently.
    """
    row_hash = xxhash64("id", "_metadata.file_name", "_metadata.row_index")
    return posts.filter(pmod(row_hash, lit(downsample_factor)) == 0)


def estimate_hourly_posts(sample: DataFrame, downsample_factor: int) -> DataFrame:
    """Estimate post counts for all 24 UTC hours of the day from a sample of prepared posts."""
    sampled_hours = filter_with_timestamp(sample, "hour_of_day").selectExpr(
        "hour_of_day AS hour", "1L AS sampled"
    )
    all_hours = sample.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    return (
        sampled_hours.union(all_hours)
        .groupBy("hour")
        .agg(F.sum("sampled").alias("sampled"))
        .withColumn("tweets_estimate", col("sampled") * downsample_factor)
    )
