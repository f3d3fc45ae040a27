"""Estimates from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import estimates
from postlytics.operators.preparation import prepare
from postlytics.queries.inputs import load_captures, load_labelled_posts, prepared
from postlytics.session import materialize_table

SAMPLE_ONE_IN = 10


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's exact usage count and approximate distinct author count."""
    return estimates.authors_per_hashtag(prepared(spark, data_dir))


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one author sketch per day and class; estimate daily and weekly authors from those."""
    sketches = estimates.daily_author_sketches(load_labelled_posts(spark, data_dir))
    return estimates.rolling_authors(materialize_table(sketches, "author-sketches"))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of engagement per class and post type."""
    return estimates.engagement_quantiles(load_labelled_posts(spark, data_dir))


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags that account for at least 0.5% of all uses."""
    return estimates.frequent_hashtags(prepared(spark, data_dir))


def sampled_hour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posts per hour of day from a uniform 10% sample; the first files would be biased."""
    sample = estimates.sample_stored_rows(load_captures(spark, data_dir), SAMPLE_ONE_IN)
    return estimates.estimate_hourly_posts(prepare(sample), SAMPLE_ONE_IN)
