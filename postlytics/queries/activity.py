"""Activity over time, by language and by posting app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import breakdowns, timelines
from postlytics.queries.inputs import load_labelled_posts, prepared
from postlytics.queries.shared_sql import ENGAGEMENT_TOTALS, WITH_POSTS


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and engagement, gap-filled for charting."""
    return timelines.hourly_timeline(prepared(spark, data_dir))


HOURLY_TIMELINE_SQL = f"""{WITH_POSTS},
hours AS (
    SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM posts)
SELECT hour_ts, epoch_ms(hour_ts) AS hour_ms, count(ts) AS tweets,
    count(*) FILTER (is_rt) AS reposts, coalesce(sum(engagement), 0)::BIGINT AS tot_engagement,
    (sum(count(ts)) OVER (ORDER BY hour_ts))::BIGINT AS running_tweets
FROM hours LEFT JOIN posts USING (hour_ts) GROUP BY hour_ts
"""


def class_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of posts across the four classes."""
    return timelines.class_timeline(load_labelled_posts(spark, data_dir))


CLASS_TIMELINE_SQL = f"""{WITH_POSTS},
slots AS (
    SELECT hour_ts, count(*) AS all_tweets, unnest([0, 1, 2, 3]) AS label
    FROM posts WHERE ts IS NOT NULL GROUP BY hour_ts)
SELECT hour_ts, label, count(ts) AS tweets, count(ts) / all_tweets AS share,
    avg(engagement) AS avg_engagement
FROM slots LEFT JOIN posts USING (hour_ts, label) GROUP BY hour_ts, label, all_tweets
"""


def language_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the share of posts matching any keyword, per language."""
    return breakdowns.language_class_mix(load_labelled_posts(spark, data_dir))


LANGUAGE_CLASS_MIX_SQL = f"""{WITH_POSTS}
SELECT lang, count(*) AS tweets, count(*) FILTER (label = 0) AS requests,
    count(*) FILTER (label = 1) AS offers, count(*) FILTER (label = 2) AS damage_reports,
    count(*) FILTER (label = 3) AS others, avg((label <> 3)::INT) AS matched_share,
    count(*) FILTER (possibly_sensitive) AS sensitive
FROM posts GROUP BY lang
"""


def device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, distinct authors, repost share and engagement per posting app."""
    return breakdowns.device_engagement(prepared(spark, data_dir))


DEVICE_ENGAGEMENT_SQL = f"""{WITH_POSTS}
SELECT device_norm, count(*) AS tweets, count(DISTINCT author) AS authors,
    avg(is_rt::INT) AS repost_share, {ENGAGEMENT_TOTALS}
FROM posts GROUP BY device_norm
"""
