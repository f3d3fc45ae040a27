"""Queries that compute and publish the eleven standard reports over the full archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import reports
from postlytics.plans import publishing
from postlytics.queries.inputs import prepared
from postlytics.queries.shared_sql import ENGAGEMENT_TOTALS, WITH_POSTS
from postlytics.session import new_scratch_path

PUBLISH_PARAMETERS = {"top_viral_post": {"limit": reports.MAX_VIRAL_POSTS}}


def tot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prepared posts."""
    return reports.tot_rows(prepared(spark, data_dir))


TOT_ROWS_SQL = "SELECT count(*) AS tot_rows FROM raw_posts"


def top_viral_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 original posts by engagement, with text, language, device and author."""
    return reports.top_viral_post(prepared(spark, data_dir), reports.MAX_VIRAL_POSTS)


TOP_VIRAL_POST_SQL = f"""{WITH_POSTS}
SELECT root_id, coalesce(p.retweeted_status.text, text_full) AS text_full, engagement, lang,
    device_norm, created_at, p.user.name AS user_name, p.user.screen_name AS user_handle
FROM posts p WHERE root_id IS NOT NULL AND engagement IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY root_id ORDER BY engagement DESC, is_rt, id NULLS LAST, collected_at) = 1
ORDER BY engagement DESC, root_id LIMIT 50
"""


def tweets_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per UTC hour of day."""
    return reports.tweets_per_hour(prepared(spark, data_dir))


TWEETS_PER_HOUR_SQL = f"""{WITH_POSTS}
SELECT hour_of_day AS hour, count(*) AS tweets FROM posts GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most used hashtags."""
    return reports.top_hashtags(prepared(spark, data_dir))


TOP_HASHTAGS_SQL = f"""{WITH_POSTS}
SELECT hashtag, count(*) AS uses FROM tag_uses GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100
"""


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 canonical places by post count."""
    return reports.top_places(prepared(spark, data_dir))


TOP_PLACES_SQL = f"""{WITH_POSTS}
SELECT place_norm AS place, count(*) AS tweets FROM posts WHERE place_norm <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100
"""


def sensitive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by their ``possibly_sensitive`` flag."""
    return reports.sensitive_stats(prepared(spark, data_dir))


SENSITIVE_STATS_SQL = """
SELECT coalesce(possibly_sensitive, false) AS possibly_sensitive, count(*) AS tweets
FROM raw_posts GROUP BY 1 ORDER BY 2 DESC, 1
"""


def efficient_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags by average engagement among those with at least 100 uses."""
    return reports.efficient_hashtags(prepared(spark, data_dir))


EFFICIENT_HASHTAGS_SQL = f"""{WITH_POSTS}
SELECT hashtag, count(*) AS uses, {ENGAGEMENT_TOTALS} FROM tag_uses
GROUP BY 1 HAVING uses >= 100 ORDER BY avg_engagement DESC NULLS LAST, 1 LIMIT 10
"""


def geo_temporal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (place, hour of day) pairs by post count."""
    return reports.geo_temporal_hotspots(prepared(spark, data_dir))


GEO_TEMPORAL_HOTSPOTS_SQL = f"""{WITH_POSTS}
SELECT place_norm AS place, hour_of_day AS hour, count(*) AS volume,
    avg(engagement) AS avg_engagement
FROM posts WHERE place_norm <> ''
GROUP BY 1, 2 ORDER BY 3 DESC, 4 DESC NULLS LAST, 1, 2 NULLS FIRST LIMIT 100
"""


def early_vs_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posts from the archive's first two active hours with the remaining posts."""
    return reports.early_vs_late(prepared(spark, data_dir))


EARLY_VS_LATE_SQL = f"""{WITH_POSTS},
first_hours AS (SELECT DISTINCT hour_ts FROM posts WHERE ts IS NOT NULL ORDER BY 1 LIMIT 2)
SELECT CASE WHEN hour_ts IN (FROM first_hours) THEN 'early' ELSE 'late' END AS phase,
    count(*) AS tweets, {ENGAGEMENT_TOTALS}
FROM posts GROUP BY 1 ORDER BY 1
"""


def mentions_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by author verification status and presence of mentions."""
    return reports.mentions_impact(prepared(spark, data_dir))


MENTIONS_IMPACT_SQL = f"""{WITH_POSTS}
SELECT verified, has_mentions, count(*) AS volume, avg(engagement) AS avg_engagement
FROM posts GROUP BY 1, 2 ORDER BY 1, 2 DESC
"""


def top_hours_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of day with at least 20 posts, ordered by average engagement."""
    return reports.top_hours_by_engagement(prepared(spark, data_dir))


TOP_HOURS_BY_ENGAGEMENT_SQL = f"""{WITH_POSTS}
SELECT hour_of_day AS hour, count(*) AS volume, {ENGAGEMENT_TOTALS} FROM posts
GROUP BY 1 HAVING volume >= 20 ORDER BY avg_engagement DESC NULLS LAST, 1 NULLS FIRST
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven reports as JSON and return each one's row count and control total."""
    output_dir = new_scratch_path(spark, "reports")
    publishing.publish_reports(
        prepared(spark, data_dir), output_dir, PUBLISH_PARAMETERS
    )
    return publishing.read_published_totals(spark, output_dir)


PUBLISHED_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS result_rows,
        coalesce(sum({measure}), 0)::BIGINT AS total FROM ({statement})"""
    for name, measure, statement in (
        ("tot_rows", "tot_rows", TOT_ROWS_SQL),
        ("top_viral_post", "engagement", TOP_VIRAL_POST_SQL),
        ("tweets_per_hour", "tweets", TWEETS_PER_HOUR_SQL),
        ("top_hashtags", "uses", TOP_HASHTAGS_SQL),
        ("top_places", "tweets", TOP_PLACES_SQL),
        ("sensitive_stats", "tweets", SENSITIVE_STATS_SQL),
        ("efficient_hashtags", "uses", EFFICIENT_HASHTAGS_SQL),
        ("geo_temporal_hotspots", "volume", GEO_TEMPORAL_HOTSPOTS_SQL),
        ("early_vs_late", "tweets", EARLY_VS_LATE_SQL),
        ("mentions_impact", "volume", MENTIONS_IMPACT_SQL),
        ("top_hours_by_engagement", "volume", TOP_HOURS_BY_ENGAGEMENT_SQL),
    )
)
