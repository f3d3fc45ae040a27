"""Hashtag statistics by place, day, co-occurrence and original post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import hashtags
from postlytics.queries.inputs import prepared
from postlytics.queries.shared_sql import WITH_POSTS


def top_hashtags_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per place, with their lift over the overall share."""
    return hashtags.top_per_place(prepared(spark, data_dir))


TOP_HASHTAGS_PER_PLACE_SQL = f"""{WITH_POSTS},
counts AS (
    SELECT place_norm AS place, hashtag, count(*) AS uses FROM tag_uses WHERE place_norm <> ''
    GROUP BY 1, 2)
SELECT place, (row_number() OVER (PARTITION BY place ORDER BY uses DESC, hashtag))::INT AS rank,
    hashtag, uses, uses / sum(uses) OVER (PARTITION BY place) AS share,
    share / (sum(uses) OVER (PARTITION BY hashtag) / sum(uses) OVER ()) AS lift
FROM counts QUALIFY rank <= 5
"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by day-over-day growth."""
    return hashtags.trending(prepared(spark, data_dir))


TRENDING_HASHTAGS_SQL = f"""{WITH_POSTS},
days AS (
    SELECT ts::DATE AS day, hashtag, count(*) AS uses FROM tag_uses WHERE ts IS NOT NULL
    GROUP BY 1, 2),
changes AS (
    SELECT d.*, coalesce(b.uses, 0) AS previous_uses, d.uses - previous_uses AS growth
    FROM days d LEFT JOIN days b ON b.hashtag = d.hashtag AND b.day = d.day - 1)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY growth DESC, hashtag))::INT AS rank,
    hashtag, uses, previous_uses, growth
FROM changes WHERE growth > 0 QUALIFY rank <= 10
"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their lift."""
    return hashtags.used_together(prepared(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""{WITH_POSTS},
carried AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT nth, unnest(hashtags_arr) AS hashtag
        FROM (SELECT row_number() OVER () AS nth, hashtags_arr FROM posts))
    WHERE hashtag <> ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS carriers FROM carried)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together,
    a.carriers AS posts_a, b.carriers AS posts_b,
    count(*) * (SELECT count(DISTINCT nth) FROM carried) / (a.carriers * b.carriers) AS lift
FROM counted a JOIN counted b ON a.nth = b.nth AND a.hashtag < b.hashtag
GROUP BY 1, 2, 4, 5 HAVING together >= 3
"""


def hashtag_root_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per hashtag, counting each original post once at its peak engagement."""
    return hashtags.root_engagement(prepared(spark, data_dir))


HASHTAG_ROOT_ENGAGEMENT_SQL = f"""{WITH_POSTS}
SELECT hashtag, count(*) AS roots, avg(peak) AS avg_peak, sum(peak)::BIGINT AS tot_peak
FROM (SELECT DISTINCT root_id, hashtag FROM tag_uses)
JOIN (SELECT root_id, max(engagement) AS peak FROM posts GROUP BY 1) USING (root_id)
GROUP BY hashtag
"""
