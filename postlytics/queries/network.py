"""Network queries over reposts, mentions and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import accounts, reposts, threads
from postlytics.queries.inputs import prepared
from postlytics.queries.shared_sql import WITH_POSTS

WITH_MENTIONS = f"""{WITH_POSTS},
mentioned AS (
    SELECT author, label, is_rt, m.id AS account_id, m.screen_name
    FROM (SELECT author, label, is_rt, unnest(p.entities.user_mentions) AS m FROM posts p)
    WHERE m.id IS NOT NULL)"""


def root_peak_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures with peak engagement per root post, including reposts and ties."""
    return reposts.peak_rows(prepared(spark, data_dir))


ROOT_PEAK_ROWS_SQL = f"""{WITH_POSTS}
SELECT root_id, id, engagement, is_rt, count(*) OVER (PARTITION BY root_id) AS root_rows
FROM posts WHERE root_id IS NOT NULL
QUALIFY engagement = max(engagement) OVER (PARTITION BY root_id)
"""


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade size and timing for each reposted original."""
    return reposts.cascades(prepared(spark, data_dir))


RETWEET_CASCADES_SQL = f"""{WITH_POSTS}
SELECT reposted_id AS root_id, count(*) AS reposts, count(DISTINCT author) AS reposters,
    min(ts) AS first_ts, list(ts ORDER BY ts NULLS LAST)[(count(ts) + 1) // 2] AS half_ts,
    max(ts) AS last_ts, max(engagement) AS peak_engagement,
    reposted_id IN (SELECT id FROM latest) AS original_seen
FROM latest WHERE reposted_id IS NOT NULL GROUP BY reposted_id
"""


def top_mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most mentioned accounts, with their mention counts in requests."""
    return accounts.top_mentioned(prepared(spark, data_dir))


TOP_MENTIONED_ACCOUNTS_SQL = f"""{WITH_MENTIONS},
usual_names AS (
    SELECT account_id, screen_name FROM mentioned WHERE screen_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, screen_name) = 1)
SELECT account_id, u.screen_name, count(*) AS mentions, count(DISTINCT author) AS mentioners,
    count(*) FILTER (label = 0) AS in_requests
FROM mentioned LEFT JOIN usual_names u USING (account_id)
GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 100
"""


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate original posts, reposts made and received, and engagement per author."""
    return accounts.author_reach(prepared(spark, data_dir))


AUTHOR_REACH_SQL = f"""{WITH_POSTS},
received AS (
    SELECT o.author, count(*) AS reposts, count(DISTINCT r.author) AS people
    FROM latest o JOIN latest r ON r.reposted_id = o.id WHERE NOT o.is_rt GROUP BY 1)
SELECT author AS user_id, count(*) FILTER (NOT is_rt) AS originals,
    count(*) FILTER (is_rt) AS reposts_made, coalesce(max(reposts), 0) AS reposts_received,
    coalesce(max(people), 0) AS reposters,
    (sum(engagement) FILTER (NOT is_rt))::BIGINT AS tot_engagement, bool_or(verified) AS verified
FROM latest LEFT JOIN received USING (author) WHERE author IS NOT NULL GROUP BY author
"""


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph, accurate to within 1%."""
    return accounts.influence_rank(prepared(spark, data_dir))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph built from original posts."""
    return accounts.communities(prepared(spark, data_dir))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's thread root, its depth and the root post's class label."""
    return threads.thread_roots(prepared(spark, data_dir))


REPLY_THREAD_ROOTS_SQL = f"""{WITH_POSTS},
replies AS (
    SELECT id, in_reply_to_status_id AS parent FROM latest WHERE in_reply_to_status_id IS NOT NULL),
traced(id, thread_id, depth) AS (
    SELECT id, parent, 1 FROM replies WHERE parent NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT r.id, t.thread_id, t.depth + 1 FROM traced t JOIN replies r ON r.parent = t.id)
SELECT r.id, thread_id, depth,
    CASE WHEN thread_id IS NOT NULL THEN s.id IS NOT NULL END AS thread_seen,
    s.label AS thread_label,
    nullif(count(thread_id) OVER (PARTITION BY thread_id), 0) AS thread_replies
FROM replies r LEFT JOIN traced t ON t.id = r.id LEFT JOIN latest s ON s.id = thread_id
"""
