"""Queries that clean, enrich, store and export the archive of captured posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postlytics.functions import places
from postlytics.operators import quality
from postlytics.operators.cleaning import prune_columns
from postlytics.operators.preparation import DERIVED_SCHEMA
from postlytics.operators.recovery import find_missing_originals
from postlytics.plans.prepared import QUICK_LOOK_FILES, load_prepared, store_prepared
from postlytics.plans.withdrawal import withdraw_posts
from postlytics.queries.inputs import load_captures, prepared
from postlytics.queries.shared_sql import WITH_POSTS, posts_sql
from postlytics.session import new_scratch_path
from postlytics.sources.exports import export_json, read_export
from postlytics.sources.tables import read_table


def slim_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all captures with unused columns and nested fields pruned."""
    return prune_columns(load_captures(spark, data_dir)).select(
        "id",
        "created_at",
        "text",
        "truncated",
        "source",
        "lang",
        "favorite_count",
        "retweet_count",
        "possibly_sensitive",
        "in_reply_to_user_id",
        "quoted_status_id",
        "extended_tweet",
        "user",
        "retweeted_status",
        "entities",
        "place",
        "file_name",
        "collected_at",
    )


SLIM_POSTS_SQL = """
SELECT id, created_at, text, truncated, source, lang, favorite_count, retweet_count,
    possibly_sensitive, in_reply_to_user_id, quoted_status_id, extended_tweet,
    CASE WHEN u IS NOT NULL THEN {
        id: u.id, name: u.name, screen_name: u.screen_name, location: u.location,
        description: u.description, verified: u.verified, created_at: u.created_at
    } END AS "user",
    CASE WHEN o IS NOT NULL THEN {
        created_at: o.created_at, favorite_count: o.favorite_count,
        retweet_count: o.retweet_count, id: o.id, geo: o.geo, filter_level: o.filter_level,
        full_text: o.full_text, text: o.text, truncated: o.truncated, source: o.source
    } END AS retweeted_status,
    CASE WHEN e IS NOT NULL THEN {
        user_mentions: [CASE WHEN m IS NOT NULL THEN
            {id: m.id, name: m.name, screen_name: m.screen_name} END FOR m IN e.user_mentions],
        hashtags: [CASE WHEN h IS NOT NULL THEN {text: h.text} END FOR h IN e.hashtags],
        symbols: e.symbols
    } END AS entities,
    place, file_name, make_timestamp(epoch_us(collected_at)) AS collected_at
FROM (SELECT * RENAME ("user" AS u, retweeted_status AS o, entities AS e) FROM raw_posts)
"""


def derive_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's raw ``created_at`` with its parsed UTC timestamp and hour."""
    return prepared(spark, data_dir).select(
        "id", "created_at", "ts", "hour_ts", "hour_of_day"
    )


POSTING_TIMES_SQL = (
    f"{WITH_POSTS} SELECT id, created_at, ts, hour_ts, hour_of_day FROM posts"
)


def canonical_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per raw place name, then normalize each distinct name once."""
    return (
        prepared(spark, data_dir)
        .groupBy(expr("coalesce(place, '') AS place"))
        .agg(expr("count(*) AS tweets"))
        .select(
            "place", places.canonical_place(col("place")).alias("place_norm"), "tweets"
        )
    )


CANONICAL_PLACES_SQL = f"""{WITH_POSTS}
SELECT coalesce(place, '') AS place, place_norm, count(*) AS tweets FROM posts GROUP BY ALL
"""


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared captures by source file and read back their derived columns."""
    store = store_prepared(
        load_captures(spark, data_dir), new_scratch_path(spark, "prepared")
    )
    return store.read().select("id", *DERIVED_SCHEMA.names)


PREPARED_POSTS_SQL = (
    f"{WITH_POSTS} SELECT id, {', '.join(DERIVED_SCHEMA.names)} FROM posts"
)


def load_first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all prepared captures, then load and summarize only the first files as a preview."""
    store_dir = new_scratch_path(spark, "prepared")
    store_prepared(load_captures(spark, data_dir), store_dir)
    return load_prepared(spark, store_dir, QUICK_LOOK_FILES).per_file()


FIRST_FILES_SQL = f"""{WITH_POSTS}
SELECT file_name, (row_number() OVER (ORDER BY file_name))::INT AS file_rank, count(*) AS tweets,
    sum(engagement)::BIGINT AS tot_engagement, count(*) OVER () AS files_total
FROM posts GROUP BY file_name ORDER BY file_name LIMIT 15
"""


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared captures, apply delete notices and return the remaining rows."""
    store = store_prepared(
        load_captures(spark, data_dir), new_scratch_path(spark, "prepared")
    )
    withdraw_posts(store, read_table(spark, data_dir, "delete_notices"))
    return store.read().selectExpr(
        "file_name",
        "id",
        "collected_at",
        "retweeted_status.id AS retweeted_id",
        "ts",
        "text_full",
        "engagement",
        "place_norm",
    )


REMAINING_POSTS_SQL = f"""{WITH_POSTS}
SELECT file_name, id, collected_at, reposted_id AS retweeted_id, ts, text_full, engagement,
    place_norm
FROM posts ANTI JOIN delete_notices ON id = post_id
"""


def recover_missing_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct uncaptured original posts from the copies embedded in their reposts."""
    return find_missing_originals(load_captures(spark, data_dir))


MISSING_ORIGINALS_SQL = f"""WITH
copies AS (
    SELECT id AS repost, collected_at, unnest(retweeted_status),
        r.retweeted_status.user.id AS user_id
    FROM raw_posts r WHERE r.retweeted_status.id IS NOT NULL),
merged AS (
    SELECT id, count(DISTINCT repost) AS reposts, min(collected_at) AS collected_at,
        list_filter(list(COLUMNS(['user_id', 'created_at', 'full_text', 'text', 'lang', 'source',
            'favorite_count', 'retweet_count']) ORDER BY collected_at, repost NULLS FIRST),
            lambda value: value IS NOT NULL)[-1]
    FROM copies ANTI JOIN raw_posts USING (id) GROUP BY id),
originals AS (
    (FROM raw_posts LIMIT 0) UNION ALL BY NAME
    SELECT * REPLACE (coalesce(full_text, text) AS text) FROM merged),
{posts_sql("originals")}
SELECT id, user_id, ts, text_full, lang, device_norm, engagement, label, reposts,
    collected_at AS first_seen
FROM posts
"""


def rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared captures as JSON Lines and read them back with string timestamps."""
    export_dir = new_scratch_path(spark, "export")
    columns = ("id", "ts", "text_full", "engagement", "hashtags_arr", "place_norm")
    export_json(prepared(spark, data_dir).select(*columns), export_dir, "posts")
    schema = (
        "id bigint, ts string, text_full string, engagement bigint, hashtags_arr array<string>,"
        " place_norm string"
    )
    return read_export(spark, export_dir, "posts", schema).withColumnRenamed(
        "ts", "ts_text"
    )


EXPORTED_POSTS_SQL = f"""{WITH_POSTS}
SELECT id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text, text_full, engagement, hashtags_arr,
    place_norm,
    2 + (id IS NOT NULL)::INT + (ts IS NOT NULL)::INT + (text_full IS NOT NULL)::INT
        + (engagement IS NOT NULL)::INT AS field_count
FROM posts
"""


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices, duplicates, late-arriving rows and missing derived values per source file."""
    return quality.ingest_quality(prepared(spark, data_dir))


INGEST_QUALITY_SQL = f"""{WITH_POSTS}
SELECT file_name, count(*) AS tweets, count(*) - count(id) AS no_id,
    count(*) FILTER (nth > 1) AS copies,
    count(id) FILTER (collected_at > first_seen) AS recaptures,
    count(*) - count(ts) AS no_time, count(*) - count(engagement) AS no_engagement,
    count(*) FILTER (place_norm = '') AS no_place,
    count(*) FILTER (collected_at > ts + INTERVAL 2 HOUR) AS late
FROM (SELECT *, row_number() OVER (PARTITION BY id, collected_at) AS nth,
          min(collected_at) OVER (PARTITION BY id) AS first_seen FROM posts)
GROUP BY file_name
"""
