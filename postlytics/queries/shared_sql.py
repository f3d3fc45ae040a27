"""DuckDB common table expressions (CTEs) shared by the queries' SQL statements."""

from __future__ import annotations

from postlytics.functions.keywords import CLASS_NAMES, PHRASES, RULES, TAGS
from postlytics.functions.places import REGIONS
from postlytics.functions.times import MONTHS

_REGION_PATTERN = "|".join(REGIONS)


def canonical_place_sql(location: str) -> str:
    expr = f"lower(trim(coalesce({location}, ''), ' '))"
    for pattern, replacement in (
        (r"\([^)]*\)", ""),
        ("[.'']", ""),
        ("[[:space:]]+", " "),
        (" *, *", ", "),
        (r"\b(new york city|nyc)\b|^ny$", "new york"),
        (r"\bsf\b", "san francisco"),
        (r"\bwashington,? d ?c\b", "washington"),
        ("^la$", "los angeles"),
        (f"(, ({_REGION_PATTERN}))+$", ""),
        (f"( ({_REGION_PATTERN}))+$", ""),
        (r"(,? *\b(city|country))+$", ""),
        (", *$", ""),
    ):
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({expr}, ' ')"


_POSTING_TIME_SQL = rf"""make_timestamp(CASE
    WHEN regexp_full_match(created_at,
        '\S+\s+({"|".join(MONTHS)})\s+\d\d?\s+\d\d:\d\d:\d\d\s+[+-]\d{{4}}\s+\d{{4}}\s*')
    THEN epoch_us(try_strptime(array_to_string(regexp_split_to_array(created_at, '\s+')[2:6], ' '),
                               '%b %d %H:%M:%S %z %Y'))
    WHEN regexp_full_match(created_at,
        '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\s*')
    THEN epoch_us(try_cast(created_at AS TIMESTAMPTZ))
    WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?\s*')
    THEN epoch_us(try_cast(created_at AS TIMESTAMP)) END)"""

_LABEL_CASES_SQL = " ".join(
    f"WHEN regexp_matches(lower(text_full), '{'|'.join(PHRASES[label])}')"
    f" OR list_has_any(hashtags_arr, {list(TAGS[label])}) THEN {label}"
    for label in PHRASES
)


def posts_sql(source: str) -> str:
    """Build the ``posts`` CTE: ``source`` plus derived columns, label and split bucket."""
    return f"""
flattened AS (
    SELECT * EXCLUDE (place, collected_at),
        make_timestamp(epoch_us(collected_at)) AS collected_at,
        {_POSTING_TIME_SQL} AS ts,
        coalesce(r.extended_tweet.full_text, text) AS text_full,
        coalesce(r.user.verified, false) AS verified,
        retweeted_status IS NOT NULL OR coalesce(starts_with(text, 'RT @'), false) AS is_rt,
        coalesce(r.retweeted_status.favorite_count, favorite_count)
            + coalesce(r.retweeted_status.retweet_count, retweet_count) AS engagement,
        trim(regexp_replace(regexp_replace(source, '<[^>]+>', '', 'g'), '[[:space:]]+', ' ', 'g'),
             ' ') AS device_norm,
        coalesce([lower(tag.text) FOR tag IN r.entities.hashtags], []) AS hashtags_arr,
        coalesce(len(r.entities.user_mentions), 0)::INT AS mentions_count,
        coalesce(r.place.full_name, r.place.name, r.user.location) AS place,
        coalesce(r.retweeted_status.id, id) AS root_id,
        r.retweeted_status.id AS reposted_id,
        r.user.id AS author
    FROM {source} r),
posts AS (
    SELECT *,
        date_trunc('hour', ts) AS hour_ts,
        hour(ts)::INT AS hour_of_day,
        mentions_count > 0 AS has_mentions,
        {canonical_place_sql("place")} AS place_norm,
        CASE {_LABEL_CASES_SQL} ELSE 3 END AS label,
        coalesce(('0x' || md5(id::VARCHAR)[:8])::BIGINT % 100, 0)::INT AS bucket
    FROM flattened)"""


# Defines "posts" plus CTEs for the latest capture per post, exploded hashtags, classes and rules.
WITH_POSTS = f"""WITH RECURSIVE {posts_sql("raw_posts")},
latest AS (
    SELECT * FROM posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
tag_uses AS (
    SELECT * FROM (SELECT *, unnest(hashtags_arr) AS hashtag FROM posts) WHERE hashtag <> ''),
classes(class_idx, class_name) AS (VALUES {", ".join(map(str, enumerate(CLASS_NAMES)))}),
rules(class_idx, kind, keyword) AS (VALUES {", ".join(str(tuple(rule)) for rule in RULES)})"""

ENGAGEMENT_TOTALS = (
    "avg(engagement) AS avg_engagement, sum(engagement)::BIGINT AS tot_engagement"
)
