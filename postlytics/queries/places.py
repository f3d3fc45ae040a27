"""Queries for requests, offers and activity per canonical place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import places
from postlytics.queries.inputs import load_labelled_posts, prepared
from postlytics.queries.shared_sql import ENGAGEMENT_TOTALS, WITH_POSTS

_WITH_ORIGINALS = f"""{WITH_POSTS},
originals AS (SELECT * FROM latest WHERE NOT is_rt AND place_norm <> '')"""


def needs_vs_offers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, offers and damage reports per place, with the request-offer gap."""
    return places.needs_vs_offers(prepared(spark, data_dir))


NEEDS_VS_OFFERS_SQL = f"""{_WITH_ORIGINALS}
SELECT place_norm AS place, count(*) FILTER (label = 0) AS requests,
    count(*) FILTER (label = 1) AS offers, count(*) FILTER (label = 2) AS damage_reports,
    requests - offers AS gap, count(DISTINCT author) FILTER (label = 0) AS requesters,
    min(ts) FILTER (label = 0) AS first_request_ts
FROM originals WHERE label < 3 GROUP BY place_norm
"""


def top_requests_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 requests by engagement for each place."""
    return places.top_requests(prepared(spark, data_dir))


TOP_REQUESTS_SQL = f"""{_WITH_ORIGINALS}
SELECT place_norm AS place,
    (row_number() OVER (PARTITION BY place_norm ORDER BY engagement DESC NULLS LAST, id))::INT
        AS rank,
    id, engagement, text_full, o.user.screen_name AS user_handle
FROM originals o WHERE label = 0 QUALIFY rank <= 3
"""


def request_to_offer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the next offer in its place within 24 hours and compute the lag."""
    return places.request_to_offer_lag(prepared(spark, data_dir))


REQUEST_TO_OFFER_LAG_SQL = f"""{_WITH_ORIGINALS}
SELECT r.id, r.place_norm AS place, r.ts, o.id AS offer_id,
    (epoch_us(o.ts) - epoch_us(r.ts)) // 1000000 AS lag_seconds
FROM originals r LEFT JOIN (FROM originals WHERE label = 1) o
    ON o.place_norm = r.place_norm AND o.ts BETWEEN r.ts AND r.ts + INTERVAL 24 HOUR
WHERE r.label = 0 AND r.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.ts, o.id) = 1
"""


def place_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a place's volume exceeds 3x its trailing 24-hour average."""
    return places.volume_spikes(load_labelled_posts(spark, data_dir))


VOLUME_SPIKES_SQL = f"""{WITH_POSTS},
hours AS (
    SELECT place_norm AS place, hour_ts, count(*) AS volume,
        count(*) FILTER (label = 0) AS requests, count(*) FILTER (label = 2) AS damage_reports
    FROM posts WHERE place_norm <> '' AND ts IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
    SELECT place, hour_ts, volume,
        (SELECT coalesce(sum(b.volume), 0)::BIGINT FROM hours b WHERE b.place = h.place
            AND b.hour_ts < h.hour_ts AND b.hour_ts >= h.hour_ts - INTERVAL 24 HOUR
        ) AS previous_volume,
        requests, damage_reports
    FROM hours h WHERE volume >= 3)
WHERE 8 * volume > previous_volume
"""


def early_vs_late_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posts from each place's first two active hours with its remaining posts."""
    return places.early_vs_late_by_place(prepared(spark, data_dir))


EARLY_VS_LATE_BY_PLACE_SQL = f"""{WITH_POSTS}
SELECT place_norm AS place,
    CASE WHEN nth_hour <= 2 AND ts IS NOT NULL THEN 'early' ELSE 'late' END AS phase,
    count(*) AS tweets, {ENGAGEMENT_TOTALS}, first_hour
FROM (SELECT *, min(hour_ts) OVER (PARTITION BY place_norm) AS first_hour,
          dense_rank() OVER (PARTITION BY place_norm ORDER BY hour_ts NULLS LAST) AS nth_hour
      FROM posts WHERE place_norm <> '')
GROUP BY ALL
"""
