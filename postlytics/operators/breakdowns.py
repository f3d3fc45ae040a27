"""Post metrics aggregated by language and by client app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlytics.functions.aggregates import avg_engagement, tot_engagement
from postlytics.functions.keywords import DAMAGE, OFFER, OTHER, REQUEST


def language_class_mix(labelled: DataFrame) -> DataFrame:
    """Count posts by language and class to show which languages the English keywords miss."""
    return labelled.groupBy("lang").agg(
        expr("count(*) AS tweets"),
        expr(f"count_if(label = {REQUEST}) AS requests"),
        expr(f"count_if(label = {OFFER}) AS offers"),
        expr(f"count_if(label = {DAMAGE}) AS damage_reports"),
        expr(f"count_if(label = {OTHER}) AS others"),
        expr(f"count_if(label != {OTHER}) / count(*) AS matched_share"),
        expr("count_if(possibly_sensitive) AS sensitive"),
    )


def device_engagement(posts: DataFrame) -> DataFrame:
    """Aggregate post count, distinct authors, repost share and engagement per client app."""
    return posts.groupBy("device_norm").agg(
        expr("count(*) AS tweets"),
        expr("count(DISTINCT user.id) AS authors"),
        expr("count_if(is_rt) / count(*) AS repost_share"),
        avg_engagement(),
        tot_engagement(),
    )
