"""Aggregates of ``engagement``. Sums and averages skip nulls and return null if no values remain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def avg_engagement() -> Column:
    return expr("avg(engagement) AS avg_engagement")


def tot_engagement() -> Column:
    return expr("sum(engagement) AS tot_engagement")


def engagement_partial_aggs() -> list[Column]:
    """Return the row count, non-null count and sum, which unlike an average can be re-aggregated."""
    return [
        expr("count(*) AS tweets"),
        expr("count(engagement) AS rated"),
        expr("sum(engagement) AS total"),
    ]


def engagement_final_aggs() -> list[Column]:
    """Roll up ``engagement_partial_aggs`` into ``tweets``, ``avg_engagement`` and ``tot_engagement``."""
    return [
        expr("sum(tweets) AS tweets"),
        expr("try_divide(sum(total), sum(rated)) AS avg_engagement"),
        expr("if(sum(rated) > 0, sum(total), NULL) AS tot_engagement"),
    ]
