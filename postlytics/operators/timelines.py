"""Hourly time series over posts with a valid timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlytics.functions.keywords import CLASSES
from postlytics.functions.times import HOUR, period_index
from postlytics.operators.selection import filter_with_timestamp

_HOURS_PER_BLOCK = 10_000


def hourly_timeline(posts: DataFrame) -> DataFrame:
    """Return volume and engagement for every hour from the first to the last, zero-filling gaps.

    The running total is computed over one row per clock hour, so it scales with the time range
    (8,760 rows a year), not the post count. Gaps are filled in blocks, so an outlier timestamp
    centuries away does not create one huge array or put all its hours in a single task.
    """
    hourly = (
        filter_with_timestamp(posts, "hour_ts")
        .groupBy(period_index("hour_ts", HOUR).alias("hour"))
        .agg(
            expr("count(*) AS tweets"),
            expr("count_if(is_rt) AS reposts"),
            expr("coalesce(sum(engagement), 0) AS tot_engagement"),
        )
    )
    gap_filled = (
        hourly.selectExpr(
            "*",
            "sum(tweets) OVER (ORDER BY hour) AS running_tweets",
            "coalesce(lead(hour) OVER (ORDER BY hour) - 1, hour) AS quiet_until",
        )
        .selectExpr(
            "*", f"explode(sequence(hour, quiet_until, {_HOURS_PER_BLOCK})) AS block"
        )
        .repartition(posts.sparkSession.sparkContext.defaultParallelism, "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_HOURS_PER_BLOCK - 1}, quiet_until))) AS slot",
        )
    )
    return gap_filled.selectExpr(
        f"timestamp_seconds(slot * {HOUR}) AS hour_ts",
        f"slot * {HOUR * 1000} AS hour_ms",
        "if(slot = hour, tweets, 0) AS tweets",
        "if(slot = hour, reposts, 0) AS reposts",
        "if(slot = hour, tot_engagement, 0) AS tot_engagement",
        "running_tweets",
    )


def class_timeline(labelled: DataFrame) -> DataFrame:
    """Return each hour's volume, share and average engagement for all four classes."""
    class_aggs = ", ".join(
        f"struct(count_if(label = {label}) AS tweets,"
        f" avg(if(label = {label}, engagement, NULL)) AS avg_engagement)"
        for label in CLASSES
    )
    return (
        filter_with_timestamp(labelled, "hour_ts")
        .groupBy("hour_ts")
        .agg(expr("count(*) AS all_tweets"), expr(f"array({class_aggs}) AS classes"))
        .selectExpr("hour_ts", "all_tweets", "posexplode(classes) AS (label, class)")
        .selectExpr(
            "hour_ts",
            "label",
            "class.tweets",
            "class.tweets / all_tweets AS share",
            "class.avg_engagement",
        )
    )
