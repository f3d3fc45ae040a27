"""Per-place analyses of requests, offers and volume spikes.

Posts can be heavily skewed toward one place, so windows partitioned by place run over hourly
aggregates rather than individual posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    row_number,
    when,
)

from postlytics.functions.aggregates import (
    engagement_final_aggs,
    engagement_partial_aggs,
)
from postlytics.functions.keywords import DAMAGE, OFFER, REQUEST
from postlytics.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from postlytics.operators.labelling import filter_originals_by_class
from postlytics.operators.selection import (
    get_latest_captures,
    filter_with_place,
    filter_with_timestamp,
    top_per_group,
)
from postlytics.operators.skew import add_salt, join_salted, collect_salts


def _get_originals_with_place(
    posts: DataFrame, labels: list[int], *columns: str
) -> DataFrame:
    """Return deduplicated original posts that have a place and one of the given labels."""
    # Extract nested ``user`` fields before labelling so the rest is pruned from the scan.
    user_fields = {"author": col("user.id"), "user_handle": col("user.screen_name")}
    flattened = posts.withColumns(
        {name: user_fields[name] for name in user_fields.keys() & columns}
    )
    originals = filter_originals_by_class(flattened, *labels)
    place = col("place_norm").alias("place")
    return get_latest_captures(posts, place, "label", *columns, among=originals).filter(
        "place != ''"
    )


def needs_vs_offers(posts: DataFrame) -> DataFrame:
    """Count requests, offers and damage reports per place, with the request-offer gap."""
    per_requester = (
        _get_originals_with_place(posts, [REQUEST, OFFER, DAMAGE], "ts", "author")
        .groupBy("place", expr(f"if(label = {REQUEST}, author, NULL) AS requester"))
        .agg(
            expr(f"count_if(label = {REQUEST}) AS requests"),
            expr(f"count_if(label = {OFFER}) AS offers"),
            expr(f"count_if(label = {DAMAGE}) AS damage_reports"),
            expr(f"min(if(label = {REQUEST}, ts, NULL)) AS first_request_ts"),
        )
    )
    return per_requester.groupBy("place").agg(
        expr("sum(requests) AS requests"),
        expr("sum(offers) AS offers"),
        expr("sum(damage_reports) AS damage_reports"),
        expr("sum(requests) - sum(offers) AS gap"),
        expr("count(requester) AS requesters"),
        expr("min(first_request_ts) AS first_request_ts"),
    )


def top_requests(posts: DataFrame, per_place: int = 3) -> DataFrame:
    """Return each place's requests with the highest engagement."""
    requests = _get_originals_with_place(
        posts, [REQUEST], "engagement", "text_full", "user_handle"
    )
    ranked = top_per_group(requests, "place", [desc("engagement"), "id"], per_place)
    return ranked.select(
        "place", "rank", "id", "engagement", "text_full", "user_handle"
    )


def request_to_offer_lag(posts: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Return the next offer from the same place for each request, and the lag in seconds.

    This is a forward as-of join that avoids a many-to-many join of requests and offers. The
    next offer is computed once per distinct place and timestamp: first within the same hour,
    then falling back to the earliest offer in a later hour.
    """
    salted = add_salt(
        _get_originals_with_place(posts, [REQUEST, OFFER], "ts").filter(
            "ts IS NOT NULL"
        ),
        "id",
    )
    per_timestamp = (
        salted.groupBy("place", "ts")
        .agg(expr(f"min(if(label = {OFFER}, id, NULL)) AS id"), collect_salts())
        .withColumn("hour", period_index("ts", HOUR))
        .withColumn("offer", expr("if(id IS NULL, NULL, struct(ts, id))"))
    )
    place_window = Window.partitionBy("place").orderBy(desc("hour"))
    later_hours_window = place_window.rowsBetween(Window.unboundedPreceding, -1)
    later_offers = (
        per_timestamp.groupBy("place", "hour")
        .agg(F.min("offer").alias("offer"))
        .select(
            "place",
            "hour",
            F.min("offer").over(later_hours_window).alias("later_offer"),
        )
    )
    same_hour_window = Window.partitionBy("place", "hour").orderBy(desc("ts"))
    next_offers = (
        per_timestamp.join(later_offers, ["place", "hour"])
        .withColumn(
            "answer", coalesce(F.min("offer").over(same_hour_window), "later_offer")
        )
        .withColumn("wait", micros_between("ts", "answer.ts"))
        .filter(col("wait") <= within_seconds * MICROS_PER_SECOND)
        .drop("id")
    )
    requests = salted.filter(f"label = {REQUEST}")
    return join_salted(requests, next_offers, ["place", "ts"], "left").selectExpr(
        "id",
        "place",
        "ts",
        "answer.id AS offer_id",
        f"wait DIV {MICROS_PER_SECOND} AS lag_seconds",
    )


def volume_spikes(
    labelled: DataFrame,
    min_volume: int = 3,
    factor: float = 3,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours in which a place's volume exceeds ``factor`` times its trailing hourly mean."""
    lookback_window = (
        Window.partitionBy("place")
        .orderBy(period_index("hour_ts", HOUR))
        .rangeBetween(-lookback_hours, -1)
    )
    volume = col("volume")
    return (
        filter_with_timestamp(filter_with_place(labelled), "hour_ts")
        .groupBy("place", "hour_ts")
        .agg(
            expr("count(*) AS volume"),
            expr(f"count_if(label = {REQUEST}) AS requests"),
            expr(f"count_if(label = {DAMAGE}) AS damage_reports"),
        )
        .withColumn(
            "previous_volume", coalesce(F.sum(volume).over(lookback_window), lit(0))
        )
        .filter(volume >= min_volume)
        .filter(volume * lookback_hours > col("previous_volume") * factor)
        .select(
            "place",
            "hour_ts",
            "volume",
            "previous_volume",
            "requests",
            "damage_reports",
        )
    )


def early_vs_late_by_place(posts: DataFrame, hours: int = 2) -> DataFrame:
    """Compare each place's first ``hours`` active clock hours with the rest of its posts."""
    place_window = Window.partitionBy("place").orderBy(asc_nulls_last("hour_ts"))
    is_early = (row_number().over(place_window) <= hours) & isnotnull("hour_ts")
    return (
        filter_with_place(posts)
        .groupBy("place", "hour_ts")
        .agg(*engagement_partial_aggs())
        .withColumn("phase", when(is_early, "early").otherwise("late"))
        .withColumn("first_hour", first("hour_ts").over(place_window))
        .groupBy("place", "phase")
        .agg(*engagement_final_aggs(), F.min("first_hour").alias("first_hour"))
    )
