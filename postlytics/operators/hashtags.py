"""Hashtag analyses: usage by place, daily trends, co-occurrence and engagement per original."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    sort_array,
    unix_date,
)

from postlytics.functions.posts import root_id
from postlytics.functions.times import utc_day
from postlytics.operators.selection import (
    compute_once,
    explode_hashtags,
    filter_with_place,
    filter_with_timestamp,
    top_per_group,
)
from postlytics.operators.skew import (
    add_salt,
    join_salted,
    collect_salts,
    with_group_totals,
)


def top_per_place(posts: DataFrame, per_place: int = 5) -> DataFrame:
    """Return each place's top hashtags with their ``share`` and ``lift`` over the overall share."""
    counts = (
        explode_hashtags(filter_with_place(posts), "place")
        .groupBy("place", "hashtag")
        .agg(expr("count(*) AS uses"))
    )
    place_totals = counts.groupBy("place").agg(expr("sum(uses) AS place_uses"))
    hashtag_totals = (
        add_salt(counts, "place")
        .groupBy("hashtag")
        .agg(expr("sum(uses) AS hashtag_uses"), collect_salts())
    )
    total_uses = counts.select(F.sum("uses")).scalar()
    top_hashtags = top_per_group(counts, "place", [desc("uses"), "hashtag"], per_place)
    return (
        join_salted(
            add_salt(top_hashtags.join(place_totals, "place"), "place"),
            hashtag_totals,
            ["hashtag"],
        )
        .withColumn("share", expr("uses / place_uses"))
        .withColumn("lift", col("share") / (col("hashtag_uses") / total_uses))
        .select("place", "rank", "hashtag", "uses", "share", "lift")
    )


def trending(posts: DataFrame, per_day: int = 10) -> DataFrame:
    """Return the hashtags with the largest day-over-day growth in uses per UTC calendar day."""
    prev_day_window = (
        Window.partitionBy("hashtag").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    daily_growth = (
        explode_hashtags(filter_with_timestamp(posts), utc_day("ts").alias("day"))
        .groupBy("day", "hashtag")
        .agg(expr("count(*) AS uses"))
        .withColumn(
            "previous_uses", coalesce(F.sum("uses").over(prev_day_window), lit(0))
        )
        .withColumn("growth", expr("uses - previous_uses"))
        .filter("growth > 0")
    )
    ranked = top_per_group(daily_growth, "day", [desc("growth"), "hashtag"], per_day)
    return ranked.select("day", "rank", "hashtag", "uses", "previous_uses", "growth")


def used_together(posts: DataFrame, min_together: int = 3) -> DataFrame:
    """Return hashtag pairs that co-occur in at least ``min_together`` posts, with their ``lift``.

    Avoids a self-join on posts. Posts with the same tags, such as all reposts of one original,
    are aggregated into one weighted tag set. Tags below the minimum support are pruned, which
    does not affect the result, before pairs are generated within each set.
    """
    distinct_tags = expr("array_except(hashtags_arr, array('', NULL))")
    tag_sets = (
        compute_once(posts, "tags", sort_array(distinct_tags))
        .filter("size(tags) > 0")
        .groupBy("tags")
        .agg(expr("count(*) AS posts"))
    )
    exploded_tags = tag_sets.selectExpr(
        "*", "unhex(sha2(to_json(tags), 256)) AS tag_set"
    ).selectExpr("tag_set", "posts", "explode_outer(tags) AS hashtag")
    frequent_tags = with_group_totals(
        exploded_tags, "hashtag", expr("sum(posts) AS carriers"), spread_by="tag_set"
    ).filter(col("carriers") >= min_together)
    pairs = (
        frequent_tags.groupBy("tag_set", "posts")
        .agg(expr("sort_array(collect_list(struct(hashtag, carriers))) AS tags"))
        .selectExpr("posts", "tags", "posexplode(tags) AS (at, a)")
        .selectExpr("posts", "a", "explode(slice(tags, at + 2, size(tags))) AS b")
        .selectExpr(
            "a.hashtag AS hashtag_a",
            "b.hashtag AS hashtag_b",
            "a.carriers AS posts_a",
            "b.carriers AS posts_b",
            "posts",
        )
        .groupBy("hashtag_a", "hashtag_b", "posts_a", "posts_b")
        .agg(expr("sum(posts) AS together"))
        .filter(col("together") >= min_together)
    )
    tagged_post_count = tag_sets.select(F.sum("posts")).scalar()
    lift = expr("together / posts_a / posts_b") * tagged_post_count
    return pairs.select(
        "hashtag_a", "hashtag_b", "together", "posts_a", "posts_b", lift.alias("lift")
    )


def root_engagement(posts: DataFrame) -> DataFrame:
    """Aggregate engagement per hashtag, counting each original post once at its peak.

    Every repost duplicates its original's engagement counts, so summing over rows would
    heavily overcount the hashtags of viral posts.
    """
    posts_with_root = posts.withColumn("root_id", root_id()).filter(
        "root_id IS NOT NULL"
    )
    exploded_tags = add_salt(
        posts_with_root.withColumn("hashtag", explode_outer("hashtags_arr")), "hashtag"
    )
    peak_engagement = exploded_tags.groupBy("root_id").agg(
        expr("max(engagement) AS peak"), collect_salts()
    )
    root_hashtags = add_salt(
        explode_hashtags(posts_with_root, "root_id").distinct(), "hashtag"
    )
    return (
        join_salted(root_hashtags, peak_engagement, ["root_id"])
        .groupBy("hashtag")
        .agg(
            expr("count(*) AS roots"),
            expr("avg(peak) AS avg_peak"),
            expr("sum(peak) AS tot_peak"),
        )
    )
