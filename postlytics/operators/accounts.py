"""Account-level analyses of mentions, reposts and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from postlytics.functions.keywords import REQUEST
from postlytics.operators.graphs import connected_components, page_rank
from postlytics.operators.labelling import with_keyword_label
from postlytics.operators.reports import MAX_LIMIT, validate_range
from postlytics.operators.selection import get_latest_captures
from postlytics.operators.skew import join_lookup


def top_mentioned(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most mentioned accounts with their most common name and mentions in requests.

    Mentions are first counted by account id alone. Screen names and distinct mentioners are
    then aggregated only for the top ``limit`` accounts.
    """
    top_accounts = (
        posts.selectExpr("explode(entities.user_mentions.id) AS account_id")
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .count()
        .orderBy(desc("count"), "account_id")
        .limit(validate_range("limit", limit, MAX_LIMIT))
    )
    mentions = (
        with_keyword_label(posts.filter("has_mentions"))
        .selectExpr(
            "user.id AS author",
            "label",
            "inline(arrays_zip(entities.user_mentions.id, entities.user_mentions.screen_name))"
            " AS (account_id, name)",
        )
        .join(broadcast(top_accounts), "account_id", "left_semi")
    )
    mention_counts = mentions.groupingSets(
        [["account_id", "name"], ["account_id", "author"]],
        "account_id",
        "name",
        "author",
    ).agg(
        expr("grouping(author) = 1 AS by_name"),
        expr("count(*) AS n"),
        expr(f"count_if(label = {REQUEST}) AS requests"),
    )
    return mention_counts.groupBy("account_id").agg(
        expr("min_by(name, if(name IS NULL, NULL, struct(-n, name))) AS screen_name"),
        expr("sum(if(by_name, n, 0)) AS mentions"),
        expr("count(author) AS mentioners"),
        expr("sum(if(by_name, requests, 0)) AS in_requests"),
    )


def author_reach(captures: DataFrame) -> DataFrame:
    """Aggregate original posts, reposts made, reposts received and engagement per author."""
    posts = get_latest_captures(
        captures,
        col("user.id").alias("user_id"),
        col("retweeted_status.id").alias("root_id"),
        "is_rt",
        "engagement",
        "verified",
    )
    posts_with_author = posts.filter("user_id IS NOT NULL")
    author_stats = posts_with_author.groupBy("user_id").agg(
        expr("count_if(NOT is_rt) AS originals"),
        expr("count_if(is_rt) AS reposts_made"),
        expr("sum(if(is_rt, NULL, engagement)) AS tot_engagement"),
        expr("bool_or(verified) AS verified"),
    )
    originals = posts_with_author.filter("NOT is_rt").selectExpr(
        "id AS root_id", "user_id"
    )
    reposts = posts.selectExpr("id", "root_id", "user_id AS reposter")
    reposts_received = (
        join_lookup(reposts, originals, "root_id", spread_by="id")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS received"), expr("count(DISTINCT reposter) AS reposters")
        )
    )
    return author_stats.join(reposts_received, "user_id", "left").selectExpr(
        "user_id",
        "originals",
        "reposts_made",
        "coalesce(received, 0) AS reposts_received",
        "coalesce(reposters, 0) AS reposters",
        "tot_engagement",
        "verified",
    )


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Return a ``src, dst`` edge per mention, dropping self-mentions but keeping duplicates."""
    mentions = posts.selectExpr(
        "user.id AS src", "explode(entities.user_mentions.id) AS dst"
    )
    return mentions.filter("src != dst")


def influence_rank(posts: DataFrame) -> DataFrame:
    """Run PageRank on the mention graph. A repost counts as a mention of the original author."""
    return page_rank(build_mention_edges(posts)).withColumnRenamed("node", "account_id")


def communities(posts: DataFrame) -> DataFrame:
    """Group accounts into connected components of the mention graph, excluding reposts."""
    components = connected_components(build_mention_edges(posts.filter("NOT is_rt")))
    return components.toDF("account_id", "community_id", "community_size")
