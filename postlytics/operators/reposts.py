"""Repost cascade analyses. The data can be heavily skewed toward a single original."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from postlytics.functions.posts import root_id
from postlytics.functions.times import HOUR, period_index
from postlytics.operators.selection import get_latest_captures
from postlytics.operators.skew import add_salt, join_salted, collect_salts

COPIES_PER_BUNDLE = 10_000


def peak_rows(posts: DataFrame) -> DataFrame:
    """Return every row, original or repost, with the maximum engagement for its ``root_id``.

    Identical rows would hash to the same salt, so they are collapsed into counted chunks of
    bounded size. The chunks are salted, joined and then exploded back into rows.
    """
    chunks = (
        posts.groupBy(root_id().alias("root_id"), "id", "engagement", "is_rt")
        .agg(expr("count(*) AS alike"))
        .selectExpr(
            "*", f"explode(sequence(0L, alike - 1, {COPIES_PER_BUNDLE})) AS packed"
        )
        .withColumn("copies", expr(f"least(alike - packed, {COPIES_PER_BUNDLE})"))
        .filter("root_id IS NOT NULL")
    )
    salted = add_salt(chunks, "id", "packed")
    peaks = salted.groupBy("root_id").agg(
        expr("max(engagement) AS peak"),
        expr("sum(copies) AS root_rows"),
        collect_salts(),
    )
    return (
        join_salted(salted, peaks.filter("peak IS NOT NULL"), ["root_id"])
        .filter("engagement <=> peak")
        .selectExpr("*", "explode(sequence(1, copies))")
        .select("root_id", "id", "engagement", "is_rt", "root_rows")
    )


def cascades(captures: DataFrame) -> DataFrame:
    """Summarize the size and timing of each original's repost cascade.

    ``half_ts`` is the median repost timestamp, and ``original_seen`` indicates whether
    the original itself was captured.
    """
    posts = get_latest_captures(
        captures,
        col("retweeted_status.id").alias("root_id"),
        col("user.id").alias("author"),
        "ts",
        "engagement",
    )
    reposts = posts.filter("root_id IS NOT NULL")
    repost_stats = reposts.groupBy("root_id").agg(
        expr("count(*) AS reposts"),
        expr("count(DISTINCT author) AS reposters"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("max(engagement) AS peak_engagement"),
    )
    captured_ids = captures.selectExpr("id AS root_id", "true AS seen").distinct()
    return (
        repost_stats.join(median_time(reposts, "root_id"), "root_id", "left")
        .join(captured_ids, "root_id", "left")
        .selectExpr(
            "root_id",
            "reposts",
            "reposters",
            "first_ts",
            "median_ts AS half_ts",
            "last_ts",
            "peak_engagement",
            "seen IS NOT NULL AS original_seen",
        )
    )


def median_time(df: DataFrame, key: str) -> DataFrame:
    """Return each key's exact lower median of ``ts`` as ``median_ts``, ignoring nulls.

    To avoid sorting all rows of a key in one task, hourly counts locate the hour containing
    the median, and only that hour's distinct timestamps are sorted.
    """
    timestamp_counts = (
        df.filter("ts IS NOT NULL")
        .groupBy(key, "ts")
        .agg(expr("count(*) AS n"))
        .withColumn("hour", period_index("ts", HOUR))
    )
    key_window = Window.partitionBy(key)
    median_hours = (
        timestamp_counts.groupBy(key, "hour")
        .agg(expr("sum(n) AS n"))
        .withColumn("earlier", F.sum("n").over(key_window.orderBy("hour")) - col("n"))
        .withColumn("wanted", ceil(F.sum("n").over(key_window) / 2) - col("earlier"))
        .filter("wanted BETWEEN 1 AND n")
        .select(key, "hour", "wanted")
    )
    return (
        timestamp_counts.join(median_hours, [key, "hour"])
        .withColumn("reached", F.sum("n").over(key_window.orderBy("ts")))
        .filter("wanted BETWEEN reached - n + 1 AND reached")
        .select(key, col("ts").alias("median_ts"))
    )
