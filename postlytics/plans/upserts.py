"""Tables maintained by upserting batches of captures, which may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.types import DateType

from postlytics.functions.aggregates import tot_engagement
from postlytics.functions.places import canonical_place
from postlytics.functions.times import utc_day
from postlytics.operators.preparation import prepare
from postlytics.operators.selection import explode_hashtags
from postlytics.sources.merged_table import MergedTable, sum_by
from postlytics.sources.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, record


class LatestPosts:
    """The latest capture of each post, with its first and last collection times."""

    SCHEMA = record(
        id=LONG,
        first_collected_at=TIMESTAMP,
        last_collected_at=TIMESTAMP,
        ts=TIMESTAMP,
        text_full=TEXT,
        engagement=LONG,
        place_norm=TEXT,
    )
    _CONTENT = ("ts", "text_full", "engagement", "place_norm")

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, self.SCHEMA, self._newest, sorted_by="id")

    def merge(self, captures: DataFrame) -> None:
        posts = prepare(captures.filter("id IS NOT NULL"))
        timestamp_exprs = (
            "collected_at AS first_collected_at",
            "collected_at AS last_collected_at",
        )
        self.table.merge(posts.selectExpr("id", *timestamp_exprs, *self._CONTENT))

    def read(self) -> DataFrame:
        return self.table.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(
                expr("min(first_collected_at) AS first_collected_at"),
                expr("max(last_collected_at) AS last_collected_at"),
                max_by(struct(*self._CONTENT), "last_collected_at").alias("content"),
            )
            .select("*", "content.*")
        )


class AuthorProfiles:
    """Each author's profile as of their last collected post, with ties broken by highest post id."""

    SCHEMA = record(
        user_id=LONG,
        name=TEXT,
        screen_name=TEXT,
        location=TEXT,
        verified=BOOLEAN,
        location_norm=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        last_post_id=LONG,
    )
    _PROFILE = ("name", "screen_name", "location", "verified", "location_norm")

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark, path, self.SCHEMA, self._newest, sorted_by="user_id"
        )

    def merge(self, captures: DataFrame) -> None:
        profiles = captures.filter("user.id IS NOT NULL").selectExpr(
            "user.id AS user_id",
            "user.name",
            "user.screen_name",
            "user.location",
            "user.verified <=> true AS verified",
            "collected_at AS first_seen",
            "collected_at AS last_seen",
            "id AS last_post_id",
        )
        self.table.merge(
            profiles.withColumn("location_norm", canonical_place(col("location")))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_post_id")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_profile = F.max(struct("last_seen", "last_post_id", *self._PROFILE))
        return (
            df.groupBy("user_id")
            .agg(expr("min(first_seen) AS first_seen"), latest_profile.alias("newest"))
            .select("*", "newest.*")
        )


class HashtagTotals:
    """Uses and engagement per UTC day and hashtag. Posts without a timestamp get a null day.

    Merging a file twice would double-count it, so batches must consist of whole files.
    File names are committed together with the totals, and already merged files are skipped.
    """

    SCHEMA = record(
        day=DateType(), hashtag=TEXT, uses=LONG, rated=LONG, tot_engagement=LONG
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, self.SCHEMA, sum_by("day", "hashtag"))

    def merge(self, captures: DataFrame) -> None:
        merged_files = self.table.merged_sources().toDF("file_name")
        file_totals = (
            explode_hashtags(
                prepare(captures), "file_name", utc_day("ts").alias("day"), "engagement"
            )
            .groupBy("file_name", "day", "hashtag")
            .agg(
                expr("count(*) AS uses"),
                expr("count(engagement) AS rated"),
                tot_engagement(),
            )
        )
        new_files = (
            captures.select("file_name")
            .distinct()
            .join(merged_files, "file_name", "left_anti")
        )
        new_totals = file_totals.join(merged_files, "file_name", "left_anti").drop(
            "file_name"
        )
        self.table.merge(new_totals, sources=new_files)

    def read(self) -> DataFrame:
        avg_expr = "try_divide(tot_engagement, rated) AS avg_engagement"
        return self.table.read().selectExpr(
            "day", "hashtag", "uses", avg_expr, "tot_engagement"
        )
