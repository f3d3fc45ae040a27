"""Streaming aggregations of post volume, top hashtags and most viral posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, window

from postlytics.functions.posts import engagement, root_id
from postlytics.functions.times import is_late_capture
from postlytics.operators.preparation import prepare
from postlytics.operators.selection import (
    explode_hashtags,
    filter_with_timestamp,
    top_per_group,
    top_ranked,
)
from postlytics.sources.merged_table import MergedTable, sum_by
from postlytics.sources.schemas import LONG, TEXT, TIMESTAMP, record
from postlytics.streaming.job import TableBackedJob


class HourlyVolumeJob(TableBackedJob):
    """Aggregates post volume and engagement by event-time hour.

    Lateness is based on a row's collection time rather than processing time, so the result does
    not depend on batching. Late rows are counted separately and written to a side table.
    """

    _HOURS = record(
        hour_ts=TIMESTAMP,
        tweets=LONG,
        late_tweets=LONG,
        rated=LONG,
        tot_engagement=LONG,
    )
    _LATE = record(
        id=LONG,
        collected_at=TIMESTAMP,
        ts=TIMESTAMP,
        hour_ts=TIMESTAMP,
        engagement=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = MergedTable(
            spark, f"{folder}/hours", self._HOURS, sum_by("hour_ts")
        )

    def select(self, captures_df: DataFrame) -> DataFrame:
        return filter_with_timestamp(prepare(captures_df)).select(
            *self._LATE.names, is_late_capture().alias("late")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter("late").drop("late")
        late_df.write.mode("overwrite").parquet(f"{self.folder}/late/batch={batch_id}")
        counts_df = batch_df.selectExpr(
            "hour_ts",
            "bigint(NOT late) AS tweets",
            "bigint(late) AS late_tweets",
            "bigint(NOT late AND engagement IS NOT NULL) AS rated",
            "if(late, NULL, engagement) AS tot_engagement",
        )
        self.hours.merge(counts_df, batch_id)

    def result(self) -> DataFrame:
        avg_expr = "try_divide(tot_engagement, rated) AS avg_engagement"
        return self.hours.read().selectExpr(
            "hour_ts", "tweets", "late_tweets", avg_expr, "tot_engagement"
        )

    def late_rows(self) -> DataFrame:
        return self._stored("late", self._LATE).drop("batch")


class HashtagWindowsJob(TableBackedJob):
    """Ranks the top hashtags in each sliding event-time window."""

    _COUNTS = record(window_start=TIMESTAMP, hashtag=TEXT, uses=LONG)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "6 hours",
        slide: str = "2 hours",
        leaders: int = 5,
    ):
        super().__init__(spark, folder)
        self._window = window("ts", length, slide)
        self._leaders = leaders
        sum_uses = sum_by("window_start", "hashtag")
        self.counts = MergedTable(
            spark, f"{folder}/counts", self._COUNTS, sum_uses, "window_start"
        )

    def select(self, captures_df: DataFrame) -> DataFrame:
        return explode_hashtags(filter_with_timestamp(prepare(captures_df)), "ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.select(self._window, "hashtag")
        uses_df = windowed_df.selectExpr(
            "window.start AS window_start", "hashtag", "1L AS uses"
        )
        self.counts.merge(uses_df, batch_id)

    def result(self) -> DataFrame:
        order_by = [desc("uses"), "hashtag"]
        top_df = top_per_group(
            self.counts.read(), "window_start", order_by, self._leaders
        )
        return top_df.select("window_start", "rank", "hashtag", "uses")


class ViralLeaderboardJob(TableBackedJob):
    """Ranks original posts by the peak engagement observed on them or their reposts.

    Peak engagement never decreases, so the new top N is a subset of the previous top N and the
    batch's top N combined. Only those root ids are looked up.
    """

    _ROOTS = record(
        root_id=LONG, engagement=LONG, captures=LONG, peak_seen_at=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, folder: str, leaders: int = 50):
        super().__init__(spark, folder)
        self._leaders = leaders
        self.roots = MergedTable(
            spark, f"{folder}/roots", self._ROOTS, _aggregate_peak_engagement, "root_id"
        )
        self.board = MergedTable(spark, f"{folder}/board", self._ROOTS, self._best)

    def select(self, captures_df: DataFrame) -> DataFrame:
        return captures_df.select(
            root_id().alias("root_id"),
            engagement().alias("engagement"),
            expr("1L AS captures"),
            expr("collected_at AS peak_seen_at"),
        ).filter("root_id IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.roots.merge(batch_df, batch_id)
        batch_top_df = self._ranked(
            batch_df.groupBy("root_id").agg(F.max("engagement").alias("engagement"))
        )
        candidates = (
            batch_top_df.select("root_id")
            .union(self.board.read().select("root_id"))
            .collect()
        )
        states = self.roots.read(col("root_id").isin([root for (root,) in candidates]))
        self.board.merge(states.filter("engagement IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        ranked_df = self._ranked(self.board.read())
        return ranked_df.select(
            "root_id", "rank", "engagement", "captures", "peak_seen_at"
        )

    def _ranked(self, roots_df: DataFrame) -> DataFrame:
        return top_ranked(roots_df, [desc("engagement"), "root_id"], self._leaders)

    def _best(self, states: DataFrame) -> DataFrame:
        """Return the top roots using each root's latest state, the one with the most captures."""
        latest_state = expr("max(struct(captures, engagement, peak_seen_at)) AS state")
        return self._ranked(
            states.groupBy("root_id").agg(latest_state).select("root_id", "state.*")
        )


def _aggregate_peak_engagement(states: DataFrame) -> DataFrame:
    return states.groupBy("root_id").agg(
        expr("max(engagement) AS engagement"),
        expr("sum(captures) AS captures"),
        expr(
            "max_by(peak_seen_at, struct(engagement, -unix_micros(peak_seen_at))) AS peak_seen_at"
        ),
    )
