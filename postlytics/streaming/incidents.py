"""Streaming jobs for responders: help request alerts and damage episodes by place."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from postlytics.functions.keywords import DAMAGE, REQUEST
from postlytics.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    period_start,
)
from postlytics.operators.labelling import filter_originals_by_class
from postlytics.operators.preparation import prepare
from postlytics.operators.selection import (
    filter_with_place,
    filter_with_timestamp,
    top_per_group,
)
from postlytics.sources.merged_table import MergedTable
from postlytics.sources.schemas import LONG, TEXT, TIMESTAMP, record
from postlytics.streaming.job import TableBackedJob


def _filter_incident_captures(captures_df: DataFrame, label: int) -> DataFrame:
    """Return captures of class ``label`` that have a timestamp and a place, excluding reposts."""
    return filter_with_timestamp(
        filter_with_place(filter_originals_by_class(prepare(captures_df), label))
    )


class NeedAlertsJob(TableBackedJob):
    """Alerts when ``min_authors`` distinct authors request help in the same place and window.

    An alert is written when the threshold is reached; afterwards only its count is updated.
    State is stored per author, so even a heavily skewed place is distributed across all tasks.
    """

    _ASKERS = record(
        place=TEXT, window_start=TIMESTAMP, author=LONG, first_seen=TIMESTAMP
    )
    _ALERTS = record(
        place=TEXT, window_start=TIMESTAMP, authors=LONG, alerted_at=TIMESTAMP
    )
    _KEY = ["place", "window_start"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 6 * HOUR,
        min_authors: int = 2,
    ):
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        self._min_authors = min_authors
        make_table = partial(MergedTable, spark, sorted_by="window_start")
        self.askers = make_table(f"{folder}/askers", self._ASKERS, self._first_seen)
        self.alerts = make_table(f"{folder}/alerts", self._ALERTS, self._updated)

    def select(self, captures_df: DataFrame) -> DataFrame:
        return _filter_incident_captures(
            captures_df.filter("user.id IS NOT NULL"), REQUEST
        ).select(
            "place",
            period_start("ts", self._window_seconds).alias("window_start"),
            col("user.id").alias("author"),
            col("collected_at").alias("first_seen"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.askers.merge(batch_df, batch_id)
        requesters_df = self.askers.read_near(batch_df)
        batch_keys_df = batch_df.select(*self._KEY).distinct()
        counts_df = requesters_df.groupBy(*self._KEY).agg(expr("count(*) AS authors"))
        alert_times_df = (
            top_per_group(requesters_df, self._KEY, ["first_seen"], self._min_authors)
            .filter(col("rank") == self._min_authors)
            .select(*self._KEY, col("first_seen").alias("alerted_at"))
        )
        self.alerts.merge(
            counts_df.join(alert_times_df, self._KEY).join(batch_keys_df, self._KEY),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _first_seen(self, requesters_df: DataFrame) -> DataFrame:
        return requesters_df.groupBy(*self._KEY, "author").agg(
            expr("min(first_seen) AS first_seen")
        )

    def _updated(self, alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(*self._KEY).agg(
            expr("max(authors) AS authors"), expr("min(alerted_at) AS alerted_at")
        )


class DamageEpisodesJob(TableBackedJob):
    """Sessionizes each place's damage reports into episodes more than ``gap_seconds`` apart.

    Each report is treated as a zero-length episode, so the same interval merge extends an
    episode, starts a new one, or combines two that a late report connects.
    """

    _EPISODES = record(place=TEXT, first_ts=TIMESTAMP, last_ts=TIMESTAMP, reports=LONG)

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 2 * HOUR):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self.episodes = MergedTable(
            spark, f"{folder}/episodes", self._EPISODES, self._united
        )

    def select(self, captures_df: DataFrame) -> DataFrame:
        reports_df = _filter_incident_captures(captures_df, DAMAGE)
        return reports_df.selectExpr(
            "place", "ts AS first_ts", "ts AS last_ts", "1L AS reports"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.episodes.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _united(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each place's intervals that are at most ``gap_seconds`` apart.

        Intervals starting in the same gap-sized bucket always merge, so they are pre-aggregated.
        Each window partition then has at most one row per bucket, regardless of report volume.
        """
        agg_exprs = (
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sum(reports) AS reports"),
        )
        buckets_df = intervals_df.groupBy(
            "place", period_index("first_ts", self._gap_seconds)
        ).agg(*agg_exprs)
        place_window = Window.partitionBy("place").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            place_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_episode = (
            micros_between(previous_end, "first_ts")
            > self._gap_seconds * MICROS_PER_SECOND
        )
        return (
            buckets_df.withColumn("starts_anew", is_new_episode)
            .withColumn("episode", count_if("starts_anew").over(place_window))
            .groupBy("place", "episode")
            .agg(*agg_exprs)
        )
