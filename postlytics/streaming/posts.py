"""Streaming jobs that prepare posts from landed files or deduplicate a live stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postlytics.operators.preparation import prepare
from postlytics.operators.selection import get_first_captures
from postlytics.plans.ingest import Ingest
from postlytics.sources.merged_table import MergedTable
from postlytics.sources.schemas import LONG, TEXT, TIMESTAMP, record
from postlytics.streaming.job import StreamJob, TableBackedJob


class PrepareDumpsJob(StreamJob):
    """Cleans and prepares landed dump files on every trigger of ``read_tick_stream``.

    Spark's file source is unsuitable: it skips names that start with ``_`` or ``.``, misses
    appends to a file, and tracks processed files internally. Using the version log of ``ingest``
    instead lets streaming and batch runs share one dataset and ingest each file once.
    """

    def __init__(self, spark: SparkSession, folder: str, ingest: Ingest):
        super().__init__(spark, folder)
        self._ingest = ingest

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(lambda *_: self._ingest.run())

    def result(self) -> DataFrame:
        return self._ingest.prepared.read()


class FirstCapturesJob(TableBackedJob):
    """Deduplicates posts by id, appending only the first capture of each.

    The lookup of existing posts reads only the id column, within the batch's id ranges. Since ids
    increase over time, recapturing an old post reads one extra page of ids, not all later ones.
    """

    _SCHEMA = record(
        id=LONG, collected_at=TIMESTAMP, ts=TIMESTAMP, text_full=TEXT, engagement=LONG
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.posts = MergedTable(spark, f"{folder}/posts", self._SCHEMA, sorted_by="id")

    def select(self, captures_df: DataFrame) -> DataFrame:
        return prepare(captures_df.filter("id IS NOT NULL")).select(*self._SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_captures_df = get_first_captures(batch_df, *self._SCHEMA.names[1:])
        self.posts.merge(
            first_captures_df.join(self.posts.read_near(batch_df), "id", "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.posts.read()
