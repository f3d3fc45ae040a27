"""Shared sources, triggers and folder layout for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from postlytics.sources.filesystem import Folder, read_parquet
from postlytics.sources.schemas import CAPTURE

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = CAPTURE,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_tick_stream(spark: SparkSession) -> DataFrame:
    """Stream one row per trigger, for jobs that discover their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one shared folder.

    They must be kept together: tables use the checkpoint's batch ids to detect replayed batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger ``interval`` such as ``"1 minute"``, process the available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Attach the job's transformations and sink to the input stream."""

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        """Read one of the job's plain Parquet tables, which is empty until the first batch."""
        table = Folder(self.spark, f"{self.folder}/{name}")
        paths = [table.path] if table.exists() else []
        return read_parquet(self.spark, schema, *paths)


class TableBackedJob(StreamJob):
    """A job that maintains its state by merging each micro-batch into tables.

    Arbitrarily late rows must be counted, so no watermark could ever evict state from Spark's
    state store. In sorted tables, old state is skipped until a lookup needs it.
    """

    @abstractmethod
    def select(self, stream_df: DataFrame, /) -> DataFrame:
        """Apply the job's stateless filters and projections to the input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch of selected rows. Must be idempotent, as a restart may replay the batch."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.select(stream_df).writeStream.foreachBatch(self._apply_cached)

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
