"""Score prediction requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max

from postlytics.classifier.scoring import with_prediction
from postlytics.classifier.store import ModelStore
from postlytics.sources.merged_table import MergedTable
from postlytics.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    SCORE_REQUEST,
    TIMESTAMP,
    record,
)
from postlytics.streaming.job import TableBackedJob


class ScoreRequestsJob(TableBackedJob):
    """Scores a request stream with the saved classifier and appends one prediction per request.

    Stored predictions are the only state. Retries are deduplicated against them, however late
    they arrive, by reading the id ranges that cover the batch.
    """

    _ANSWERS = record(
        request_id=LONG,
        received_at=TIMESTAMP,
        predicted_class_index=INT,
        confidence=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str, store: ModelStore):
        super().__init__(spark, folder)
        self._model = store.load()
        self.table = MergedTable(
            spark, f"{folder}/answers", self._ANSWERS, sorted_by="request_id"
        )

    def select(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.select(*SCORE_REQUEST.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read_near(batch_df)
        new_df = batch_df.dropDuplicates(["request_id"]).join(
            existing_df, "request_id", "left_anti"
        )
        scored_df = with_prediction(new_df, self._model)
        self.table.merge(
            scored_df.withColumn("confidence", array_max("probabilities")), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
