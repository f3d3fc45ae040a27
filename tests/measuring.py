"""Test helpers for collecting Spark task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    memory: int
    result_bytes: int
    rows_written: int
    rows_read: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[TaskMetrics]:
    """Run ``action`` and return the metrics of every Spark task it launched."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    task_metrics = []
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            if (metrics_option := tasks.next().taskMetrics()).isDefined():
                metrics = metrics_option.get()
                rows_written = metrics.outputMetrics().recordsWritten()
                rows_read = metrics.inputMetrics().recordsRead()
                task_metrics.append(
                    TaskMetrics(
                        metrics.peakExecutionMemory(),
                        metrics.resultSize(),
                        rows_written,
                        rows_read,
                    )
                )
    return task_metrics
