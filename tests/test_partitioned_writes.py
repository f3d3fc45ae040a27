"""Tests for writing output partitioned by source file without buffering a task's rows in memory."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from postlytics.session import OPEN_FILES_PER_TASK, OPEN_FILES_SETTING, unsorted_writes
from postlytics.sources.per_file import PerFileStore
from tests.measuring import collect_task_metrics


def make_interleaved_df(spark, num_files: int):
    return spark.range(600, numPartitions=2).selectExpr(
        "id", f"'f' || id % {num_files} AS file_name"
    )


def test_store_writes_without_buffering_below_open_file_limit(spark, tmp_path):
    df = make_interleaved_df(spark, 3)
    store = PerFileStore(spark, str(tmp_path))
    tasks = collect_task_metrics(spark, lambda: store.replace(df))
    assert [(task.rows_written, task.memory) for task in tasks] == [(300, 0), (300, 0)]
    assert sorted(store.read().collect()) == df.collect()


def test_store_partitions_correctly_above_open_file_limit(spark, tmp_path):
    df = make_interleaved_df(spark, 3 * OPEN_FILES_PER_TASK)
    store = PerFileStore(spark, str(tmp_path))
    store.replace(df)
    assert sorted(store.read().collect()) == df.collect()


def test_open_file_limit_is_unset_after_last_write_even_on_failure(spark):
    session = spark.newSession()
    first_write = ExitStack()
    first_write.enter_context(unsorted_writes(session))
    with pytest.raises(InterruptedError), unsorted_writes(session):
        first_write.close()
        assert session.conf.get(OPEN_FILES_SETTING) == str(OPEN_FILES_PER_TASK)
        raise InterruptedError
    assert session.conf.get(OPEN_FILES_SETTING, None) is None


def test_preserves_user_configured_open_file_limit(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 0)
    with unsorted_writes(session):
        assert session.conf.get(OPEN_FILES_SETTING) == "0"
    assert session.conf.get(OPEN_FILES_SETTING, None) == "0"
