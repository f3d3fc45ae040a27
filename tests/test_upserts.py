"""Tests that merged tables are independent of batching and recover from interrupted merges."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from postlytics.plans.upserts import AuthorProfiles, HashtagTotals, LatestPosts
from postlytics.sources.filesystem import CommitLog
from postlytics.sources.merged_table import RUNS_PER_COMPACTION, MergedTable, sum_by
from postlytics.sources.schemas import LONG, record
from tests.builders import time_at, make_df, make_edge_case_captures, make_post
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("table_class", [LatestPosts, AuthorProfiles, HashtagTotals])
def test_merge_is_independent_of_batching_order_and_replay(
    spark, tmp_path, table_class
):
    captures = make_edge_case_captures(300)
    single_batch_table = table_class(spark, f"{tmp_path}/once")
    single_batch_table.merge(make_df(spark, captures))

    files = sorted({row["file_name"] for row in captures})
    random.Random(1).shuffle(files)
    for batch_files in (files[20:], files[:10], [], files[20:], files[5:25]):
        batch = [row for row in captures if row["file_name"] in batch_files]
        table_class(spark, f"{tmp_path}/batched").merge(make_df(spark, batch))
    batched_df = table_class(spark, f"{tmp_path}/batched").read()
    assert_same_rows(collect_rows(batched_df), collect_rows(single_batch_table.read()))


def test_upsert_keeps_latest_capture_even_with_null_values(spark, tmp_path):
    table = LatestPosts(spark, str(tmp_path))
    table.merge(
        make_df(
            spark, [make_post(1, None, ts=None, likes=None, collected_at=time_at(5))]
        )
    )
    table.merge(
        make_df(
            spark, [make_post(1, "older", likes=9, location="NYC"), make_post(None)]
        )
    )
    assert collect_rows(table.read()) == [
        (1, time_at(0), time_at(5), None, None, None, "")
    ]


def test_profile_timestamp_ties_are_broken_by_highest_post_id(spark, tmp_path):
    table = AuthorProfiles(spark, str(tmp_path))
    table.merge(make_df(spark, [make_post(7, location="NYC", ts=time_at(2))]))
    table.merge(
        make_df(
            spark,
            [
                make_post(None, ts=time_at(2)),
                make_post(6, ts=time_at(2)),
                make_post(9, ts=time_at(1)),
            ],
        )
    )
    assert collect_rows(table.read()) == [
        (1, None, "user1", "NYC", False, "new york", time_at(1), time_at(2))
    ]


def test_interrupted_merge_is_atomic_and_retry_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    table = HashtagTotals(spark, str(tmp_path))
    table.merge(make_df(spark, [make_post(1, ts=None, tags=["A", "a"], likes=3)]))
    second_batch_df = make_df(
        spark, [make_post(2, ts=None, tags=["a"], likes=None, file_name="b.jsonl")]
    )

    def interrupt_commit(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "add", interrupt_commit)
        table.merge(second_batch_df)
    assert collect_rows(table.read()) == [(None, "a", 2, 3.0, 6)]
    table.merge(second_batch_df)
    assert collect_rows(table.read()) == [(None, "a", 3, 3.0, 6)]


def make_counter_table(spark, table_dir) -> MergedTable:
    return MergedTable(
        spark, str(table_dir), record(key=LONG, n=LONG), sum_by("key"), "key"
    )


def make_unit_counts(spark, *range_args):
    return spark.range(*range_args).selectExpr("id AS key", "1L AS n")


def rows_written(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(part).num_rows for part in table_dir.glob("data/*/rows/part-*")
    )


def test_sparse_merge_writes_only_updated_keys(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    assert table.read().count() == 0 and table.superseded_folders() == []
    table.merge(make_unit_counts(spark, 100_000), batch_id=0)
    for _ in range(2):
        table.merge(make_unit_counts(spark, 0, 100_000, 1000), batch_id=1)
    assert rows_written(tmp_path) == 100_100
    assert sorted(collect_rows(table.read().groupBy("n").count())) == [
        (1, 99_900),
        (2, 100),
    ]


def test_compaction_rewrites_only_small_runs_and_retains_old_files(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.merge(make_unit_counts(spark, 500_000))
    for i in range(RUNS_PER_COMPACTION):
        snapshot_df = table.read()
        table.merge(
            make_unit_counts(spark, 10), sources=spark.sql(f"SELECT 'file {i}'")
        )
    assert (
        len(table.superseded_folders())
        == table.merged_sources().count()
        == RUNS_PER_COMPACTION
    )
    assert rows_written(tmp_path) == 500_000 + 10 * RUNS_PER_COMPACTION + 10
    assert collect_rows(table.read(col("key") == 3)) == [(3, 1 + RUNS_PER_COMPACTION)]
    assert collect_rows(snapshot_df.filter("key = 3")) == [(3, RUNS_PER_COMPACTION)]


def test_lookup_pushes_down_separate_range_for_outlier_key(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.merge(make_unit_counts(spark, 100_000))
    result_df = table.read_near(
        make_unit_counts(spark, 99_990, 100_020).union(make_unit_counts(spark, 5, 6))
    )
    assert sorted(key for key, _ in collect_rows(result_df)) == [
        5,
        *range(99_990, 100_000),
    ]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(key"
        in result_df._jdf.queryExecution().toString()
    )
