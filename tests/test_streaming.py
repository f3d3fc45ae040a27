"""Tests for streaming job edge cases, batch independence and failure recovery."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from postlytics.plans.ingest import Ingest
from postlytics.sources.filesystem import CommitLog
from postlytics.sources.schemas import CAPTURE
from postlytics.streaming.incidents import DamageEpisodesJob, NeedAlertsJob
from postlytics.streaming.job import read_tick_stream, read_parquet_stream
from postlytics.streaming.posts import FirstCapturesJob, PrepareDumpsJob
from postlytics.streaming.trends import (
    HashtagWindowsJob,
    HourlyVolumeJob,
    ViralLeaderboardJob,
)
from tests.builders import (
    time_at,
    make_edge_case_captures,
    make_post,
    write_dump,
    write_parquet,
)
from tests.comparing import assert_same_rows, collect_rows


class StreamHarness:
    """Feed batches to a job, creating a new instance for each batch to simulate a restart."""

    def __init__(self, spark, base_dir, job_class, schema=CAPTURE, **options):
        self._spark = spark
        self._folder = base_dir / "feed"
        self._schema = schema
        self.job = lambda: job_class(spark, f"{base_dir}/job", **options)
        self._batches = 0

    def deliver(self, *rows) -> list[tuple]:
        self._batches += 1
        write_parquet(self._folder / f"{self._batches}.parquet", rows, self._schema)
        return self.run()

    def run(self) -> list[tuple]:
        stream_df = read_parquet_stream(self._spark, str(self._folder), self._schema)
        self.job().start(stream_df).awaitTermination()
        return sorted(collect_rows(self.job().result()))


@pytest.mark.parametrize(
    "job_class",
    [
        FirstCapturesJob,
        HourlyVolumeJob,
        HashtagWindowsJob,
        ViralLeaderboardJob,
        NeedAlertsJob,
        DamageEpisodesJob,
    ],
)
def test_result_is_independent_of_batching_and_replay(
    spark, tmp_path, monkeypatch, job_class
):
    captures = sorted(make_edge_case_captures(), key=lambda row: row["collected_at"])
    expected = StreamHarness(spark, tmp_path / "once", job_class).deliver(*captures)
    original_apply = job_class.apply

    def apply_then_fail(job, batch_df, batch_id):
        original_apply(job, batch_df, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    harness = StreamHarness(spark, tmp_path / "batched", job_class)
    assert harness.job().result().count() == 0
    harness.deliver(*captures[:300])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job_class, "apply", apply_then_fail)
        harness.deliver(*captures[300:800])
    assert expected
    assert_same_rows(harness.deliver(*captures[800:]), expected)


@pytest.mark.parametrize("job_class", [ViralLeaderboardJob, NeedAlertsJob])
def test_recovers_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch, job_class
):
    rows = [make_post(id, "help", author=id, location="Lavo") for id in (1, 2)]
    original_add, commits = CommitLog.add, []

    def fail_after_first_commit(commit_log, entry):
        if commits:
            raise RuntimeError("stopped")
        commits.append(original_add(commit_log, entry))

    harness = StreamHarness(spark, tmp_path / "stopped", job_class)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "add", fail_after_first_commit)
        harness.deliver(*rows)
    assert (
        harness.run()
        == StreamHarness(spark, tmp_path / "smooth", job_class).deliver(*rows)
        != []
    )


def test_deduplicates_posts_keeping_first_capture(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FirstCapturesJob)
    assert harness.deliver(make_post(None)) == []
    harness.deliver(
        make_post(1, "later", collected_at=time_at(2)),
        make_post(1, "first", collected_at=time_at(1)),
    )
    assert harness.deliver(make_post(1, collected_at=time_at(9000))) == [
        (1, time_at(1), time_at(0), "first", 0)
    ]


def test_rows_over_two_hours_late_are_routed_to_late_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyVolumeJob)
    rows = [
        make_post(1, likes=4, collected_at=time_at(2)),
        make_post(2, likes=9, collected_at=time_at(2, 1)),
    ]
    assert harness.deliver(*rows, make_post(3, ts=None)) == [(time_at(0), 1, 1, 4.0, 4)]
    assert collect_rows(harness.job().late_rows().select("id")) == [(2,)]


def test_hashtag_use_counts_in_three_windows_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HashtagWindowsJob, leaders=1)
    harness.deliver(make_post(1, ts=time_at(6), tags=["a"]))
    assert harness.deliver(
        make_post(2, ts=time_at(6, -1), tags=["B", "b"], collected_at=time_at(9000))
    ) == [
        (time_at(0), 1, "b", 2),
        (time_at(2), 1, "b", 2),
        (time_at(4), 1, "b", 2),
        (time_at(6), 1, "a", 1),
    ]


def test_leaderboard_retains_peak_engagement_and_updates_ranks(spark, tmp_path):
    old_id, recent_id = 1, 2**55
    harness = StreamHarness(spark, tmp_path, ViralLeaderboardJob, leaders=2)
    harness.deliver(
        make_post(old_id, likes=9),
        make_post(recent_id, likes=5),
        make_post(recent_id + 1, likes=1),
    )
    assert harness.deliver(
        make_post(7, ts=time_at(1), repost_of=recent_id, likes=2)
    ) == [
        (old_id, 1, 9, 1, time_at(0)),
        (recent_id, 2, 5, 2, time_at(0)),
    ]
    assert harness.deliver(
        make_post(8, ts=time_at(2), repost_of=recent_id + 1, likes=20)
    ) == [
        (old_id, 2, 9, 1, time_at(0)),
        (recent_id + 1, 1, 20, 2, time_at(2)),
    ]


def test_alert_requires_two_distinct_authors_and_is_raised_once(spark, tmp_path):
    def make_request(author, hour):
        return make_post(
            hour, "help", author=author, location="Lavo, TX", ts=time_at(hour)
        )

    harness = StreamHarness(spark, tmp_path, NeedAlertsJob)
    assert harness.deliver(make_request(1, 0), make_request(1, 1)) == []
    assert harness.deliver(make_request(2, 3)) == [("lavo", time_at(0), 2, time_at(3))]
    assert harness.deliver(make_request(3, 5), make_request(4, 6)) == [
        ("lavo", time_at(0), 3, time_at(3))
    ]


def test_late_damage_report_merges_two_episodes(spark, tmp_path):
    def make_report(ts):
        return make_post(1, "outage", location="Lavo", ts=ts)

    harness = StreamHarness(spark, tmp_path, DamageEpisodesJob)
    assert (
        len(
            harness.deliver(
                make_report(time_at(0)),
                make_report(time_at(4)),
                make_report(time_at(6, 1)),
            )
        )
        == 3
    )
    assert harness.deliver(make_report(time_at(2))) == [
        ("lavo", time_at(0), time_at(4), 3),
        ("lavo", time_at(6, 1), time_at(6, 1), 1),
    ]


def backdate_one_month(path) -> None:
    os.utime(path, (time.time() - 30 * 86400,) * 2)


def test_backfilled_file_is_read_after_newer_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FirstCapturesJob)
    harness.deliver(make_post(1))
    write_parquet(tmp_path / "feed/backfill.parquet", [make_post(2)])
    backdate_one_month(tmp_path / "feed/backfill.parquet")
    assert [row[0] for row in harness.run()] == [1, 2]


def test_streaming_matches_batch_ingest_regardless_of_file_age_or_name(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"

    def make_pipeline(subdir):
        return Ingest(
            spark, str(landing_dir), *(f"{tmp_path}/{subdir}/{name}" for name in "xyz")
        )

    first_batch = ["a b.json", "notes.txt", "day=1/c.json"]
    second_batch = ["D.JSONL.GZ", "sub/e.json", "f.json.tmp", "old.json"]
    for file_names in ([], first_batch, second_batch, ["_a.json", ".b.jsonl.gz"]):
        for name in file_names:
            # The middle line is synthetic and simulates a corrupt record.
            write_dump(
                landing_dir,
                name,
                [{"text": name, "created_at": "2001-01-01"}, "cut {", {}],
            )
        if "old.json" in file_names:
            backdate_one_month(landing_dir / "old.json")
        job = PrepareDumpsJob(spark, f"{tmp_path}/job", make_pipeline("streamed"))
        job.start(read_tick_stream(spark)).awaitTermination()
    batch_pipeline = make_pipeline("batch")
    batch_pipeline.run()
    assert job.result().count() == 10
    assert_same_rows(
        collect_rows(job.result()), collect_rows(batch_pipeline.prepared.read())
    )
