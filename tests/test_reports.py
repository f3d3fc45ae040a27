"""Tests for report parameters, tie-breaking and publishing."""

import json

import pytest
from pyspark.sql.functions import expr

from postlytics.operators import reports
from postlytics.operators.places import request_to_offer_lag
from postlytics.operators.timelines import hourly_timeline
from postlytics.plans.publishing import publish_reports
from tests.builders import time_at, make_post, prepared
from tests.comparing import collect_rows
from tests.measuring import collect_task_metrics


@pytest.mark.parametrize(
    "report, parameter, value",
    [
        ("top_viral_post", "limit", 51),
        ("top_places", "limit", 0),
        ("top_places", "limit", 2001),
        ("top_hashtags", "min_len", 101),
        ("efficient_hashtags", "min_uses", 0),
        ("early_vs_late", "hours", 49),
        ("top_hours_by_engagement", "min_volume", 100_001),
    ],
)
def test_out_of_range_parameter_publishes_nothing(
    spark, tmp_path, report, parameter, value
):
    with pytest.raises(ValueError, match=parameter):
        publish_reports(
            prepared(spark, make_post(1)), str(tmp_path), {report: {parameter: value}}
        )
    assert not list(tmp_path.iterdir())


def test_publish_preserves_row_order_and_overwrites_only_reports(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publish_reports(prepared(spark, make_post(1, tags=["old"])), str(tmp_path))
    publish_reports(
        prepared(spark, make_post(1, ts=None, tags=["c", "b", "B", "a"])), str(tmp_path)
    )

    def read_report(report):
        parts = sorted((tmp_path / report).glob("part-*"))
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    assert [row["hashtag"] for row in read_report("top_hashtags")] == ["b", "a", "c"]
    assert read_report("tweets_per_hour") == [{"tweets": 1}]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_top_viral_post_prefers_original_at_peak_engagement(spark):
    posts_df = prepared(
        spark,
        make_post(5, author=5, likes=9),
        make_post(2, author=2, likes=9, repost_of=5),
        make_post(6, author=6, likes=1),
        make_post(None, author=7, likes=9, repost_of=6),
        make_post(8, author=8, likes=9, repost_of=6),
    )
    top_posts_df = reports.top_viral_post(posts_df, limit=2).select(
        "root_id", "user_handle"
    )
    assert collect_rows(top_posts_df) == [(5, "user5"), (6, "user8")]
    assert reports.top_viral_post(posts_df.drop("collected_at")).count() == 1


@pytest.mark.parametrize("dropped", [[], ["file_name"]])
def test_published_viral_posts_are_independent_of_source_files(
    spark, tmp_path, dropped
):
    captures = [
        make_post(
            5, likes=9, lang="recaptured", file_name="a", collected_at=time_at(2)
        ),
        make_post(5, likes=9, lang="shown", file_name="b", collected_at=time_at(1)),
        make_post(5, likes=8, lang="below the peak", file_name="c"),
        make_post(2, likes=9, lang="repost", file_name="d", repost_of=5),
        make_post(None, likes=8, lang="no id", file_name="e", repost_of=6),
        make_post(8, likes=8, lang="shown", file_name="f", repost_of=6),
        make_post(
            None,
            likes=7,
            lang="later",
            file_name="g",
            repost_of=7,
            collected_at=time_at(1),
        ),
        make_post(None, None, likes=7, lang="shown", file_name="h", repost_of=7),
        make_post(10, likes=6, lang="shown", file_name=None),
        make_post(11, likes=5, lang="shown", file_name=""),
        make_post(12, likes=5, lang="beyond the limit", file_name="b"),
        make_post(13, likes=None, file_name="i"),
        make_post(None, likes=99, file_name="j"),
    ]
    posts_df = prepared(spark, *captures, *captures).drop(*dropped)
    publish_reports(posts_df, str(tmp_path), {"top_viral_post": {"limit": 5}})
    expected_df = reports.top_viral_post(posts_df, limit=5)
    published = spark.read.json(
        f"{tmp_path}/top_viral_post", expected_df.schema
    ).collect()
    assert [(row.root_id, row.lang) for row in published] == [
        (id, "shown") for id in (5, 6, 7, 10, 11)
    ]
    assert published == expected_df.collect()


def test_task_memory_does_not_grow_with_reposts_tied_at_peak(spark):
    repost_df = prepared(spark, make_post(None, likes=9, repost_of=1))

    def measure_peak_memory(max_id):
        tied_df = repost_df.withColumn("id", expr(f"explode(sequence({max_id}L, 2L))"))
        report_df = reports.top_viral_post(
            tied_df.withColumn("lang", expr("string(id)"))
        )
        rows = []
        tasks = collect_task_metrics(spark, lambda: rows.extend(report_df.collect()))
        assert [(row.root_id, row.engagement, row.lang) for row in rows] == [
            (1, 9, "2")
        ]
        return max(task.memory for task in tasks)

    assert measure_peak_memory(50_000) == measure_peak_memory(5)


def test_hashtag_length_is_measured_in_code_points(spark):
    posts_df = prepared(spark, make_post(1, tags=["𝒜", "ab", "", None]))
    assert collect_rows(reports.top_hashtags(posts_df, min_len=2)) == [("ab", 1)]


def test_early_vs_late_handles_nonconsecutive_and_missing_hours(spark):
    undated = make_post(1, ts=None, likes=None)
    posts_df = prepared(
        spark, undated, make_post(2, likes=4), make_post(3, ts=time_at(30), likes=6)
    )
    assert collect_rows(reports.early_vs_late(posts_df)) == [
        ("early", 2, 5.0, 10),
        ("late", 1, None, None),
    ]
    one_hour_df = reports.early_vs_late(posts_df, hours=1)
    assert collect_rows(one_hour_df) == [("early", 1, 4.0, 4), ("late", 2, 6.0, 6)]
    assert collect_rows(reports.early_vs_late(prepared(spark, undated))) == [
        ("late", 1, None, None)
    ]
    assert collect_rows(reports.early_vs_late(prepared(spark, make_post(1)), 48)) == [
        ("early", 1, 0.0, 0)
    ]


def test_timeline_fills_multi_year_gap(spark):
    timeline_df = hourly_timeline(
        prepared(spark, make_post(1), make_post(2, ts=time_at(25_000)))
    )
    totals_df = timeline_df.selectExpr(
        "count(*)", "count(DISTINCT hour_ms)", "sum(tweets)"
    )
    assert collect_rows(totals_df) == [(25_001, 25_001, 2)]


def test_request_matches_next_offer_within_24_hours_inclusive(spark):
    def compute_lags(*posts):
        lags_df = request_to_offer_lag(prepared(spark, *posts))
        return sorted(collect_rows(lags_df.select("id", "offer_id", "lag_seconds")))

    assert compute_lags(
        make_post(1, "help", location="Lavo", ts=time_at(0, -0.5)),
        make_post(2, "help", location="Lavo", ts=time_at(0)),
        make_post(3, "help", location="Lavo", ts=time_at(23, 0.5)),
        make_post(4, "help", location="Lavo", ts=time_at(24)),
        make_post(5, "help", location="Lavo", ts=time_at(24, 1)),
        make_post(6, "help", location="Busko", ts=time_at(24)),
        make_post(8, "donate", location="Lavo", ts=time_at(24)),
        make_post(7, "donate", location="Lavo", ts=time_at(24)),
    ) == [
        (1, None, None),
        (2, 7, 86400),
        (3, 7, 3599),
        (4, 7, 0),
        (5, None, None),
        (6, None, None),
    ]
