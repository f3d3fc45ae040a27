"""Tests that approximate aggregations stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import expr

from postlytics.operators.estimates import authors_per_hashtag, frequent_hashtags
from postlytics.queries import estimates
from postlytics.queries.shared_sql import WITH_POSTS
from tests.builders import make_post, write_tables
from tests.comparing import connect, collect_rows


def query_exact_results(data_dir, sql, keys=1) -> dict:
    with connect(data_dir) as connection:
        return {
            row[:keys]: row[keys:]
            for row in connection.sql(f"{WITH_POSTS} {sql}").fetchall()
        }


def collect_by_key(df, keys=1) -> dict:
    return {row[:keys]: row[keys:] for row in collect_rows(df)}


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_authors_per_hashtag(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        "SELECT hashtag, count(*), count(DISTINCT author) FROM tag_uses GROUP BY 1",
    )
    expected = {
        tag: (uses, approx_count(authors)) for tag, (uses, authors) in exact.items()
    }
    assert (
        collect_by_key(estimates.approx_distinct_authors(spark, data_dir)) == expected
    )


def test_author_estimates_are_invariant_to_duplicates_order_and_partitioning(spark):
    posts = spark.range(200_000, numPartitions=1).selectExpr(
        "named_struct('id', id) AS user",
        "array('storm', string(id % 150)) AS hashtags_arr",
    )
    baseline = collect_by_key(authors_per_hashtag(posts).drop("uses"))
    assert baseline["storm",] == (approx_count(200_000),)
    assert (
        collect_by_key(
            authors_per_hashtag(posts.union(posts).repartition(5)).drop("uses")
        )
        == baseline
    )


def test_rolling_authors(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """, dated AS (SELECT ts::DATE AS day, label, author FROM posts
                       WHERE ts IS NOT NULL AND author IS NOT NULL)
        SELECT day, label, count(*), count(DISTINCT author),
            (SELECT count(DISTINCT author) FROM dated w
             WHERE w.label = d.label AND w.day BETWEEN d.day - 6 AND d.day)
        FROM dated d GROUP BY day, label""",
        keys=2,
    )
    expected = {
        key: (rows, approx_count(daily), approx_count(weekly))
        for key, (rows, daily, weekly) in exact.items()
    }
    assert (
        collect_by_key(estimates.approx_rolling_authors(spark, data_dir), keys=2)
        == expected
    )


def test_engagement_quantiles(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT label, is_rt, list(engagement ORDER BY engagement) FROM posts
        WHERE engagement IS NOT NULL GROUP BY 1, 2""",
        keys=2,
    )
    actual = collect_by_key(
        estimates.approx_engagement_quantiles(spark, data_dir), keys=2
    )
    assert actual.keys() == exact.keys()
    for key, (n, max_value, *quantiles) in actual.items():
        (values,) = exact[key]
        assert (n, max_value) == (len(values), values[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quantile
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def assert_frequent_hashtags(actual: dict, exact_counts: dict):
    total = sum(exact_counts.values())
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for tag, (estimate, total_uses) in actual.items():
        assert total_uses == total and exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= math.ceil(0.001 * total)


def test_frequent_hashtags(spark, data_dir):
    exact = query_exact_results(
        data_dir, "SELECT hashtag, count(*) FROM tag_uses GROUP BY 1"
    )
    actual = collect_by_key(estimates.approx_frequent_hashtags(spark, data_dir))
    assert_frequent_hashtags(actual, {tag: count for tag, (count,) in exact.items()})


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 < 30 THEN 'often' || id % 200 ELSE string(id) END"
    posts = spark.range(200_000, numPartitions=4).selectExpr(
        f"array({tag_expr}) AS hashtags_arr"
    )
    exact = collect_by_key(posts.groupBy(expr("hashtags_arr[0]")).count())
    assert_frequent_hashtags(
        collect_by_key(frequent_hashtags(posts)),
        {tag: n for tag, (n,) in exact.items()},
    )


def assert_sample_is_representative(spark, data_dir):
    exact = query_exact_results(
        data_dir, "SELECT hour_of_day, count(*) FROM posts GROUP BY 1"
    )
    actual = collect_by_key(estimates.sampled_hour_estimates(spark, data_dir))
    assert sorted(actual) == [(hour,) for hour in range(24)]
    for hour, (sample_count, estimate) in actual.items():
        (exact_count,) = exact.get(hour, (0,))
        assert sample_count <= exact_count and estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 15 * math.sqrt(exact_count) + 20
    return actual


def test_sampled_hour_estimates_are_invariant_to_input_splits(
    spark, data_dir, settings
):
    baseline = assert_sample_is_representative(spark, data_dir)
    settings({"spark.sql.files.maxPartitionBytes": "50000"})
    assert assert_sample_is_representative(spark, data_dir) == baseline


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    assert_sample_is_representative(
        spark, write_tables(tmp_path, raw_posts=[make_post(1)] * 5000)
    )
