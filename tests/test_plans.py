"""Physical plan properties that keep jobs fast and limit data skew at scale."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from postlytics.operators.reports import top_places
from postlytics.operators.reposts import peak_rows
from postlytics.operators.skew import join_lookup, with_group_totals
from postlytics.queries import (
    activity,
    estimates,
    hashtags,
    labels,
    network,
    places,
    preparation,
    reports,
)
from tests.builders import make_df
from tests.comparing import collect_rows

# Number of posts scans per query. A second scan reads only ids and counters or tags.
EXPECTED_SCAN_COUNTS = {
    preparation.ingest_quality: 2,
    reports.top_viral_post: 2,
    reports.top_places: 1,
    reports.early_vs_late: 1,
    activity.class_timeline: 1,
    labels.label_catalogue: 1,
    places.request_to_offer_lag: 2,
    places.place_volume_spikes: 1,
    hashtags.top_hashtags_per_place: 1,
    hashtags.hashtag_pairs: 1,
    hashtags.hashtag_root_engagement: 2,
    network.root_peak_rows: 1,
    network.retweet_cascades: 2,
    network.author_reach: 1,
}


def executed_plan_nodes(df) -> list[str]:
    """Run the query and describe each operator in its final plan, including subqueries."""
    df.collect()

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    descriptions = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        descriptions.append(node.simpleString(1000))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += to_list(node.children()) + to_list(node.subqueries())
    return descriptions


def rows_per_task(df) -> list[int]:
    counts_df = df.withColumn("task", spark_partition_id()).groupBy("task").count()
    return [count for _, count in collect_rows(counts_df)]


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "query", EXPECTED_SCAN_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_scans_and_no_expensive_nodes(
    spark, sample_dir, no_broadcasts, query
):
    nodes = executed_plan_nodes(query(spark, sample_dir))
    assert (
        sum(node.startswith("FileScan") for node in nodes)
        == EXPECTED_SCAN_COUNTS[query]
    )
    assert not [
        node for node in nodes if re.match(r"\w*(Cartesian|NestedLoop|Python)", node)
    ]


def test_report_prunes_unused_nested_fields(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    nodes = executed_plan_nodes(activity.hourly_timeline(spark, sample_dir))
    (scan,) = (node for node in nodes if node.startswith("FileScan"))
    assert (
        "retweeted_status:struct<favorite_count:bigint,retweet_count:bigint,id:bigint>"
        in scan
    )
    assert "user" not in scan.partition("ReadSchema")[2]


def test_place_filter_does_not_recompute_place(spark, sample_dir):
    assert (
        "".join(executed_plan_nodes(reports.top_places(spark, sample_dir))).count(
            "los angeles"
        )
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    nodes = executed_plan_nodes(places.top_requests_per_place(spark, sample_dir))
    assert any(
        node.startswith("WindowGroupLimit") and "Partial" in node for node in nodes
    )


def test_skewed_key_is_distributed_across_partitions(spark, settings, no_broadcasts):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    totals_df = with_group_totals(
        skewed_df, "key", expr("count(*) AS size"), spread_by="id"
    )
    enriched_df = join_lookup(
        skewed_df, spark.range(100).toDF("key"), "key", spread_by="id", how="left"
    )
    for joined_df in (totals_df, enriched_df):
        counts = rows_per_task(joined_df)
        assert sum(counts) == 20_000 and max(counts) < 4_000
    assert sorted(collect_rows(totals_df.groupBy("size").count())) == [
        (1, 10_000),
        (10_000, 10_000),
    ]


def test_duplicate_peak_rows_are_distributed_across_partitions(
    spark, settings, no_broadcasts
):
    settings({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(1_000_005).selectExpr(
        "least(id, 1) AS id",
        "named_struct('id', bigint(NULL)) AS retweeted_status",
        "5L AS engagement",
        "false AS is_rt",
    )
    counts = rows_per_task(peak_rows(duplicates_df))
    assert sum(counts) == 1_000_005 and max(counts) < 300_000


def test_salted_join_supports_aqe_skew_splitting(spark, settings, no_broadcasts):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr("least(id, 20) AS key")
    totals_df = with_group_totals(
        skewed_df, "key", expr("count(*) AS size"), spread_by="key"
    )
    count_df = totals_df.selectExpr("count(*)")
    assert any("skew=true" in node for node in executed_plan_nodes(count_df))
    assert collect_rows(count_df) == [(400_000,)]


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_authors,
        estimates.approx_engagement_quantiles,
        places.needs_vs_offers_by_place,
        places.top_requests_per_place,
    ],
)
def test_scans_avoid_coalesce_and_prune_unused_columns(
    spark, sample_dir, settings, query
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    nodes = executed_plan_nodes(query(spark, sample_dir))
    assert not [node for node in nodes if node.startswith("Coalesce")]
    assert not [
        node for node in nodes if node.startswith("FileScan") and "description" in node
    ]


def test_relabelling_sends_only_text_to_python_udf(spark, sample_dir):
    nodes = executed_plan_nodes(labels.relabel_with_rules(spark, sample_dir))
    (udf_node,) = (node for node in nodes if node.startswith("ArrowEvalPython"))
    assert "hashtags" not in udf_node
