"""Compute all standard reports from one load of the posts and write them as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from postlytics.functions.posts import root_id
from postlytics.operators.reports import (
    REPORTS,
    find_viral_post_files,
    get_viral_posts,
    get_top_viral_roots,
)
from postlytics.session import run_concurrently
from postlytics.sources.exports import export_json
from postlytics.sources.filesystem import escape_glob
from postlytics.sources.schemas import DOUBLE, LONG, TEXT, record
from postlytics.sources.tables import literal_table

_VIRAL_REPORT_NAME = "top_viral_post"

# All columns used by the other ten reports, plus those needed to locate the viral report's posts.
_SHARED_COLUMNS = (
    "possibly_sensitive",
    "hour_ts",
    "hour_of_day",
    "verified",
    "engagement",
    "hashtags_arr",
    "has_mentions",
    "place_norm",
    "id",
    "is_rt",
    "file_name",
)

# Each report has exactly one of these columns; its sum is the report's control total.
_MEASURE_COLUMNS = ("tot_rows", "tweets", "uses", "volume", "engagement")

# Key columns of each multi-row report.
_REPORT_KEY_COLUMNS = {
    "top_viral_post": ["root_id"],
    "tweets_per_hour": ["hour"],
    "top_hashtags": ["hashtag"],
    "top_places": ["place"],
    "sensitive_stats": ["possibly_sensitive"],
    "efficient_hashtags": ["hashtag"],
    "geo_temporal_hotspots": ["place", "hour"],
    "early_vs_late": ["phase"],
    "mentions_impact": ["verified", "has_mentions"],
    "top_hours_by_engagement": ["hour"],
}


def publish_reports(
    posts: DataFrame,
    folder: str,
    parameters: Mapping[str, Mapping[str, int]] | None = None,
) -> None:
    """Write each report in row order to ``<folder>/<report>``, overwriting existing output.

    ``parameters`` maps a report's name to its arguments. All are validated before anything is
    written. Every report uses the files that ``posts`` listed when it was loaded, and the few
    narrow columns that they share are derived once and cached. Only the files that contain the
    most viral posts, identified by ``file_name``, are read a second time.
    """
    parameters = parameters or {}
    unknown = parameters.keys() - REPORTS.keys()
    if unknown:
        raise ValueError(f"Unknown reports: {sorted(unknown)}")
    if "file_name" not in posts.columns:
        posts = posts.withColumn("file_name", lit(None).cast(TEXT))
    cached_posts = posts.select(*_SHARED_COLUMNS, root_id().alias("root_id")).persist()
    try:
        results = {
            name: build_report(cached_posts, **parameters.get(name, {}))
            for name, build_report in REPORTS.items()
            if name != _VIRAL_REPORT_NAME
        }
        # This step materializes the cache before the reports read it concurrently.
        results[_VIRAL_REPORT_NAME] = _build_viral_report(
            posts, cached_posts, **parameters.get(_VIRAL_REPORT_NAME, {})
        )
        run_concurrently(
            posts.sparkSession,
            lambda name: export_json(results[name], folder, name),
            results,
        )
    finally:
        cached_posts.unpersist()


def _build_viral_report(
    posts: DataFrame, cached_posts: DataFrame, limit: int = 1
) -> DataFrame:
    """Build the viral report, using ``cached_posts`` to prune the files read from ``posts``."""
    ranked_roots = get_top_viral_roots(cached_posts, limit)
    root_rows = [row.asDict() for row in ranked_roots.collect()]
    top_roots = literal_table(
        posts.sparkSession, root_rows, ranked_roots.schema.toDDL()
    )
    files = {
        name for (name,) in find_viral_post_files(cached_posts, top_roots).collect()
    }
    file_filter = col("file_name").isin(files) | isnull("file_name")
    return get_viral_posts(posts.filter(file_filter), top_roots, limit)


def read_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all published reports into a common schema, with each row's 1-based ``position``.

    ``item`` concatenates the row's keys with ``|`` and ``amount`` is its main measure.
    """
    item = lit("")
    for name, keys in _REPORT_KEY_COLUMNS.items():
        row_key = concat_ws("|", *(coalesce(key, lit("null")) for key in keys))
        item = when(col("report") == name, row_key).otherwise(item)
    write_order_window = Window.partitionBy("report").orderBy("part", "offset", "line")
    return _read_published_reports(spark, folder).select(
        "report",
        row_number().over(write_order_window).alias("position"),
        item.alias("item"),
        coalesce(*_MEASURE_COLUMNS).alias("amount"),
        "avg_engagement",
        "tot_engagement",
    )


def _read_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    schema = record(
        **{key: TEXT for keys in _REPORT_KEY_COLUMNS.values() for key in keys},
        **dict.fromkeys((*_MEASURE_COLUMNS, "tot_engagement"), LONG),
        avg_engagement=DOUBLE,
    )
    df = spark.read.schema(schema).json(
        [escape_glob(f"{folder}/{name}") for name in REPORTS]
    )
    return df.selectExpr(
        "*",
        "split_part(_metadata.file_path, '/', -2) AS report",
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS line",
    )


def read_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published reports back and return each one's row count and control total."""
    measures = _read_published_reports(spark, folder).select(
        "report", coalesce(*_MEASURE_COLUMNS).alias("measure")
    )
    all_reports = literal_table(
        spark, ({"report": name} for name in REPORTS), "report string, measure bigint"
    )
    return (
        measures.union(all_reports)
        .groupBy("report")
        .agg(
            expr("count(measure) AS result_rows"),
            expr("coalesce(sum(measure), 0) AS total"),
        )
    )
