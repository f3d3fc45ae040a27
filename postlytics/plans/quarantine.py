"""Quarantine corrupt lines from dump files for inspection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from postlytics.operators.skew import add_salt, join_salted, collect_salts
from postlytics.sources.dumps import parse_lines, read_lines
from postlytics.sources.filesystem import read_parquet
from postlytics.sources.schemas import POST


@dataclass(frozen=True)
class QuarantineResult:
    """The valid posts of a landing folder, and its quarantined lines with per-file counts."""

    posts: DataFrame
    rejected: DataFrame


def quarantine_corrupt_lines(
    spark: SparkSession, landing: str, quarantine: str
) -> QuarantineResult:
    """Parse the landing folder once and write the result to ``<quarantine>/lines``.

    Corrupt lines go unchanged to partition ``verdict=corrupt``, parsed posts to ``verdict=good``.
    ``file_good`` and ``file_corrupt`` distinguish an isolated corrupt line from a corrupt file.
    """
    parsed_lines = parse_lines(read_lines(spark, landing), POST).selectExpr(
        "file_name",
        "collected_at",
        "if(good, post, NULL) AS post",
        "if(good, NULL, line) AS line",
        "if(good, 'good', 'corrupt') AS verdict",
    )
    path = f"{quarantine}/lines"
    writer = parsed_lines.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")

    stored_lines = read_parquet(spark, parsed_lines.schema, path)
    is_valid = col("verdict") == "good"
    corrupt_lines = add_salt(
        stored_lines.filter(~is_valid).select("file_name", "line"),
        "_metadata.row_index",
    )
    valid_counts = stored_lines.groupBy("file_name").agg(
        count_if(is_valid).alias("file_good")
    )
    corrupt_counts = corrupt_lines.groupBy("file_name").agg(
        expr("count(*) AS file_corrupt"), collect_salts()
    )
    rejected = join_salted(
        corrupt_lines, valid_counts.join(corrupt_counts, "file_name"), ["file_name"]
    )
    fields = (f"post.{name}" for name in POST.names)
    return QuarantineResult(
        stored_lines.filter(is_valid).select(*fields, "file_name", "collected_at"),
        rejected,
    )
