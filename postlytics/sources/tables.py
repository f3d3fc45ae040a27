"""Parquet input tables for the named queries, and small tables built from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from postlytics.sources.filesystem import read_parquet
from postlytics.sources.schemas import (
    CAPTURE,
    INT,
    LONG,
    SCORE_REQUEST,
    TEXT,
    TIMESTAMP,
    record,
)

TABLES = {
    "raw_posts": CAPTURE,
    "post_lines": record(line_id=LONG, file_name=TEXT, line=TEXT),
    "landing_files": record(file_name=TEXT, arrived_at=TIMESTAMP),
    "score_requests": SCORE_REQUEST,
    "hand_labels": record(post_id=LONG, class_idx=INT, labeled_at=TIMESTAMP),
    "keyword_rules": record(class_idx=INT, kind=TEXT, keyword=TEXT),
    "stop_words": record(word=TEXT),
    "delete_notices": record(notice_id=LONG, post_id=LONG, received_at=TIMESTAMP),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return read_parquet(spark, TABLES[name], f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from dictionaries that evaluates without a Python worker.

    ``schema_ddl`` is a DDL string such as ``"step int, name string"``.
    """
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
