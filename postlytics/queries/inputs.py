"""Input loaders shared by most named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.classifier.features import build_stop_words
from postlytics.operators.labelling import with_keyword_label
from postlytics.operators.preparation import prepare
from postlytics.sources.tables import read_table


def load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all captures with their derived columns. Spark prunes any that a query does not use."""
    return prepare(load_captures(spark, data_dir))


def load_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_keyword_label(prepared(spark, data_dir))


def hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hand_labels")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stop_words(spark, read_table(spark, data_dir, "stop_words"))
