"""Compare named queries with their DuckDB SQL equivalents on sample, edge-case and empty tables."""

import pytest
from postlytics.queries import (
    hashtags,
    models,
    preparation,
)
from tests.comparing import assert_matches_sql


def test_load_first_files_matches_sql(spark, sample_dir, odd_dir):
    for data_dir in (sample_dir, odd_dir):
        loaded_df = preparation.load_first_files(spark, data_dir)
        assert_matches_sql(loaded_df, data_dir, preparation.FIRST_FILES_SQL)


def test_retrain_model_status_matches_sql(spark, odd_dir):
    statuses_df = models.retrain_model_status(spark, odd_dir)
    assert_matches_sql(statuses_df, odd_dir, models.MODEL_STATUSES_SQL)
