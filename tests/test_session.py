"""Tests for checkpoint and scratch directory configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from postlytics.session import truncate_lineage, new_scratch_path, get_shared_folder


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoints_and_scratch_data_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    truncate_lineage(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert new_scratch_path(spark, "a").startswith(f"{checkpoint_dir}/a-")
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_cluster_uses_configured_checkpoint_dir():
    spark = session_stub("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_config_overrides_existing_checkpoint_dir():
    spark = session_stub("yarn", "hdfs:///shared")
    spark.sparkContext.getCheckpointDir.return_value = "file:/var/local/1234"
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub(master, None))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session_stub("local[2]", None))).is_dir()
