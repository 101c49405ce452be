"""Test scratch path resolution for intermediate data."""

from unittest.mock import MagicMock

import pytest

from distillframe.session import scratch_path


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "test")
    second = scratch_path(spark, "test")
    assert first != second
    assert first.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_path(mock_spark, "test")
