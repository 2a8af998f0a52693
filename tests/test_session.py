"""Tests for the checkpoint and scratch directories that hold intermediate data."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tickloom.session import materialize, new_scratch_path, get_shared_dir


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert (
        checkpoint_dir
        in new_scratch_path(spark, "store")
        != new_scratch_path(spark, "store")
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
