"""Tests for the scratch paths that store intermediate results."""

from types import SimpleNamespace

import pytest

from sendtally.session import CHECKPOINT_DIR_KEY, new_scratch_path


def make_mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first, second = (new_scratch_path(spark, "trial") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/trial-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_mock_cluster_session({}), "trial")
