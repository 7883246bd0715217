"""Test that intermediate results use the shared checkpoint directory, which clusters must set."""

from types import SimpleNamespace

import pytest

from wagelens import workspace


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpointed_df = workspace.checkpoint_to_parquet(spark.range(3))
    assert checkpointed_df.count() == 3
    checkpoint_dir = workspace.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in checkpointed_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
