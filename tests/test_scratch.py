"""Test that intermediate results are written to shared storage, never to node-local disk."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ductflow.sources.scratch import (
    checkpointed,
    resolve_output_folder,
    get_shared_folder,
)


def test_checkpoints_and_outputs_use_configured_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpointed(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert resolve_output_folder(spark).startswith(f"{checkpoint_dir}/")


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
