"""Tests that intermediate tables use the checkpoint directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from depcensus import storage


def test_work_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = storage.materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with storage.work_scope():
        rolling_table, df = storage.RollingTable(), outer_df
        for _ in range(3):
            df, metrics = rolling_table.save(df.union(df), rows=F.count("*"))
        assert metrics == {"rows": 24}
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
