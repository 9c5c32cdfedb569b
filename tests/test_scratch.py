"""Intermediate results are written to the shared checkpoint directory, and each job cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from timepoint.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from timepoint.workers import run_concurrently


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        thread_df = run_concurrently(
            spark, {"table": lambda: materialize(spark.range(2))}
        )["table"]
        scoped_dirs = [get_table_dir(thread_df), get_table_dir(materialize(outer_df))]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert outer_df.count() == 3
    assert get_table_dir(outer_df).parent == Path(
        urlparse(get_checkpoint_dir(spark)).path
    )
