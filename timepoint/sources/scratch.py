"""Intermediate results. They are kept under ``spark.checkpoint.dir``, so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from timepoint.sources.files import StoragePath

_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without the setting."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="timepoint-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, registered for cleanup if a scratch scope is active."""
    temp_path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/timepoint-{label}-{uuid.uuid4().hex}"
    )
    if (temp_paths := _scoped_temp_dirs.get()) is not None:
        temp_paths.append(temp_path)
    return temp_path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary directories created inside this context.

    DataFrames computed in the context may read from those directories, so consume or write them before it exits.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_dirs.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_path in temp_paths:
            StoragePath(spark, temp_path).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage, so downstream branches do not rescan the source tables. It also gives Spark accurate
    size statistics, so the result is broadcast if and only if it is small.
    """
    spark = rows.sparkSession
    temp_path = new_temp_path(spark, "table")
    rows.write.parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)
