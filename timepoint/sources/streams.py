"""Streaming file sources for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from timepoint.errors import MissingInputError
from timepoint.sources.conform import conform_to_schema, read_parquet_schema
from timepoint.sources.files import StoragePath

# Cap the micro-batch size when processing a backlog, to limit the work lost in a failure.
_MAX_BYTES_PER_TRIGGER = 256 * 2**30


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by ``files_per_batch`` if given, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``. New files must have the same column types."""
    location = StoragePath(spark, path)
    if not location.exists():
        raise MissingInputError(f"there is no table to stream at {path}")
    source_schema = read_parquet_schema(spark, path) or schema
    if location.is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
        parent_dir, _, file_name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return conform_to_schema(
        create_stream_reader(spark, files_per_batch)
        .schema(source_schema)
        .parquet(str(path)),
        schema,
        str(location),
    )
