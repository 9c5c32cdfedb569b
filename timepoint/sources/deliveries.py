"""Read raw timetable archives and delay files from a Parquet table or a directory of files.

In a directory, the feed name is the file's top-level subdirectory (``<feed>/2025-10-01.zip``). For a file at the
root, or one passed directly, it is the file stem (``<feed>.zip``). A file's ID is a hash of its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    make_valid_utf8,
    regexp_replace,
    substr,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from timepoint.errors import MissingInputError
from timepoint.sources import schemas
from timepoint.sources.files import StoragePath
from timepoint.sources.frames import create_empty_df
from timepoint.sources.streams import create_stream_reader, read_parquet_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the timetable ZIPs at ``location``, which must exist."""
    if not StoragePath(spark, location).exists():
        raise MissingInputError(f"there are no timetable archives at {location}")
    return _read_deliveries(spark, location, "*.zip", schemas.ARCHIVES)


def read_delay_files(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the delay CSVs at ``location``. Delays are optional, so a missing location yields an empty DataFrame."""
    if location is None or not StoragePath(spark, location).exists():
        return create_empty_df(spark, schemas.DELAY_FILES)
    return _read_deliveries(spark, location, "*.csv", schemas.DELAY_FILES)


def stream_delay_files(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the delay CSVs at ``location`` as a streaming DataFrame."""
    if _is_parquet_table(location):
        return read_parquet_stream(
            spark, location, schemas.DELAY_FILES, files_per_batch
        )
    reader = create_stream_reader(spark, files_per_batch).schema(_BINARY_FILE_SCHEMA)
    return _as_deliveries(
        _list_files(reader, location, "*.csv"), location, schemas.DELAY_FILES
    )


def fingerprint(spark: SparkSession, location: str | None) -> str:
    """Hash the file metadata at ``location`` to detect added, removed or rewritten files. No content is read."""
    if location is None or not StoragePath(spark, location).exists():
        return "absent"
    files = _list_files(spark.read, location, "*")
    n_files, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def _is_parquet_table(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def _read_deliveries(
    spark: SparkSession, location: str, pattern: str, schema: StructType
) -> DataFrame:
    if _is_parquet_table(location):
        return spark.read.schema(schema).parquet(str(location))
    return _as_deliveries(_list_files(spark.read, location, pattern), location, schema)


def _list_files(
    reader: DataFrameReader | DataStreamReader, location: str, pattern: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(str(location))
    )


def _as_deliveries(files: DataFrame, location: str, schema: StructType) -> DataFrame:
    root = StoragePath(files.sparkSession, location)
    base_uri = root.uri.rpartition("/")[0] if root.is_file() else root.uri
    relative_path = substr("path", lit(len(base_uri) + 2))
    feed_name = regexp_replace(relative_path, r"/.*|\.[^./]*\z", "")
    content = col("content")
    if schema[-1].dataType == schemas.TEXT:
        content = make_valid_utf8(content.cast("string"))
    return files.select(xxhash64("path"), feed_name, "modificationTime", content).toDF(
        *schema.names
    )
