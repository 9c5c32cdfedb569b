"""Conform Parquet tables written by other tools to the declared schemas."""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import DataType, FractionalType, StructField, StructType

from timepoint.errors import MissingColumnError
from timepoint.sources import schemas
from timepoint.sources.files import StoragePath


def read_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of the Parquet files at ``path``, or ``None`` if there are no files yet.

    Schema inference runs a Spark job, so a single file's schema is cached until its modification time or size changes.
    """
    location = StoragePath(spark, path)
    return (
        _cached_file_schema(spark, str(path), location.stamp())
        if location.is_file()
        else _infer_schema(spark, str(path))
    )


@lru_cache(maxsize=256)
def _cached_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType | None:
    return _infer_schema(spark, path)


def _infer_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``schema``. Only ``optional`` columns may be missing; they are filled with null.

    ``delay_min`` is never rounded or downcast: longs stay longs, and fractional types become doubles with NaN as null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [
        name
        for name in schema.names
        if name not in actual_types and name not in optional
    ]
    if missing:
        raise MissingColumnError(source, missing)
    if all(actual_types.get(field.name) == field.dataType for field in schema):
        return df if list(actual_types) == schema.names else df.select(*schema.names)
    return df.select(
        *(
            _cast_column(field, actual_types.get(field.name)).alias(field.name)
            for field in schema
        )
    )


def _cast_column(target_field: StructField, actual_type: DataType | None) -> Column:
    column = lit(None) if actual_type is None else col(target_field.name)
    if target_field.name == "delay_min" and actual_type == schemas.LONG:
        return column
    if target_field.name == "delay_min" and isinstance(actual_type, FractionalType):
        return nanvl(column.cast("double"), lit(None))
    return column.cast(target_field.dataType)
