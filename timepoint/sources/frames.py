"""Helpers for creating literal and empty DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from query plan literals, avoiding the Python workers of ``createDataFrame``."""
    if not rows:
        return create_empty_df(spark, schema)
    row_structs = [
        struct(
            *(
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*row_structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Spark recognizes as empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
