"""DataFrame reshaping utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, least, lit, sequence

_COPIES_PER_TASK = 100_000


def union_tables(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def with_membership_flag(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Flag whether each row's key is in ``members``, which must be distinct so that the row count is preserved."""
    joined_df = df.join(
        members.withColumn(flag_col, lit(True)), members.columns, "left"
    )
    return joined_df.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def unpivot_metrics(
    df: DataFrame, key_cols: Sequence[str] = (), value_type: str = "double"
) -> DataFrame:
    """Unpivot all columns except ``key_cols`` into ``(metric, value)`` rows."""
    metric_cols = [name for name in df.columns if name not in key_cols]
    cast_df = df.withColumns({name: col(name).cast(value_type) for name in metric_cols})
    return cast_df.unpivot(list(key_cols), metric_cols, "metric", "value")


def repartition_for_fanout(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition before a fan-out. Spark would otherwise size the tasks based on the small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1 in ``copy_no``.

    Counts above ``copies_per_task`` are first split into chunks, which are distributed across the cluster.
    """
    count = col(count_col)
    first_copy = col("_first_copy")
    small = df.filter(count.between(1, copies_per_task)).withColumn(
        "_first_copy", lit(1).cast("long")
    )
    starts = explode(sequence(lit(1), count, lit(copies_per_task)))
    large = repartition_for_fanout(
        df.filter(count > copies_per_task).withColumn("_first_copy", starts),
        *small.columns,
    )
    copy_numbers = sequence(
        first_copy, least(first_copy + (copies_per_task - 1), count)
    )
    return (
        small.unionByName(large)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_first_copy", count_col)
    )
