"""Top-N selection, full rankings and running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from timepoint.functions import ColumnOrName
from timepoint.functions.numbers import rank_key
from timepoint.sources.scratch import materialize

SCORE_DECIMALS = 9


def top_n_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with ``rank_no`` as the first column.

    In both cases, Spark limits each partition to its local top ``n`` before the shuffle.
    """
    if group_cols:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.select(rank.alias("rank_no"), "*").filter(col("rank_no") <= n)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def top_n_by_score(
    df: DataFrame,
    n: int,
    score: str,
    tie_break: str,
    group_cols: Sequence[str] = (),
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Return the top ``n`` rows by score. Scores equal to ``decimals`` places are ordered by ``tie_break`` ascending."""
    keyed_df = df.withColumn("_rank_key", rank_key(score, decimals))
    return top_n_rows(keyed_df, n, [desc("_rank_key"), tie_break], group_cols).drop(
        "_rank_key"
    )


def sort_by_score_desc(df: DataFrame, score: str, tie_break: str) -> DataFrame:
    """Sort all rows using the same ordering as :func:`top_n_by_score`."""
    keyed_df = df.withColumn("_rank_key", rank_key(score, SCORE_DECIMALS))
    return keyed_df.orderBy(desc("_rank_key"), tie_break).drop("_rank_key")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running sums over a total ordering, plus each sum's final value as ``<name>_total``.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of the preceding
    partitions, so only one row per partition is gathered into a single task. Range boundaries are sampled, so the
    partitioned data is materialized to ensure that both readers see the same partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *group_cols,
            "_range",
            *(
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(
                    f"_{name}_before"
                )
                for name in totals
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in totals),
        )
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*group_cols, "_range"]).select(
        *df.columns,
        *(
            (col(f"_{name}_before") + F.sum(value).over(local_window)).alias(name)
            for name, value in totals.items()
        ),
        *(f"{name}_total" for name in totals),
    )


def top_n_cutoff_key(counts: DataFrame, key: str, count_col: str, n: int) -> Column:
    """Return a cutoff key whose cumulative row count is at least ``n``, or null if the total is less than ``n``.

    Filtering on it before a large top-N query prevents thousands of tasks from each sending ``n`` rows to a single
    task. The cutoff is valid regardless of the sampled range boundaries.
    """
    ranges = (
        counts.repartitionByRange(key)
        .withColumn("_range", spark_partition_id())
        .groupBy("_range")
        .agg(F.max(key).alias("last_key"), F.sum(count_col).alias("n_rows"))
        .withColumn("n_so_far", F.sum("n_rows").over(Window.orderBy("last_key")))
    )
    return ranges.filter(col("n_so_far") >= n).agg(F.min("last_key")).scalar()
