"""Exact quantiles from value counts.

Delays are whole minutes and gaps are whole seconds, so even a group with billions of rows has few distinct values.
Values are counted first using map-side aggregation, then quantiles are computed with a small window over the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from timepoint.functions import ColumnOrName, as_column


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per group and non-null ``value``, with its count ``n``, cumulative count and group total.

    ``weight`` is the number of rows that each input row represents. Group the result by ``group_cols`` again to
    apply any of the aggregates below without another shuffle.
    """
    counts = (
        df.withColumn("value", as_column(value))
        .filter(col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg((count("*") if weight is None else F.sum(weight)).alias("n"))
    )
    window = Window.partitionBy(*group_cols).orderBy("value")
    return counts.withColumns(
        {
            "n_up_to": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "n_in_group": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def mean(over: WindowSpec | None = None) -> Column:
    """Compute a group's mean from its value counts."""
    return _apply_window(
        F.sum(col("value").cast("double") * col("n")), over
    ) / _apply_window(F.sum("n"), over)


def quantile(p: float, over: WindowSpec | None = None) -> Column:
    """Compute quantile ``p`` by linear interpolation at zero-based position ``p * (n - 1)`` of the sorted values."""
    position = (col("n_in_group") - 1) * p
    lower = _apply_window(_value_at(floor(position)), over).cast("double")
    upper = _apply_window(_value_at(ceil(position)), over).cast("double")
    return lower + (upper - lower) * _apply_window(
        F.max(position - floor(position)), over
    )


def observed_quantile(p: float) -> Column:
    """Return the nearest-rank quantile: the smallest value whose cumulative share of the group is at least ``p``."""
    return F.min(when(col("n_up_to") >= col("n_in_group") * p, col("value")))


def _value_at(position: Column) -> Column:
    return F.min(when(col("n_up_to") > position, col("value")))


def _apply_window(aggregate: Column, over: WindowSpec | None) -> Column:
    return aggregate if over is None else aggregate.over(over)
