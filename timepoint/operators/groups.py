"""Skew-aware group transforms that shuffle small groups once and keep large groups distributed across tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timepoint.operators.reshape import drop_nulls
from timepoint.sources.scratch import materialize

GroupTransform = Callable[[DataFrame], DataFrame]

SMALL_GROUP_ROWS = 250_000


def find_skewed_keys(df: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """Return the non-null ``key`` values with more than ``max_rows`` rows. The default limit suits a single task."""
    counts = drop_nulls(df, key).groupBy(key).count()
    return materialize(
        counts.filter(col("count") > (max_rows or SMALL_GROUP_ROWS)).select(key)
    )


def apply_with_skew_split(
    df: DataFrame,
    skewed_keys: DataFrame,
    func: GroupTransform,
    skew_func: GroupTransform,
) -> DataFrame:
    """Apply ``skew_func`` to rows whose key is in ``skewed_keys`` and ``func`` to the rest, then union the results."""
    if skewed_keys.isEmpty():
        return func(df)
    regular, skewed = (
        df.join(skewed_keys, skewed_keys.columns, how).select(*df.columns)
        for how in ("anti", "semi")
    )
    return func(regular).unionByName(skew_func(skewed))


def apply_per_group(
    df: DataFrame,
    key: str,
    func: GroupTransform,
    skew_func: GroupTransform | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows with a non-null ``key``. It must not combine rows with different keys.

    Small groups are repartitioned by key first, so aggregations and windows within the key need no further shuffle.
    Skewed groups skip this so that each step can partition them by its own keys, and use ``skew_func`` instead if
    it is provided. ``df`` is scanned multiple times.
    """
    valid_df = drop_nulls(df, key)
    skewed_keys = find_skewed_keys(df, key)
    return apply_with_skew_split(
        valid_df,
        skewed_keys,
        lambda regular: func(regular.repartition(key)),
        skew_func or func,
    )
