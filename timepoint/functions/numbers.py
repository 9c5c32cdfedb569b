"""Numeric helpers that handle nulls and avoid division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from timepoint.functions import ColumnOrName, as_column


def clip(value: ColumnOrName, lower: float, upper: float | None = None) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    clipped = when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(0.0)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def whole_minutes(minutes: ColumnOrName) -> Column:
    """Round minutes to an integer using half-even rounding."""
    return rint(minutes).cast("int")


def rank_key(score: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that compares scores to ``decimals`` places, so floating-point noise does not affect ranks."""
    return rint(as_column(score) * 10.0**decimals)
