"""Helpers for the time-based holdout split and historical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    lit,
    pmod,
    unix_date,
    weekday,
    when,
)

from timepoint.functions.draws import row_hash
from timepoint.functions.numbers import sum_or_zero
from timepoint.sources.scratch import materialize
from timepoint.workers import run_concurrently

HELD_OUT_DAYS = 7

_NUM_FOLDS = 2


def first_held_out_day(delays: DataFrame) -> Column:
    """Return the start of the seven-day period ending on the latest date in ``delays``, as a constant column."""
    latest_date = delays.agg(F.max("service_date")).first()[0]
    return date_sub(lit(latest_date).cast("date"), HELD_OUT_DAYS - 1)


def is_weekend() -> Column:
    return weekday("service_date") >= 5


def with_historical_rates(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    overall_rate: float,
    prior_exposure: float,
) -> DataFrame:
    """Add an out-of-fold target encoding for each grouping: historical ``outcome`` per unit of ``exposure``.

    ``outcome`` must be null for rows excluded from training. Rates are smoothed towards ``overall_rate`` with weight
    ``prior_exposure``, so small and unseen groups fall back on that prior. Dates alternate between two folds, and
    each training row uses only the other fold. This prevents target leakage: a model would overfit to rates that
    include the row's own date.
    """
    fold = when(
        F.col("outcome").isNotNull(), pmod(unix_date("service_date"), lit(_NUM_FOLDS))
    )
    training = df.filter(F.col("outcome").isNotNull())
    sum_cols = {
        (col, k): f"_{col}_{k}"
        for col in ("outcome", "exposure")
        for k in range(_NUM_FOLDS)
    }

    def sum_out_of_fold(col: str) -> Column:
        return sum(
            coalesce(when(~fold.eqNullSafe(k), F.col(sum_cols[col, k])), lit(0))
            for k in range(_NUM_FOLDS)
        )

    rate = (sum_out_of_fold("outcome") + overall_rate * prior_exposure) / (
        sum_out_of_fold("exposure") + prior_exposure
    )
    fold_sums = [
        sum_or_zero(when(fold == k, F.col(col))).alias(alias)
        for (col, k), alias in sum_cols.items()
    ]
    # Hashed join keys are fast and let null routes and directions form their own groups.
    group_keys = {
        name: row_hash(*key_cols).alias("_group")
        for name, key_cols in groupings.items()
    }
    group_stats = run_concurrently(
        df.sparkSession,
        {
            name: partial(materialize, training.groupBy(key).agg(*fold_sums))
            for name, key in group_keys.items()
        },
    )
    # The most granular grouping is the most likely to need a shuffle, so join it while the rows are still narrow.
    encoded_df = df
    for name in sorted(group_stats, key=lambda name: -len(groupings[name])):
        keyed_df = encoded_df.select("*", group_keys[name])
        encoded_df = keyed_df.join(group_stats[name], "_group", "left").select(
            *encoded_df.columns, rate.alias(name)
        )
    return encoded_df.select(*df.columns, *groupings)


def linear_score(
    intercept: float, coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    """Build a column expression for a fitted linear model. Rounding masks floating-point noise from task order."""
    terms = (
        F.col(name) * round(float(weight), 6)
        for name, weight in zip(features, coefficients, strict=True)
    )
    return sum(terms, lit(round(float(intercept), 6)))
