"""Approximate distinct counts of reporting trips and stops, from daily sketches mergeable over any date range.

Theta sketches retain the smallest hashes seen. They are exact up to 16,384 ids, have a standard error
below 1% beyond that, and are unaffected by row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    date_sub,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekday,
)

from timepoint.operators.reshape import drop_nulls

_LOG_SKETCH_SIZE = 14
_SKETCH_COLUMNS = {"trips": "trip_id", "stops": "stop_id"}


def build_daily_sketches(delays: DataFrame) -> DataFrame:
    """Compute the event count and theta sketches of trip and stop ids per route and day."""
    group_keys = ["route_id", "service_date"]
    # Sketches ignore empty strings, which are valid ids. The prefix ensures they are counted, while nulls stay null.
    sketches = [
        theta_sketch_agg(concat(lit(":"), column), _LOG_SKETCH_SIZE).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        drop_nulls(delays, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_events"), *sketches)
    )


def estimate_weekly_counts(daily_sketches: DataFrame) -> DataFrame:
    """Sum events and estimate distinct trips and stops per route and week.

    Each route also gets a total row across all dates, with a null ``week_start``.
    """
    week_start = date_sub("service_date", weekday("service_date"))
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _LOG_SKETCH_SIZE)).alias(
            f"n_{name}"
        )
        for name in _SKETCH_COLUMNS
    ]
    return (
        daily_sketches.withColumn(
            "week_start", explode(array(week_start, lit(None).cast("date")))
        )
        .groupBy("route_id", "week_start")
        .agg(F.sum("n_events").alias("n_events"), *estimates)
    )
