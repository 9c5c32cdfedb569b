"""Service calendar expansion and reporting coverage of scheduled trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    weekday,
)

from timepoint.functions.numbers import sum_or_zero
from timepoint.sources.schemas import WEEKDAYS

# GTFS values of calendar_dates.exception_type.
_ADDED, _REMOVED = 1, 2


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return one row per ``service_id`` and active ``service_date``. Removals take precedence over additions."""
    regular_days = (
        calendar.filter(col("start_date") <= col("end_date"))
        .withColumn("service_date", explode(sequence("start_date", "end_date")))
        .filter(get(array(*WEEKDAYS), weekday("service_date")) == 1)
        .select("service_id", "service_date", lit(True).alias("runs"))
    )
    exceptions = calendar_dates.filter(
        col("exception_type").isin(_ADDED, _REMOVED)
    ).select(
        "service_id",
        col("exception_date").alias("service_date"),
        (col("exception_type") == _ADDED).alias("runs"),
    )
    return (
        regular_days.unionByName(exceptions)
        .dropna(subset=["service_id", "service_date"])
        .groupBy("service_id", "service_date")
        .agg(bool_and("runs").alias("runs"))
        .filter("runs")
        .drop("runs")
    )


def get_active_trips(
    trips: DataFrame, service_days: DataFrame, service_date: date
) -> DataFrame:
    """Return the trips whose service runs on ``service_date``, according to :func:`service_days`."""
    return trips.join(
        service_days.filter(col("service_date") == service_date), "service_id", "semi"
    )


def filter_reported_days(service_days: DataFrame, delays: DataFrame) -> DataFrame:
    """Filter the output of :func:`service_days` to dates with at least one event."""
    return service_days.join(delays.select("service_date").distinct(), "service_date")


def compute_daily_coverage(
    trips: DataFrame, service_days: DataFrame, delays: DataFrame
) -> DataFrame:
    """Count scheduled trips with events per route and reported date. Unreported trips cannot be assumed on time."""
    routed_trips = trips.filter(col("route_id").isNotNull()).select(
        "trip_id", "route_id", "service_id"
    )
    scheduled = (
        routed_trips.groupBy("route_id", "service_id")
        .agg(count("*").alias("n_scheduled"))
        .join(filter_reported_days(service_days, delays), "service_id")
    )
    join_key = ["route_id", "service_id", "service_date"]
    observed = (
        delays.select("service_date", "trip_id")
        .distinct()
        .join(routed_trips, "trip_id")
        .groupBy(*join_key)
        .agg(count("*").alias("n_observed"))
    )
    return (
        scheduled.join(observed, join_key, "left")
        .groupBy("route_id", "service_date")
        .agg(
            F.sum("n_scheduled").alias("n_scheduled"),
            sum_or_zero("n_observed").alias("n_observed"),
        )
        .withColumn("coverage", col("n_observed") / col("n_scheduled"))
    )
