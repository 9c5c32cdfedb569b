"""Scheduled service metrics. Counts are timetable entries, not weighted by days of service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
)

from timepoint.functions.service_time import service_seconds
from timepoint.operators.ranking import top_n_cutoff_key, top_n_rows
from timepoint.operators.reshape import union_tables

ROUTE_NAME_COLUMNS = ("route_short_name", "route_long_name")


def compute_network_size(
    routes: DataFrame, trips: DataFrame, stops: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the row counts as ``n_routes``, ``n_trips`` and ``n_stops`` columns."""
    tables = {"n_routes": routes, "n_trips": trips, "n_stops": stops}
    indicators = union_tables(
        df.select(
            *scope, *(lit(column == count_col).alias(column) for column in tables)
        )
        for count_col, df in tables.items()
    )
    return indicators.groupBy(*scope).agg(
        *(count_if(column).alias(column) for column in tables)
    )


def route_schedule(
    routes: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each route that has trips, with its trip count."""
    join_keys = [*scope, "route_id"]
    counts = trips.groupBy(*join_keys).agg(count("*").alias("n_trips"))
    return routes.join(counts, join_keys).select(
        *join_keys, *ROUTE_NAME_COLUMNS, "route_type", "n_trips"
    )


def count_arrivals_per_stop(
    stop_times: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count arrivals per stop id, including rows with invalid times or unknown trips."""
    return stop_times.groupBy(*scope, "stop_id").agg(count("*").alias("n_arrivals"))


def count_arrivals_per_trip(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count arrivals per known trip, omitting trips that have none."""
    counts = stop_times.groupBy("trip_id").agg(count("*").alias("n_arrivals"))
    return counts.join(trips.select("trip_id"), "trip_id")


def stop_activity(
    stops: DataFrame, stop_times: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each served stop with its name, coordinates and arrival count."""
    join_keys = [*scope, "stop_id"]
    served_stops = stops.join(count_arrivals_per_stop(stop_times, scope), join_keys)
    return served_stops.select(
        *join_keys, "stop_name", "stop_lat", "stop_lon", "n_arrivals"
    )


def busiest_routes(schedule: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`route_schedule`, ranked by trip count."""
    return top_n_rows(schedule, n, [desc("n_trips"), "route_id"])


def busiest_stops(activity: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`stop_activity`, ranked by arrival count."""
    return top_n_rows(activity, n, [desc("n_arrivals"), "stop_id"])


def join_trips_to_routes(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join trips to routes, adding the route names and type."""
    return trips.join(routes, "route_id").select(
        *trips.columns, *ROUTE_NAME_COLUMNS, "route_type"
    )


def join_arrivals_to_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Inner join arrivals to stops, adding the stop name and coordinates."""
    return stop_times.join(stops, "stop_id").select(
        *stop_times.columns, "stop_name", "stop_lat", "stop_lon"
    )


def join_arrivals_to_trips(
    stop_times: DataFrame, trips: DataFrame, strict: bool = False
) -> DataFrame:
    """Inner join arrivals to trips, adding ``route_id`` and ``arrival_sec``.

    An invalid time yields a null ``arrival_sec``, or fails the job if ``strict`` is set.
    """
    return stop_times.join(trips.select("trip_id", "route_id"), "trip_id").select(
        "trip_id",
        "route_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        service_seconds("arrival_time", strict).alias("arrival_sec"),
    )


def get_first_arrivals(stop_times: DataFrame, trips: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` arrivals by trip, time and stop, as a deterministic extract of a large timetable."""
    cutoff_trip_id = top_n_cutoff_key(
        count_arrivals_per_trip(stop_times, trips), "trip_id", "n_arrivals", n
    )
    candidates = stop_times.filter(
        coalesce(col("trip_id") <= cutoff_trip_id, lit(True))
    )
    sort_order = [
        asc_nulls_last(name)
        for name in ("trip_id", "arrival_sec", "stop_id", "arrival_time")
    ]
    return (
        join_arrivals_to_trips(candidates, trips)
        .drop("stop_sequence")
        .orderBy(*sort_order)
        .limit(n)
    )
