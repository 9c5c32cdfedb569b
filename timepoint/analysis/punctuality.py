"""Punctuality metrics by network, route, stop, location and time."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    grouping_id,
    lit,
    struct,
    translate,
    trim,
    try_divide,
    unix_date,
    when,
)

from timepoint.analysis.schedule import (
    ROUTE_NAME_COLUMNS,
    count_arrivals_per_stop,
    join_trips_to_routes,
)
from timepoint.functions import ColumnOrName
from timepoint.functions.geo import has_valid_coordinates
from timepoint.functions.measures import (
    REASON_CODES,
    delay_impact,
    is_on_time_or_early,
    is_severe,
    metric_exprs,
    merge_agg_exprs,
    partial_agg_exprs,
)
from timepoint.functions.service_time import service_hour
from timepoint.functions.text import route_label
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.schemas import EVENT_COLUMNS

ROUTE_DETAIL_COLUMNS = (*ROUTE_NAME_COLUMNS, "route_type")


def aggregate_events(delays: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Aggregate events into one row of partial aggregates per group."""
    return delays.groupBy(*group_keys).agg(*partial_agg_exprs())


def roll_up_aggregates(
    partial_aggregates: DataFrame, *group_keys: ColumnOrName
) -> DataFrame:
    """Merge partial aggregates to a coarser grain."""
    return partial_aggregates.groupBy(*group_keys).agg(*merge_agg_exprs())


def enrich_events(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Enrich each event with its reported route's details, a display label and two punctuality flags."""
    return delays.join(
        routes.select("route_id", *ROUTE_DETAIL_COLUMNS), "route_id", "left"
    ).select(
        *EVENT_COLUMNS,
        *ROUTE_DETAIL_COLUMNS,
        route_label(),
        coalesce(is_severe(), lit(False)).alias("is_severe"),
        coalesce(is_on_time_or_early(), lit(False)).alias("is_on_time_or_early"),
    )


def join_scheduled_routes(
    delays: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Replace each event's reported route with its scheduled route, dropping events with no matching trip or route."""
    matched_events = delays.drop("route_id").join(
        join_trips_to_routes(routes, trips), "trip_id"
    )
    return matched_events.select(*EVENT_COLUMNS, *ROUTE_NAME_COLUMNS)


def compute_overall_metrics(
    delays: DataFrame, scope: Sequence[str] = (), count_as: str = "n_events"
) -> DataFrame:
    """Compute the four summary metrics. Without ``scope``, empty input yields a count of 0 and three nulls."""
    return aggregate_events(delays, *scope).select(*scope, *metric_exprs(count_as))


def compute_reported_route_metrics(
    delays: DataFrame,
    routes: DataFrame,
    scope: Sequence[str] = (),
    named_only: bool = False,
) -> DataFrame:
    """Compute metrics and delay impact per reported route, including routes missing from the timetable.

    ``named_only`` keeps only routes with both a short and a long name. Few routes have a long name, so use it only to
    reproduce figures that were published with that filter.
    """
    return finalize_route_metrics(
        aggregate_events(drop_nulls(delays, "route_id"), *scope, "route_id"),
        routes,
        scope,
        named_only,
    )


def finalize_route_metrics(
    route_aggregates: DataFrame,
    routes: DataFrame,
    scope: Sequence[str] = (),
    named_only: bool = False,
) -> DataFrame:
    """Build the :func:`compute_reported_route_metrics` result from precomputed partial aggregates."""
    join_keys = [*scope, "route_id"]
    enriched = route_aggregates.join(
        routes.select(*join_keys, *ROUTE_NAME_COLUMNS), join_keys, "left"
    )
    if named_only:
        enriched = enriched.filter(
            (col("route_short_name") != "") & (col("route_long_name") != "")
        )
    return enriched.select(*join_keys, *ROUTE_NAME_COLUMNS, *metric_exprs()).withColumn(
        "impact_score", delay_impact()
    )


def compute_scheduled_route_metrics(
    delays: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute metrics by the scheduled route of each event's trip, ignoring the reported route."""
    per_trip = aggregate_events(delays, "trip_id").join(
        trips.select("trip_id", "route_id"), "trip_id"
    )
    per_route = roll_up_aggregates(per_trip, "route_id").join(routes, "route_id")
    return per_route.select(
        "route_id", *ROUTE_NAME_COLUMNS, *metric_exprs("n_delay_events")
    )


def compute_hourly_metrics(delays: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute metrics per planned hour of the service day, across all dates."""
    hourly = aggregate_events(
        delays, *scope, service_hour("planned_arrival").alias("hour")
    )
    return drop_nulls(hourly, "hour").select(
        *scope, "hour", *metric_exprs(on_time_share=False)
    )


def compute_stop_metrics(delays: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute metrics per reported stop. Events with a null ``stop_id`` form their own group."""
    return aggregate_events(delays, *scope, "stop_id").select(
        *scope, "stop_id", *metric_exprs("n_delay_events")
    )


def compute_daily_route_metrics(delays: DataFrame) -> DataFrame:
    """Compute metrics per service date and reported route."""
    group_keys = ["service_date", "route_id"]
    return aggregate_events(drop_nulls(delays, *group_keys), *group_keys).select(
        *group_keys, *metric_exprs()
    )


def compute_station_metrics(
    stops: DataFrame, stop_times: DataFrame, delays: DataFrame
) -> DataFrame:
    """Roll up served platforms to station level, so that stations with many platforms are not understated."""
    platforms = (
        map_stops_to_stations(stops)
        .join(count_arrivals_per_stop(stop_times), "stop_id")
        .join(aggregate_events(delays, "stop_id"), "stop_id", "left")
    )
    return (
        platforms.groupBy("station_id", "station_name")
        .agg(
            count("*").alias("n_stops"),
            F.sum("n_arrivals").alias("n_arrivals"),
            *merge_agg_exprs(),
        )
        .select(
            "station_id",
            "station_name",
            "n_stops",
            "n_arrivals",
            *metric_exprs("n_delay_events"),
        )
    )


def map_stops_to_stations(stops: DataFrame) -> DataFrame:
    """Map each stop to its parent station, falling back to the stop itself if the parent is null or unknown."""
    parents = stops.select(
        col("stop_id").alias("parent_station"),
        struct(
            col("stop_id").alias("station_id"), col("stop_name").alias("station_name")
        ).alias("parent"),
    )
    fallback_station = struct(
        col("stop_id").alias("station_id"), col("stop_name").alias("station_name")
    )
    # Most stops have no parent. Use their own ID as the join key to avoid null-key skew in the shuffle.
    return (
        stops.withColumn("parent_station", coalesce("parent_station", "stop_id"))
        .join(parents, "parent_station", "left")
        .select("stop_id", coalesce("parent", fallback_station).alias("station"))
        .select("stop_id", "station.*")
    )


def compute_grid_cell_metrics(
    stops: DataFrame, delays: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute metrics per latitude/longitude grid cell for a heat map."""
    cell_columns = [
        floor(col(f"stop_{axis}") * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        aggregate_events(delays, "stop_id")
        .join(stops.filter(has_valid_coordinates()), "stop_id")
        .groupBy(*cell_columns)
        .agg(count("*").alias("n_stops"), *merge_agg_exprs())
        .select("cell_lat", "cell_lon", "n_stops", *metric_exprs())
    )


def cube(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute metrics for every combination of route type, weekday and hour, with subtotals.

    ``level`` is the grouping ID: a bitmask of the rolled-up dimensions, with values 4, 2 and 1 in that order. Events
    are pre-aggregated to the finest grain, so the cube never expands raw events.
    """
    dimensions = ["route_type", "weekday", "hour"]
    weekday = (F.weekday("service_date") + 1).alias("weekday")
    per_route = aggregate_events(
        delays, "route_id", weekday, service_hour("planned_arrival").alias("hour")
    )
    base_aggregates = roll_up_aggregates(
        per_route.join(routes.select("route_id", "route_type"), "route_id", "left"),
        *dimensions,
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *merge_agg_exprs())
        .select("level", *dimensions, *metric_exprs())
    )


def compute_route_trend(delays: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day metrics per route, with the week-over-week change in mean delay."""
    group_keys = ["route_id", "service_date"]
    route_window = Window.partitionBy("route_id").orderBy("day_no")
    rolling_7d_window = route_window.rangeBetween(-6, 0)
    lag_7d_window = route_window.rangeBetween(-7, -7)
    daily_mean = try_divide("delay_sum", "n_delays")
    rolling_mean = try_divide(
        F.sum("delay_sum").over(rolling_7d_window),
        F.sum("n_delays").over(rolling_7d_window),
    )
    return (
        aggregate_events(drop_nulls(delays, *group_keys), *group_keys)
        .withColumn("day_no", unix_date("service_date"))
        .select(
            *group_keys,
            *metric_exprs(on_time_share=False),
            F.sum("n_events").over(rolling_7d_window).alias("n_events_7d"),
            rolling_mean.alias("avg_delay_7d"),
            (daily_mean - F.max(daily_mean).over(lag_7d_window)).alias(
                "change_from_last_week"
            ),
        )
    )


def sum_late_minutes_by_cause(delays: DataFrame) -> DataFrame:
    """Sum late minutes per route and cause. Reasons are trimmed and lowercased; free text maps to ``other``."""
    normalized_reason = translate(
        trim("reason"), string.ascii_uppercase, string.ascii_lowercase
    )
    cause = (
        when(col("reason").isin(*REASON_CODES), col("reason"))
        .when(normalized_reason.isin(*REASON_CODES), normalized_reason)
        .when(normalized_reason != "", "other")
        .otherwise("unknown")
    )
    route_late_minutes = F.sum("late_minutes").over(Window.partitionBy("route_id"))
    return (
        drop_nulls(delays, "route_id")
        .filter(col("delay_min") > 0)
        .groupBy("route_id", cause.alias("cause"))
        .agg(
            count("*").alias("n_late_events"), F.sum("delay_min").alias("late_minutes")
        )
        .withColumn("share_of_route", col("late_minutes") / route_late_minutes)
    )
