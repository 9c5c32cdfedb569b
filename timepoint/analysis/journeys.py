"""Reachability from an origin stop: minimum number of rides and earliest arrival times.

Both searches add one ride per iteration, expanding only the stops improved by the previous iteration, until
convergence. Each trip is first reduced to its best boarding, which avoids enumerating all pairs of its stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from timepoint.analysis.schedule import count_arrivals_per_stop
from timepoint.analysis.stop_graph import get_trip_stops
from timepoint.functions.service_time import service_seconds
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.scratch import materialize


def find_busiest_stop(stop_times: DataFrame) -> DataFrame:
    """Return the ``stop_id`` with the most timetable rows."""
    arrival_counts = drop_nulls(count_arrivals_per_stop(stop_times), "stop_id")
    return (
        arrival_counts.orderBy(desc("n_arrivals"), "stop_id").limit(1).select("stop_id")
    )


def compute_min_rides(stop_times: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum ``n_rides`` to every stop reachable from ``origins``, ignoring times and service days.

    The search is breadth-first, so a stop's cost is final on its first visit. Once its trips are boarded, its rows
    are pruned from the search table.
    """
    trip_stops = materialize(
        get_trip_stops(stop_times)
        .select("trip_id", "stop_sequence", "stop_id")
        .distinct()
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        nonlocal trip_stops
        boardings = (
            trip_stops.join(frontier, "stop_id")
            .groupBy("trip_id")
            .agg(
                F.min("stop_sequence").alias("boarded_at"),
                (F.min("cost") + 1).alias("cost"),
            )
        )
        trip_stops = materialize(trip_stops.join(frontier, "stop_id", "anti"))
        return trip_stops.join(materialize(boardings), "trip_id").filter(
            col("stop_sequence") > col("boarded_at")
        )

    return _compute_min_costs(origins.withColumn("cost", lit(0)), expand_frontier).toDF(
        "stop_id", "n_rides"
    )


def compute_earliest_arrivals(
    stop_times: DataFrame, trips: DataFrame, origins: DataFrame, departure_sec: int
) -> DataFrame:
    """Compute the earliest ``arrival_sec`` per stop reachable from ``origins`` via ``trips``. Transfers are instant."""
    trip_stops = materialize(
        get_trip_stops(stop_times)
        .join(trips, "trip_id", "semi")
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            service_seconds("arrival_time").alias("arrives"),
            service_seconds("departure_time").alias("departs"),
        )
    )
    departure_window = Window.partitionBy("trip_id").orderBy("left_at")
    min_prior_sequence = F.min("boarded_at").over(
        departure_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        # Keep only Pareto-optimal boardings by departure time and stop sequence. That leaves one per trip, unless
        # the trip's scheduled times are out of order.
        boardings = (
            trip_stops.join(frontier, "stop_id")
            .filter(col("departs") >= col("cost"))
            .groupBy("trip_id", col("departs").alias("left_at"))
            .agg(F.min("stop_sequence").alias("boarded_at"))
            .withColumn(
                "is_best", coalesce(col("boarded_at") < min_prior_sequence, lit(True))
            )
            .filter("is_best")
        )
        return (
            trip_stops.join(materialize(boardings), "trip_id")
            .filter(
                (col("stop_sequence") > col("boarded_at"))
                & (col("arrives") >= col("left_at"))
            )
            .withColumnRenamed("arrives", "cost")
        )

    initial_costs = origins.withColumn("cost", lit(departure_sec).cast("long"))
    return _compute_min_costs(initial_costs, expand_frontier).toDF(
        "stop_id", "arrival_sec"
    )


def _compute_min_costs(
    initial_costs: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum ``cost`` per ``stop_id``. ``expand_frontier`` returns stops and costs after one more ride."""
    best_costs = materialize(initial_costs.withColumn("improved", lit(True)))
    while not (frontier := best_costs.filter("improved")).isEmpty():
        candidate_costs = expand_frontier(frontier).select("stop_id", "cost")
        known_costs = best_costs.select(
            "stop_id", "cost", col("cost").alias("known_cost")
        )
        merged = (
            known_costs.unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy("stop_id")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known_cost"))).alias("improved"),
            )
        )
        best_costs = materialize(merged)
    return best_costs.select("stop_id", "cost")
