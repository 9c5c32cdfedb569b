"""Delay propagation along a run, between vehicles on a route, and into a vehicle's next trip.

A *call* is one planned arrival of a trip at a stop on a date, with the maximum delay reported for it. A *run* is
the calls of one trip on one date, ordered by planned time and then stop ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, struct, try_divide

from timepoint.functions.measures import is_severe
from timepoint.functions.numbers import clip
from timepoint.functions.service_time import (
    HOUR,
    MINUTE,
    period_start,
    with_valid_seconds,
)
from timepoint.operators.quantiles import mean, quantile, value_counts
from timepoint.operators.reshape import drop_nulls
from timepoint.operators.sequences import overlapping_periods, pair_with_previous

RUN_KEY = ("trip_id", "service_date")
CALL_KEY = ("service_date", "trip_id", "stop_id", "planned_sec")

# Sort calls in hourly buckets so that skew from a catch-all trip, stop or block ID cannot overload one task.
_PERIOD_SEC = HOUR


def calls(delays: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per call with its maximum delay, dropping events that do not identify a call."""
    return (
        _get_valid_reports(delays)
        .groupBy(*CALL_KEY)
        .agg(F.max("delay_min").alias("delay_min"))
    )


def get_run_endpoints(reports: DataFrame) -> DataFrame:
    """Return each run's first and last call from calls or raw reports. Duplicates resolve to the maximum delay."""
    first_call = F.min(
        struct("planned_sec", "stop_id", -col("delay_min").cast("double"), "delay_min")
    )
    last_call = F.max(struct("planned_sec", "stop_id", "delay_min"))
    return reports.groupBy(*RUN_KEY).agg(
        first_call["planned_sec"].alias("start_sec"),
        first_call["delay_min"].alias("start_delay_min"),
        last_call["planned_sec"].alias("end_sec"),
        last_call["stop_id"].alias("end_stop_id"),
        last_call["delay_min"].alias("end_delay_min"),
    )


def compute_segment_delay_gains(delays: DataFrame) -> DataFrame:
    """Compute the incremental, rather than cumulative, delay on each segment between consecutive reported stops."""
    traversals = pair_with_previous(
        calls(delays),
        RUN_KEY,
        ["planned_sec", "stop_id"],
        period_start("planned_sec", _PERIOD_SEC),
        ["stop_id", "delay_min"],
    ).select(
        col("previous.stop_id").alias("from_stop_id"),
        col("stop_id").alias("to_stop_id"),
        (col("delay_min").cast("long") - col("previous.delay_min")).alias("gain"),
    )
    segment_keys = ["from_stop_id", "to_stop_id"]
    return (
        value_counts(traversals, segment_keys, "gain")
        .groupBy(*segment_keys)
        .agg(
            F.sum("n").alias("n_passes"),
            mean().alias("avg_gain_min"),
            quantile(0.5).alias("median_gain_min"),
            F.sum(clip("value", 0) * col("n")).alias("added_delay_min"),
        )
    )


def compute_headway_regularity(
    delays: DataFrame, trips: DataFrame, max_planned_headway_min: int = 30
) -> DataFrame:
    """Compare observed and planned headways per route. Vehicles are bunched below a quarter of the planned headway.

    Only frequent service is included: above ``max_planned_headway_min``, passengers rely on the timetable instead.
    """
    trip_routes = drop_nulls(trips, "route_id").select(
        "trip_id", "route_id", "direction_id"
    )
    partition_keys = ["service_date", "route_id", "direction_id", "stop_id"]
    max_headway_sec = max_planned_headway_min * MINUTE
    route_calls, period_window = overlapping_periods(
        calls(delays).join(trip_routes, "trip_id"),
        partition_keys,
        "planned_sec",
        _PERIOD_SEC,
        max_headway_sec,
    )
    ordered_window = period_window.orderBy("planned_sec", "trip_id")
    headway_columns = {
        "planned_gap": lead("planned_sec").over(ordered_window) - col("planned_sec"),
        "error_min": lead("delay_min").over(ordered_window)
        - col("delay_min").cast("double"),
    }
    planned_headway_sec, error_min = map(col, headway_columns)
    return (
        route_calls.withColumns(headway_columns)
        .filter(~col("is_repeat") & planned_headway_sec.between(1, max_headway_sec))
        .groupBy("route_id")
        .agg(
            count("*").alias("n_pairs"),
            (avg(planned_headway_sec) / MINUTE).alias("avg_planned_gap_min"),
            avg(F.abs(error_min)).alias("avg_gap_error_min"),
            (
                count_if(
                    (planned_headway_sec + error_min * MINUTE) * 4 < planned_headway_sec
                )
                / count("*")
            ).alias("share_bunched"),
        )
    )


def knock_on_delays(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute how often a severe delay carries over to the start of a vehicle's next run, by the next run's route."""
    blocks = drop_nulls(trips, "route_id", "block_id").select(
        "trip_id", "route_id", "block_id"
    )
    turnarounds = pair_with_previous(
        get_run_endpoints(_get_valid_reports(delays)).join(blocks, "trip_id"),
        within=["service_date", "block_id"],
        order=["start_sec", "trip_id"],
        period=period_start("start_sec", _PERIOD_SEC),
        carry=["end_delay_min"],
    )
    has_severe_inbound_delay = is_severe("previous.end_delay_min")
    return (
        turnarounds.groupBy("route_id")
        .agg(
            count("*").alias("n_turns"),
            count_if(has_severe_inbound_delay).alias("n_late_in"),
            count_if(has_severe_inbound_delay & is_severe("start_delay_min")).alias(
                "n_carried"
            ),
        )
        .withColumn("share_carried", try_divide("n_carried", "n_late_in"))
    )


def _get_valid_reports(delays: DataFrame) -> DataFrame:
    complete_reports = drop_nulls(delays, *RUN_KEY, "stop_id", "delay_min")
    return with_valid_seconds(complete_reports, "planned_arrival", "planned_sec")
