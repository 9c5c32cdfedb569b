"""Punctuality by event time: 15-minute tumbling windows and episodes of severe delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, timestamp_seconds, when

from timepoint.analysis.punctuality import aggregate_events
from timepoint.functions.measures import is_severe
from timepoint.functions.service_time import (
    MINUTE,
    epoch_seconds,
    period_start,
    with_valid_seconds,
)
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.scratch import materialize

WINDOW_SEC = 15 * MINUTE
EPISODE_GAP_SEC = 15 * MINUTE


def aggregate_by_window(delays: DataFrame) -> DataFrame:
    """Aggregate events by route and tumbling window of actual arrival time."""
    window_start = timestamp_seconds(period_start("epoch_sec", WINDOW_SEC)).alias(
        "window_start"
    )
    return aggregate_events(
        _with_actual_epoch_seconds(delays), "route_id", window_start
    )


def get_severe_delay_intervals(delays: DataFrame) -> DataFrame:
    """Convert each severe event to a mergeable interval during which its trip was severely delayed."""
    return _with_actual_epoch_seconds(delays.filter(is_severe())).select(
        "route_id",
        "trip_id",
        col("epoch_sec").alias("first_sec"),
        col("epoch_sec").alias("last_sec"),
        lit(1).cast("long").alias("n_events"),
        col("delay_min").alias("max_delay_min"),
    )


def assign_episodes(intervals: DataFrame) -> DataFrame:
    """Merge intervals per trip and time slot, and add the ``started_sec`` and ``ended_sec`` of their episode.

    An episode is a session that ends when a route has no severe event for more than ``EPISODE_GAP_SEC``. Slots have
    that same length, so no slot spans two episodes and the sessionization window needs only one row per slot.
    """
    slot_key = ["route_id", "slot"]
    time_bounds = [
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
    ]
    merged = materialize(
        intervals.withColumn("slot", period_start("first_sec", EPISODE_GAP_SEC))
        .groupBy(*slot_key, "trip_id")
        .agg(
            *time_bounds,
            F.sum("n_events").alias("n_events"),
            F.max("max_delay_min").alias("max_delay_min"),
        )
    )
    route_window = Window.partitionBy("route_id").orderBy("slot")
    is_same_episode = (
        col("first_sec") - lag("last_sec").over(route_window) <= EPISODE_GAP_SEC
    )
    slot_episodes = (
        merged.groupBy(*slot_key)
        .agg(*time_bounds)
        .withColumn(
            "starts_at", when(is_same_episode, None).otherwise(col("first_sec"))
        )
        .withColumn("started_sec", F.max("starts_at").over(route_window))
        .withColumn(
            "ended_sec",
            F.max("last_sec").over(Window.partitionBy("route_id", "started_sec")),
        )
        .select(*slot_key, "started_sec", "ended_sec")
    )
    return merged.join(slot_episodes, slot_key).drop("slot")


def summarize_episodes(episode_intervals: DataFrame, min_trips: int = 2) -> DataFrame:
    """Summarize the episodes from :func:`assign_episodes` that affect at least ``min_trips`` trips.

    The default excludes incidents that involve only one vehicle.
    """
    return (
        episode_intervals.groupBy(
            "route_id",
            timestamp_seconds("started_sec").alias("started_at"),
            timestamp_seconds("ended_sec").alias("ended_at"),
        )
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("trip_id").alias("n_trips"),
            F.max("max_delay_min").alias("max_delay_min"),
        )
        .filter(col("n_trips") >= min_trips)
    )


def _with_actual_epoch_seconds(delays: DataFrame) -> DataFrame:
    valid_events = with_valid_seconds(
        drop_nulls(delays, "route_id", "service_date"), "actual_arrival", "actual_sec"
    )
    return valid_events.withColumn(
        "epoch_sec", epoch_seconds("service_date", "actual_sec")
    )
