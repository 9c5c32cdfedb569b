"""Queries that incrementally update stored tables from correction batches or streams and return their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs import maintenance
from timepoint.sources.network import table_path
from timepoint.sources.scratch import new_temp_path
from timepoint.streaming import deliveries, events, messages


def delay_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table, merge in corrections, late-arriving events and deletes, and return it."""
    return maintenance.merge_corrections(
        spark, data_dir, new_temp_path(spark, "events")
    )


def daily_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route KPIs, update them for each batch of corrections, and return the table."""
    return maintenance.refresh_daily_kpis(
        spark, data_dir, new_temp_path(spark, "daily-kpis")
    )


def stream_delay_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delay file exactly once from a stream, and return the daily totals per feed."""
    return deliveries.ingest_delay_files(
        spark, table_path(data_dir, "delay_files"), new_temp_path(spark, "deliveries")
    )


def stream_route_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update route priorities incrementally from the event stream."""
    priority_df = events.track_route_priority(
        spark, data_dir, new_temp_path(spark, "priority")
    )
    return priority_df.select(
        "route_id",
        "n_trips",
        "n_events",
        "avg_delay_min",
        "share_over_5min",
        "impact_score",
        "priority_score",
    )


def stream_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's punctuality from the event stream in 15-minute event-time windows."""
    return events.track_delay_windows(spark, data_dir, new_temp_path(spark, "windows"))


def stream_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each route's continuous episodes of severe delays in the event stream."""
    return events.track_disruptions(
        spark, data_dir, new_temp_path(spark, "disruptions")
    )


def stream_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trip run's furthest reported stop and its delay from the message stream."""
    return messages.track_trip_status(
        spark, data_dir, new_temp_path(spark, "trip-status")
    )


def stream_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between arrivals and their corrections per hour, from the deduplicated message stream."""
    return messages.track_update_lag(
        spark, data_dir, new_temp_path(spark, "update-lag")
    )
