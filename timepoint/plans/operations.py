"""Queries about vehicle operations and the quality of reported data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import audit, calendar, connections, propagation
from timepoint.jobs.maintenance import summarize_days
from timepoint.plans import timetable
from timepoint.sources.network import Network
from timepoint.sources.scratch import new_temp_path


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled headways to identify routes with vehicle bunching."""
    network = Network(spark, data_dir)
    return propagation.compute_headway_regularity(network.delays, network.trips)


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay gained on each stop-to-stop segment."""
    return propagation.compute_segment_delay_gains(Network(spark, data_dir).delays)


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per route, how often a vehicle that ends one trip late also starts its next trip late."""
    network = Network(spark, data_dir)
    return propagation.knock_on_delays(network.delays, network.trips)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per stop, the planned transfers to another route that are missed because of delays."""
    network = Network(spark, data_dir)
    return connections.missed_connections(network.delays, network.trips)


def daily_service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled trips that reported at least one event, per route and day."""
    network = Network(spark, data_dir)
    return calendar.compute_daily_coverage(
        network.trips, timetable.service_days(spark, data_dir), network.delays
    )


def approx_observed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting trips and stops per route, weekly and overall, from stored daily summaries."""
    return summarize_days(spark, data_dir, new_temp_path(spark, "summaries"))


def delay_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's events against the timetable and for internal consistency."""
    network = Network(spark, data_dir)
    return audit.audit_events(
        network.delays, network.trips, network.routes, network.stop_times
    )


def shift_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's reported arrival with its planned time plus delay."""
    return audit.check_arrival_consistency(Network(spark, data_dir).delays)
