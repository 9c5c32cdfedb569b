"""Geospatial and network connectivity queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import calendar, journeys, punctuality, stop_graph
from timepoint.functions.service_time import HOUR
from timepoint.plans import timetable
from timepoint.sources.network import Network


def station_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up platform arrivals and delays to their parent stations."""
    network = Network(spark, data_dir)
    return punctuality.compute_station_metrics(
        network.stops, network.stop_times, network.delays
    )


def delay_map_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate delays by grid cell for a heat map."""
    network = Network(spark, data_dir)
    return punctuality.compute_grid_cell_metrics(
        network.stops, network.delays, cells_per_degree
    )


def hotspot_zones(
    spark: SparkSession, data_dir: str, metres: float = 500.0
) -> DataFrame:
    """Cluster neighbouring stops with many severe delays into zones."""
    network = Network(spark, data_dir)
    return stop_graph.find_hotspot_zones(network.stops, network.delays, metres)


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph to identify disconnected stops."""
    return stop_graph.find_stop_components(Network(spark, data_dir).stop_times)


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's centrality as PageRank weighted by trips."""
    return stop_graph.compute_stop_centrality(Network(spark, data_dir).stop_times)


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the busiest stop to every other, showing which require transfers."""
    stop_times_df = Network(spark, data_dir).stop_times
    return journeys.compute_min_rides(
        stop_times_df, journeys.find_busiest_stop(stop_times_df)
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    service_date: date = date(2025, 11, 3),
    departure_sec: int = 8 * HOUR,
) -> DataFrame:
    """Compute each stop's earliest scheduled arrival from the busiest stop, leaving on a Monday at 08:00 by default."""
    network = Network(spark, data_dir)
    active_trips_df = calendar.get_active_trips(
        network.trips, timetable.service_days(spark, data_dir), service_date
    )
    return journeys.compute_earliest_arrivals(
        network.stop_times,
        active_trips_df,
        journeys.find_busiest_stop(network.stop_times),
        departure_sec,
    )
