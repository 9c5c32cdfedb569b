"""Queries about scheduled service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import audit, calendar, reports, schedule, synthetic
from timepoint.analysis import headways as gaps
from timepoint.analysis.kpis import NetworkKpis
from timepoint.jobs.event_files import generate_events
from timepoint.jobs.reporting import MAX_EXPORTED_STOPS, export_kpi_tables
from timepoint.operators.reshape import unpivot_metrics
from timepoint.sources.exports import read_export, write_export
from timepoint.sources.network import Network
from timepoint.sources.scratch import new_temp_path


def network_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a network's tables, size, ten busiest routes and stops, and overall punctuality."""
    return reports.build_overview(Network(spark, data_dir))


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes, trips and stops, returning one row per metric."""
    network = Network(spark, data_dir)
    counts_df = schedule.compute_network_size(
        network.routes, network.trips, network.stops
    )
    return unpivot_metrics(
        counts_df.toDF("routes", "trips", "stops"), value_type="long"
    )


def route_schedule_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips per route, excluding routes with no trips."""
    return NetworkKpis.of(spark, data_dir).route_schedule


def busiest_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` routes by number of scheduled trips."""
    return schedule.busiest_routes(
        NetworkKpis.of(spark, data_dir).route_schedule, n
    ).drop("route_type")


def busiest_stops(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` stops by number of scheduled arrivals."""
    return schedule.busiest_stops(
        NetworkKpis.of(spark, data_dir).stop_activity, n
    ).drop("stop_lat", "stop_lon")


def stop_activity_kpis(
    spark: SparkSession, data_dir: str, n: int = MAX_EXPORTED_STOPS
) -> DataFrame:
    """Return the busiest stops with their coordinates, for maps and reports."""
    return schedule.busiest_stops(
        NetworkKpis.of(spark, data_dir).stop_activity, n
    ).drop("rank_no")


def kpi_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting tables for route schedules, stop activity and route delays, and return file statistics."""
    return export_kpi_tables(spark, data_dir, new_temp_path(spark, "exports"))


def kpi_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the activity of all served stops as CSV, and read it back as a downstream job would."""
    output_dir = new_temp_path(spark, "exports")
    write_export(
        NetworkKpis.of(spark, data_dir).stop_activity, output_dir, "stop_activity_kpis"
    )
    return read_export(spark, output_dir, "stop_activity_kpis")


def route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to their route names and type, giving the detail rows for the trip counts."""
    network = Network(spark, data_dir)
    return schedule.join_trips_to_routes(network.routes, network.trips)


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join scheduled arrivals to their stop name and location, giving the detail rows for the arrival counts."""
    network = Network(spark, data_dir)
    return schedule.join_arrivals_to_stops(network.stop_times, network.stops)


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join scheduled arrivals to trips, adding the route and the arrival time in seconds."""
    network = Network(spark, data_dir)
    return schedule.join_arrivals_to_trips(network.stop_times, network.trips)


def capped_arrivals(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """Return the first ``n`` arrivals in trip order, to preview a large timetable."""
    network = Network(spark, data_dir)
    return schedule.get_first_arrivals(network.stop_times, network.trips, n)


def sample_arrivals(
    spark: SparkSession,
    data_dir: str,
    size: int = synthetic.DEFAULT_SAMPLE_SIZE,
    seed: int = synthetic.DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``size`` scheduled arrivals."""
    network = Network(spark, data_dir)
    return synthetic.sample_arrivals(
        network.stop_times, network.trips, size, seed
    ).drop("row_key")


def synthetic_delay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and export synthetic delay events for a network with no observed events yet."""
    return generate_events(spark, data_dir, new_temp_path(spark, "exports"))


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled headway before each arrival of a route at a stop."""
    network = Network(spark, data_dir)
    return gaps.headways(network.stop_times, network.trips)


def headway_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, minimum and maximum of each route's headways."""
    network = Network(spark, data_dir)
    return gaps.headway_stats(network.stop_times, network.trips)


def approx_headway_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-tail scheduled headways by mode and hour."""
    network = Network(spark, data_dir)
    return gaps.compute_headway_quantiles(
        network.stop_times, network.trips, network.routes
    )


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each service's weekly pattern and exceptions into the dates on which it runs."""
    network = Network(spark, data_dir)
    return calendar.service_days(network.calendar, network.calendar_dates)


def daily_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways per route, direction and service date, using only the trips active on that date."""
    network = Network(spark, data_dir)
    return gaps.daily_headways(
        network.stop_times, network.trips, service_days(spark, data_dir)
    )


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and invalid values in the timetable."""
    network = Network(spark, data_dir)
    return audit.audit_timetable(
        network.routes,
        network.trips,
        network.stops,
        network.stop_times,
        network.calendar,
        network.calendar_dates,
    )
