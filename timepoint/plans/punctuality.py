"""Queries about network punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import distribution, punctuality, rankings, reports
from timepoint.analysis.kpis import NetworkKpis
from timepoint.functions.measures import SEVERE_DELAY_MIN
from timepoint.jobs.event_files import export_events
from timepoint.jobs.reporting import export_punctuality
from timepoint.operators.reshape import unpivot_metrics
from timepoint.sources.exports import read_numbered_export
from timepoint.sources.network import Network
from timepoint.sources.scratch import new_temp_path

_SEVERE_DELAY_BY_MODE_SQL = """
    WITH late_trips AS (
        SELECT trip_id, count(*) AS n_events, sum(delay_min) AS delay_min
        FROM delays
        WHERE delay_min > :min_delay
        GROUP BY trip_id
    )
    SELECT route_type, sum(n_events) AS n_events, count(*) AS n_trips, sum(delay_min) AS total_delay_min
    FROM late_trips JOIN trips USING (trip_id) JOIN routes USING (route_id)
    GROUP BY route_type
"""


def delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four network-wide punctuality KPIs in a single row."""
    return punctuality.compute_overall_metrics(Network(spark, data_dir).delays)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four network-wide punctuality KPIs, unpivoted to one row per metric."""
    return unpivot_metrics(
        punctuality.compute_overall_metrics(
            Network(spark, data_dir).delays, count_as="n_delay_events"
        )
    )


def delays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with route names, a display label and punctuality flags."""
    network = Network(spark, data_dir)
    return punctuality.enrich_events(network.delays, network.routes)


def delays_via_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its trip's scheduled route, giving the detail rows for ``delay_kpis_route``."""
    network = Network(spark, data_dir)
    return punctuality.join_scheduled_routes(
        network.delays, network.trips, network.routes
    )


def route_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export delays per reported route and per hour, and return the routes with their impact scores."""
    return export_punctuality(spark, data_dir, new_temp_path(spark, "exports"))


def delay_kpis_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by each event's scheduled route rather than its reported route."""
    network = Network(spark, data_dir)
    return punctuality.compute_scheduled_route_metrics(
        network.delays, network.trips, network.routes
    )


def hour_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and delays by planned hour of the service day."""
    return punctuality.compute_hourly_metrics(Network(spark, data_dir).delays).orderBy(
        "hour"
    )


def stop_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics for every stop with reported events."""
    return punctuality.compute_stop_metrics(Network(spark, data_dir).delays)


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays for every combination of mode, weekday and hour, with subtotals."""
    network = Network(spark, data_dir)
    return punctuality.cube(network.delays, network.routes)


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily punctuality, with a seven-day rolling mean and the week-over-week change."""
    return punctuality.compute_route_trend(Network(spark, data_dir).delays)


def route_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each route's late minutes by cause, to show what kind of improvement it needs."""
    return punctuality.sum_late_minutes_by_cause(Network(spark, data_dir).delays)


def delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every event column and route attribute."""
    network = Network(spark, data_dir)
    return distribution.profile_columns(network.delays, network.routes)


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute a histogram of delays with equal-width bins."""
    return distribution.compute_histogram(Network(spark, data_dir).delays, bins)


def delay_box_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the delay for each reported reason."""
    return distribution.compute_box_plot_stats(Network(spark, data_dir).delays)


def delay_outliers_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay values outside each reason's box plot whiskers, with their frequencies."""
    return distribution.find_box_plot_outliers(Network(spark, data_dir).delays)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each route's delays."""
    return distribution.compute_route_quantiles(Network(spark, data_dir).delays)


def worst_route_rankings(
    spark: SparkSession, data_dir: str, n: int = 15, min_events: int = 50
) -> DataFrame:
    """Rank the worst routes by mean delay, with and without a ``min_events`` threshold, and by severe delay share."""
    return rankings.build_worst_route_rankings(
        NetworkKpis.of(spark, data_dir).route_delays, n, min_events
    )


def worst_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned hour with the highest mean delay."""
    return rankings.get_worst_hour(
        punctuality.compute_hourly_metrics(Network(spark, data_dir).delays)
    )


def delay_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text summaries of the worst route by mean delay, the worst by severe delay share and the worst hour."""
    kpis = NetworkKpis.of(spark, data_dir)
    return reports.build_findings(kpis.route_delays, kpis.hour_delays)


def adhoc_sql(
    spark: SparkSession, data_dir: str, min_delay: int = SEVERE_DELAY_MIN
) -> DataFrame:
    """Aggregate severe delays by transport mode using a parameterized ad hoc SQL query."""
    return Network(spark, data_dir).sql(
        _SEVERE_DELAY_BY_MODE_SQL, {"min_delay": min_delay}
    )


def delay_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as sorted CSV, and read the records back with their positions."""
    output_dir = new_temp_path(spark, "exports")
    export_events(spark, data_dir, output_dir)
    return read_numbered_export(spark, output_dir, "delay_events")
