"""Reporting jobs that read a network directory or earlier exports and write CSV exports.

The ``*_from_exports`` jobs read from an existing export directory, so different weights and scenarios can be
evaluated without rescanning the events.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from timepoint.analysis import punctuality, reports, scenario, schedule, scoring
from timepoint.analysis.kpis import NetworkKpis
from timepoint.analysis.scenario import Improvement
from timepoint.analysis.scoring import HotspotWeights, PriorityWeights
from timepoint.functions.numbers import sum_or_zero
from timepoint.operators.ranking import sort_by_score_desc
from timepoint.operators.reshape import unpivot_metrics, union_tables
from timepoint.sources.exports import has_export, read_export, write_export
from timepoint.sources.network import Network
from timepoint.sources.scratch import materialize
from timepoint.workers import run_concurrently

MAX_EXPORTED_STOPS = 5000


def export_kpi_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    top_stops: int = MAX_EXPORTED_STOPS,
) -> DataFrame:
    """Export route schedules, the busiest stops and delays per scheduled route; return their row counts and totals.

    The delay export is skipped if it has no rows. In that case any existing one is truncated to avoid stale data.
    """
    network = Network(spark, data_dir)
    kpis = NetworkKpis(network)
    route_schedule = kpis.route_schedule
    stop_activity = schedule.busiest_stops(kpis.stop_activity, top_stops).drop(
        "rank_no"
    )
    route_delays = punctuality.compute_scheduled_route_metrics(
        network.delays, network.trips, network.routes
    )

    def export_table(name: str, df: DataFrame, sum_col: str) -> DataFrame:
        write_export(df, output_dir, name)
        return read_export(spark, output_dir, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            sum_or_zero(sum_col).alias("total"),
        )

    def export_unless_empty(name: str, df: DataFrame, sum_col: str) -> DataFrame | None:
        df = materialize(df)
        if not df.isEmpty():
            return export_table(name, df, sum_col)
        if has_export(spark, output_dir, name):
            write_export(df, output_dir, name)
        return None

    exports = {
        "routes": partial(
            export_table, "route_schedule_kpis", route_schedule, "n_trips"
        ),
        "stops": partial(
            export_table, "stop_activity_kpis", stop_activity, "n_arrivals"
        ),
        "delays": partial(
            export_unless_empty, "delay_kpis_route", route_delays, "n_delay_events"
        ),
    }
    return union_tables(
        summary
        for summary in run_concurrently(spark, exports).values()
        if summary is not None
    )


def export_punctuality(
    spark: SparkSession, data_dir: str, output_dir: str, named_routes_only: bool = False
) -> DataFrame:
    """Export ``route_delay_kpis`` and ``hour_delay_kpis``; return the routes with their impact scores."""
    kpis = NetworkKpis.of(spark, data_dir, named_routes_only=named_routes_only)
    exports = {
        "routes": lambda: write_export(
            kpis.route_delays, output_dir, "route_delay_kpis"
        ),
        "hours": lambda: write_export(
            kpis.hour_delays.orderBy("hour"), output_dir, "hour_delay_kpis"
        ),
    }
    run_concurrently(spark, exports)
    return kpis.route_delays


def prioritize_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    weights: PriorityWeights = PriorityWeights(),
) -> DataFrame:
    """Score every scheduled route and export ``prioritized_routes`` sorted by descending score."""
    return _export_priority(
        NetworkKpis.of(spark, data_dir, priority_weights=weights).priority, output_dir
    )


def prioritize_routes_from_exports(
    spark: SparkSession, output_dir: str, weights: PriorityWeights = PriorityWeights()
) -> DataFrame:
    """Export ``prioritized_routes`` using the ``route_schedule_kpis`` and ``route_delay_kpis`` exports."""
    inputs = (
        read_export(spark, output_dir, name)
        for name in ("route_schedule_kpis", "route_delay_kpis")
    )
    return _export_priority(scoring.score_routes(*inputs, weights), output_dir)


def find_stop_hotspots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    weights: HotspotWeights = HotspotWeights(),
) -> DataFrame:
    """Score every served stop and export ``stop_hotspot_kpis`` sorted by descending score."""
    hotspots = NetworkKpis.of(spark, data_dir, hotspot_weights=weights).hotspots
    write_export(
        sort_by_score_desc(hotspots, "hotspot_score", "stop_id"),
        output_dir,
        "stop_hotspot_kpis",
    )
    return hotspots


def run_scenario(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    improvement: Improvement = Improvement(),
) -> DataFrame:
    """Simulate improving the top routes, export ``scenario_routes_delay`` and ``scenario_summary``; return the routes."""
    return _export_scenario(
        NetworkKpis.of(spark, data_dir).improved_routes(improvement), output_dir
    )


def run_scenario_from_exports(
    spark: SparkSession, output_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Run and export the scenario using the ``route_delay_kpis`` and ``prioritized_routes`` exports."""
    inputs = (
        read_export(spark, output_dir, name)
        for name in ("route_delay_kpis", "prioritized_routes")
    )
    return _export_scenario(scenario.improve_routes(*inputs, improvement), output_dir)


def summarize_exports(
    spark: SparkSession, output_dir: str, top_n: int = 15
) -> DataFrame:
    """Build the management summary from the scenario, route and stop exports."""
    inputs = (
        read_export(spark, output_dir, name)
        for name in ("scenario_summary", "prioritized_routes", "stop_hotspot_kpis")
    )
    return reports.management_summary(*inputs, top_n)


def _export_priority(scored_routes: DataFrame, output_dir: str) -> DataFrame:
    write_export(
        sort_by_score_desc(scored_routes, "priority_score", "route_id"),
        output_dir,
        "prioritized_routes",
    )
    return scored_routes


def _export_scenario(improved_routes: DataFrame, output_dir: str) -> DataFrame:
    improved_routes = materialize(improved_routes)
    write_export(improved_routes, output_dir, "scenario_routes_delay")
    write_export(
        unpivot_metrics(scenario.totals(improved_routes)),
        output_dir,
        "scenario_summary",
    )
    return improved_routes
