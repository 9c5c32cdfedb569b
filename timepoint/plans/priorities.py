"""Queries that prioritize routes and stops for improvement and estimate the delay savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import rankings, reports, scenario, scoring, stability
from timepoint.analysis.kpis import NetworkKpis
from timepoint.analysis.scenario import Improvement
from timepoint.jobs import reporting
from timepoint.operators.reshape import unpivot_metrics
from timepoint.sources.network import Network
from timepoint.sources.scratch import new_temp_path
from timepoint.workers import run_concurrently


def route_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and export every scheduled route by delay impact, trips and severe delays."""
    return reporting.prioritize_routes(spark, data_dir, new_temp_path(spark, "exports"))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and export every served stop by its activity and delay impact."""
    return reporting.find_stop_hotspots(
        spark, data_dir, new_temp_path(spark, "exports")
    )


def top_priority_routes(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` routes by priority score."""
    top_routes_df = scoring.get_top_routes(NetworkKpis.of(spark, data_dir).priority, n)
    return top_routes_df.drop(
        "route_type", "share_on_time_or_early", *scoring.PRIORITY_COMPONENTS
    )


def top_hotspot_stops(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` stops by hotspot score."""
    top_stops_df = scoring.get_top_stops(NetworkKpis.of(spark, data_dir).hotspots, n)
    return top_stops_df.drop(
        "stop_lat", "stop_lon", "share_on_time_or_early", *scoring.HOTSPOT_COMPONENTS
    )


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per route with its service level, headway, punctuality and priority."""
    return reports.build_route_scorecard(NetworkKpis.of(spark, data_dir))


def scenario_routes(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Export and return each route's delay if the top-priority routes were improved."""
    return reporting.run_scenario(
        spark, data_dir, new_temp_path(spark, "exports"), improvement
    )


def scenario_summary(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Summarize the network-wide delay minutes saved by improving the top-priority routes."""
    return unpivot_metrics(
        scenario.totals(NetworkKpis.of(spark, data_dir).improved_routes(improvement))
    )


def scenario_by_group(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Compare baseline and scenario delay for the improved routes and for all other routes."""
    return scenario.compute_group_totals(
        NetworkKpis.of(spark, data_dir).improved_routes(improvement)
    )


def scenario_named_routes(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Summarize the scenario for routes with both short and long names, to compare with results published that way."""
    kpis = NetworkKpis.of(spark, data_dir, named_routes_only=True)
    return unpivot_metrics(scenario.totals(kpis.improved_routes(improvement)))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings over a parameter sweep of the number of improved routes and the improvement size."""
    kpis = NetworkKpis.of(spark, data_dir)
    return scenario.run_parameter_sweep(kpis.route_delays, kpis.priority)


def stop_scenario_summary(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Summarize the delay minutes saved by improving the top hotspot stops, for comparison with the route scenario."""
    return unpivot_metrics(
        scenario.totals(NetworkKpis.of(spark, data_dir).improved_stops(improvement))
    )


def management_summary(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Combine the scenario result, top routes and top stops into one table."""
    kpis = NetworkKpis.of(spark, data_dir)
    scores = run_concurrently(
        spark, {"routes": lambda: kpis.priority, "stops": lambda: kpis.hotspots}
    )
    savings_df = unpivot_metrics(scenario.totals(kpis.improved_routes(improvement)))
    return reports.management_summary(savings_df, scores["routes"], scores["stops"])


def fix_first_plan(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Greedily select routes and stops to improve, without double-counting delay minutes."""
    return scenario.build_greedy_improvement_plan(
        Network(spark, data_dir).delays, steps
    )


def delay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pareto curves of delay impact across routes and stops."""
    return rankings.compute_pareto_curves(Network(spark, data_dir).delays)


def worst_stops_per_route(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each route's top ``n`` stops by delay impact."""
    network = Network(spark, data_dir)
    return rankings.worst_stops_per_route(network.delays, network.stops, n)


def frequent_severe_stops(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Return the top ``n`` stops by number of severe delays."""
    return rankings.rank_stops_by_severe_delays(Network(spark, data_dir).delays, n)


def priority_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which routes stay in the top ten when the priority score weights change."""
    return stability.compute_weight_sensitivity(
        NetworkKpis.of(spark, data_dir).priority
    )


def priority_rank_stability(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Estimate how consistently each route ranks in the top ten by bootstrapping the observed days."""
    kpis = NetworkKpis.of(spark, data_dir)
    return stability.bootstrap_rank_stability(
        kpis.route_schedule, kpis.network.delays, seed=seed
    )
