"""Queries over the realized timetable and passenger journey outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import passengers, realized, scoring
from timepoint.analysis.calendar import service_days
from timepoint.analysis.kpis import NetworkKpis
from timepoint.analysis.scenario import Improvement
from timepoint.sources.network import Network


def realized_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled stop call on each observed day, with its reported or forward-filled delay."""
    return _realized_calls(Network(spark, data_dir)).drop("direction_id", "stretch")


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled passenger wait times on high-frequency routes."""
    return realized.compute_excess_waits(
        _build_realized_timetable(Network(spark, data_dir))
        .of_reporting_routes()
        .calls()
    )


def running_time_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a scheduled running time per route, stop-to-stop segment and hour, based on observed times."""
    return realized.running_time_advice(
        _build_realized_timetable(Network(spark, data_dir)).of_reporting_runs().calls()
    )


def journey_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey leg's outcome: the planned trip, the best alternative after a missed transfer, or none."""
    legs_df = _replay_journeys(Network(spark, data_dir))
    return legs_df.select(
        "journey_id",
        "leg_no",
        "outcome",
        "ready_sec",
        "trip_id",
        "board_sec",
        "arrival_sec",
    )


def stop_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers waiting simultaneously due to delays and transfers, per stop and day."""
    return passengers.stop_crowding(_replay_journeys(Network(spark, data_dir)))


def passenger_delay_impact(
    spark: SparkSession, data_dir: str, improvement: Improvement = Improvement()
) -> DataFrame:
    """Compute end-to-end passenger delay minutes and the savings from the route improvements."""
    network = Network(spark, data_dir)
    top_routes_df = scoring.get_top_routes(
        NetworkKpis(network).priority, improvement.top_n
    )
    return passengers.compute_passenger_impact(
        network.ridership,
        network.transfers,
        _build_realized_timetable(network),
        network.routes,
        top_routes_df,
        improvement.factor,
    )


def _realized_calls(network: Network) -> DataFrame:
    service_days_df = service_days(network.calendar, network.calendar_dates)
    return realized.build_realized_calls(
        network.stop_times, network.trips, service_days_df, network.delays
    )


def _build_realized_timetable(network: Network) -> realized.RealizedTimetable:
    service_days_df = service_days(network.calendar, network.calendar_dates)
    return realized.RealizedTimetable.of(
        network.stop_times, network.trips, service_days_df, network.delays
    )


def _replay_journeys(network: Network) -> DataFrame:
    return passengers.replay_journeys(
        network.ridership, network.transfers, _build_realized_timetable(network)
    )
