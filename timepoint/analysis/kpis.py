"""The standard KPI tables for a network, from base metrics to derived scores and scenarios."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis import punctuality, scenario, schedule, scoring
from timepoint.analysis.scenario import Improvement
from timepoint.analysis.scoring import HotspotWeights, PriorityWeights
from timepoint.sources.network import Network
from timepoint.sources.scratch import materialize


@dataclass(frozen=True)
class NetworkKpis:
    """Lazily built KPI tables. Route and stop metrics each scan the events once and are reused downstream."""

    network: Network
    priority_weights: PriorityWeights = PriorityWeights()
    hotspot_weights: HotspotWeights = HotspotWeights()
    named_routes_only: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, **options: Any) -> NetworkKpis:
        """Create the KPIs for the network stored in ``data_dir``."""
        return cls(Network(spark, data_dir), **options)

    @cached_property
    def route_schedule(self) -> DataFrame:
        return schedule.route_schedule(self.network.routes, self.network.trips)

    @cached_property
    def stop_activity(self) -> DataFrame:
        return schedule.stop_activity(self.network.stops, self.network.stop_times)

    @cached_property
    def route_delays(self) -> DataFrame:
        network = self.network
        return materialize(
            punctuality.compute_reported_route_metrics(
                network.delays, network.routes, named_only=self.named_routes_only
            )
        )

    @cached_property
    def stop_delays(self) -> DataFrame:
        return materialize(punctuality.compute_stop_metrics(self.network.delays))

    @cached_property
    def hour_delays(self) -> DataFrame:
        return punctuality.compute_hourly_metrics(self.network.delays)

    @cached_property
    def priority(self) -> DataFrame:
        return scoring.score_routes(
            self.route_schedule, self.route_delays, self.priority_weights
        )

    @cached_property
    def hotspots(self) -> DataFrame:
        return scoring.score_stops(
            self.stop_activity, self.stop_delays, self.hotspot_weights
        )

    def improved_routes(self, improvement: Improvement = Improvement()) -> DataFrame:
        return scenario.improve_routes(self.route_delays, self.priority, improvement)

    def improved_stops(self, improvement: Improvement = Improvement()) -> DataFrame:
        return scenario.improve_stops(self.stop_delays, self.hotspots, improvement)
