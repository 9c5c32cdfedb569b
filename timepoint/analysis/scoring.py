"""Score and rank routes and stops to prioritize improvements."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from timepoint.analysis.schedule import ROUTE_NAME_COLUMNS
from timepoint.functions.measures import METRIC_COLUMNS, delay_impact
from timepoint.functions.numbers import clip
from timepoint.functions.text import coalesce_non_empty
from timepoint.operators.ranking import top_n_by_score
from timepoint.operators.totals import max_normalize


class PriorityWeights(NamedTuple):
    """Weights of delay impact, trip count and severe delay share in a route's priority score."""

    impact: float = 0.5
    trips: float = 0.3
    severe_share: float = 0.2


class HotspotWeights(NamedTuple):
    """Weights of delay impact and arrival count in a stop's hotspot score."""

    impact: float = 0.7
    arrivals: float = 0.3


PRIORITY_COMPONENTS = {
    "norm_impact": "impact_score",
    "norm_trips": "n_trips",
    "norm_share_over_5": "share_over_5min",
}
HOTSPOT_COMPONENTS = {"norm_impact": "impact_score", "norm_arrivals": "n_arrivals"}


def weighted_sum(weights: Sequence[float | Column], parts: Sequence[str]) -> Column:
    """Return the weighted sum of the normalized component columns named in ``parts``."""
    return sum(
        col(component) * weight
        for weight, component in zip(weights, parts, strict=True)
    )


def score_routes(
    schedule: DataFrame,
    route_delays: DataFrame,
    weights: PriorityWeights = PriorityWeights(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``priority_score`` for every scheduled route as a weighted sum of max-normalized components.

    A route without events is treated as having no delay, so it is scored on its trip count alone.
    """
    join_keys = [*scope, "route_id"]
    metric_cols = ["n_events", *METRIC_COLUMNS]
    delay_metrics = route_delays.select(
        *join_keys, *metric_cols, struct(*ROUTE_NAME_COLUMNS).alias("reported")
    )
    routes = (
        schedule.join(delay_metrics, join_keys, "left")
        .select(
            *join_keys,
            *(
                coalesce_non_empty(name, f"reported.{name}").alias(name)
                for name in ROUTE_NAME_COLUMNS
            ),
            "route_type",
            "n_trips",
            *metric_cols,
        )
        .fillna(0, metric_cols)
        .withColumn("impact_score", delay_impact())
    )
    normalized = max_normalize(routes, PRIORITY_COMPONENTS, scope)
    return normalized.withColumn(
        "priority_score", weighted_sum(weights, PRIORITY_COMPONENTS)
    )


def score_stops(
    activity: DataFrame,
    stop_delays: DataFrame,
    weights: HotspotWeights = HotspotWeights(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``hotspot_score`` for every served stop. Impact scales with arrivals, mean delay and event count."""
    impact = col("n_arrivals") * clip("avg_delay_min", 0.0) * clip("n_delay_events", 1)
    stops = (
        activity.join(stop_delays, [*scope, "stop_id"], "left")
        .fillna(0, ["n_delay_events", *METRIC_COLUMNS])
        .withColumn("impact_score", impact)
    )
    normalized = max_normalize(stops, HOTSPOT_COMPONENTS, scope)
    return normalized.withColumn(
        "hotspot_score", weighted_sum(weights, HOTSPOT_COMPONENTS)
    )


def get_top_routes(priority: DataFrame, n: int, scope: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows of :func:`score_routes`, ranked by priority score."""
    return top_n_by_score(priority, n, "priority_score", "route_id", scope)


def get_top_stops(hotspots: DataFrame, n: int, scope: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows of :func:`score_stops`, ranked by hotspot score."""
    return top_n_by_score(hotspots, n, "hotspot_score", "stop_id", scope)
