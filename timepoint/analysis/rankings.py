"""Rankings of routes, stops and hours by delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, least, lit

from timepoint.analysis.punctuality import aggregate_events
from timepoint.functions.measures import delay_impact, is_severe, metric_exprs
from timepoint.functions.numbers import rank_key
from timepoint.functions.text import route_label
from timepoint.operators.ranking import with_running_totals, top_n_rows, top_n_by_score
from timepoint.operators.reshape import drop_nulls, union_tables

_IMPACT_DECIMALS = 6


def get_worst_routes(
    route_metrics: DataFrame, metric: str, n: int = 15, min_events: int = 0
) -> DataFrame:
    """Return the top ``n`` routes by ``metric``, among those with at least ``min_events`` events."""
    eligible_routes = route_metrics.filter(col("n_events") >= min_events)
    labeled_routes = eligible_routes.select(
        "route_id", route_label(), "n_events", "avg_delay_min", "share_over_5min"
    )
    return top_n_rows(labeled_routes, n, [desc_nulls_last(metric), "route_id"])


def build_worst_route_rankings(
    route_metrics: DataFrame, n: int = 15, min_events: int = 50
) -> DataFrame:
    """Union three route rankings: mean delay, mean delay with at least ``min_events`` events, and severe delay share."""
    rankings = {
        "avg": get_worst_routes(route_metrics, "avg_delay_min", n),
        "avg_supported": get_worst_routes(
            route_metrics, "avg_delay_min", n, min_events
        ),
        "share": get_worst_routes(route_metrics, "share_over_5min", n),
    }
    return union_tables(
        df.select(lit(name).alias("ranking"), "*") for name, df in rankings.items()
    )


def get_worst_hour(hourly_metrics: DataFrame) -> DataFrame:
    """Return the hour with the highest mean delay, regardless of event count. Ties go to the earliest hour."""
    return (
        drop_nulls(hourly_metrics, "avg_delay_min")
        .orderBy(desc("avg_delay_min"), "hour")
        .limit(1)
    )


def worst_stops_per_route(delays: DataFrame, stops: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` stops by delay impact for each route."""
    group_keys = ["route_id", "stop_id"]
    impacts = _compute_positive_impacts(drop_nulls(delays, *group_keys), group_keys)
    worst_stops = top_n_by_score(
        impacts, n, "impact_score", "stop_id", ["route_id"], _IMPACT_DECIMALS
    )
    return worst_stops.join(
        stops.select("stop_id", "stop_name"), "stop_id", "left"
    ).select(
        "route_id",
        "rank_no",
        "stop_id",
        "stop_name",
        "n_events",
        "avg_delay_min",
        "share_over_5min",
        "impact_score",
    )


def compute_pareto_curves(delays: DataFrame) -> DataFrame:
    """Compute Pareto curves for routes and stops: cumulative shares of impact and entities, by descending impact."""
    entities = delays.select(
        "delay_min", col("route_id").alias("route"), col("stop_id").alias("stop")
    ).unpivot("delay_min", ["route", "stop"], "level", "entity_id")
    impacts = _compute_positive_impacts(
        drop_nulls(entities, "entity_id"), ["level", "entity_id"]
    ).select(
        "level",
        "entity_id",
        "impact_score",
        rank_key("impact_score", _IMPACT_DECIMALS).alias("rank_key"),
    )
    columns_to_sum = {"rank_no": lit(1), "impact": col("impact_score")}
    return with_running_totals(
        impacts, [desc("rank_key"), "entity_id"], columns_to_sum, ["level"]
    ).select(
        "level",
        "entity_id",
        "rank_no",
        "impact_score",
        least(col("impact") / col("impact_total"), lit(1.0)).alias("cumulative_share"),
        (col("rank_no") / col("rank_no_total")).alias("entity_share"),
    )


def rank_stops_by_severe_delays(delays: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` stops by severe delay count, with the total count across all stops.

    Counts are exact: map-side aggregation shuffles less data than a frequent-items sketch of useful size would.
    """
    severe_events = drop_nulls(delays.filter(is_severe()), "stop_id")
    counts = severe_events.groupBy("stop_id").agg(count("*").alias("est_severe_events"))
    total = counts.agg(F.sum("est_severe_events")).scalar()
    return (
        counts.orderBy(desc("est_severe_events"), "stop_id")
        .limit(n)
        .withColumn("n_severe_total", total)
    )


def _compute_positive_impacts(delays: DataFrame, group_keys: list[str]) -> DataFrame:
    metrics = aggregate_events(delays, *group_keys).select(
        *group_keys, *metric_exprs(on_time_share=False)
    )
    return metrics.withColumn("impact_score", delay_impact()).filter(
        col("impact_score") > 0
    )
