"""Summary reports: network overview, key findings, management summary and route scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    first,
    format_string,
    lit,
)

from timepoint.analysis import punctuality, rankings, schedule, scoring
from timepoint.analysis.headways import headway_stats
from timepoint.analysis.kpis import NetworkKpis
from timepoint.analysis.scenario import SUMMARY_METRICS
from timepoint.functions import ColumnOrName, as_column
from timepoint.functions.text import blank_as_null, one_decimal, percentage, route_label
from timepoint.operators.reshape import unpivot_metrics, union_tables
from timepoint.sources import schemas
from timepoint.sources.frames import create_literal_df
from timepoint.sources.network import Network

# Sentence templates for the three findings.
_WORST_MEAN_TEMPLATE = "Route %s has the highest average delay: %s minutes across %s recorded delay events."
_WORST_SHARE_TEMPLATE = (
    "Route %s shows the highest share of severe delays (>5 min): %s."
)
_WORST_HOUR_TEMPLATE = (
    "The highest average delay occurs around hour %s: %s minutes on average."
)


def build_overview(network: Network, n: int = 10) -> DataFrame:
    """Summarize the loaded tables, network size, busiest routes and stops, and overall punctuality."""
    routes = network.routes
    trips = network.trips
    stops = network.stops
    table_rows = [(name, 1) for name in network.loaded_tables()]
    busiest_routes = schedule.busiest_routes(schedule.route_schedule(routes, trips), n)
    busiest_stops = schedule.busiest_stops(
        schedule.stop_activity(stops, network.stop_times), n
    )
    sections = {
        "table": create_literal_df(
            network.spark,
            table_rows,
            schemas.schema(name=schemas.TEXT, found=schemas.INT),
        ),
        "count": unpivot_metrics(schedule.compute_network_size(routes, trips, stops)),
        "top_route": busiest_routes.select("route_id", "n_trips"),
        "top_stop": busiest_stops.select("stop_id", "n_arrivals"),
    }
    if network.has("delays"):
        sections["delay"] = unpivot_metrics(
            punctuality.compute_overall_metrics(network.delays)
        )
    return union_tables(
        df.toDF("item", "value").select(
            lit(section).alias("section"), "item", col("value").cast("double")
        )
        for section, df in sections.items()
    )


def build_findings(route_delays: DataFrame, hourly_delays: DataFrame) -> DataFrame:
    """Describe the worst route by mean delay, the worst by severe delay share and the worst hour in a sentence each."""
    avg_delay = col("avg_delay_min")
    severe_share = col("share_over_5min")
    avg_finding = _build_finding(
        rankings.get_worst_routes(route_delays, "avg_delay_min", 1),
        subject="route_label",
        value=avg_delay,
        sentence=format_string(
            _WORST_MEAN_TEMPLATE, "route_label", one_decimal(avg_delay), "n_events"
        ),
        fallback="No route has a recorded delay, so none can be named as the worst on average.",
    )
    share_finding = _build_finding(
        rankings.get_worst_routes(route_delays, "share_over_5min", 1),
        subject="route_label",
        value=severe_share,
        sentence=format_string(
            _WORST_SHARE_TEMPLATE, "route_label", percentage(severe_share)
        ),
        fallback="No route has events, so there is no share of severe delays to compare.",
    )
    hour_finding = _build_finding(
        rankings.get_worst_hour(hourly_delays),
        subject="hour",
        value=avg_delay,
        sentence=format_string(_WORST_HOUR_TEMPLATE, "hour", one_decimal(avg_delay)),
        fallback="No event has both a planned hour and a delay, so there is no worst hour.",
    )
    findings = {
        "route_avg": avg_finding,
        "route_share": share_finding,
        "hour": hour_finding,
    }
    return union_tables(
        df.select(lit(name).alias("finding"), "*") for name, df in findings.items()
    )


def _build_finding(
    candidate: DataFrame, subject: str, value: Column, sentence: Column, fallback: str
) -> DataFrame:
    """Build exactly one finding from at most one row. The global aggregation returns a row even for empty input."""
    return candidate.filter(value.isNotNull()).agg(
        first(subject).cast("string").alias("subject"),
        first(value).alias("value"),
        coalesce(first(sentence), lit(fallback)).alias("sentence"),
    )


def management_summary(
    scenario_metrics: DataFrame, priority: DataFrame, hotspots: DataFrame, n: int = 15
) -> DataFrame:
    """Union the scenario metrics, top routes and top stops into one table."""
    metrics = scenario_metrics.withColumn(
        "rank_no", array_position(lit(list(SUMMARY_METRICS)), col("metric")).cast("int")
    )
    return union_tables(
        [
            _build_section(
                "scenario", metrics, "metric", lit(None).cast("string"), "value"
            ),
            _build_section(
                "route",
                scoring.get_top_routes(priority, n),
                "route_id",
                route_label(),
                "priority_score",
            ),
            _build_section(
                "stop",
                scoring.get_top_stops(hotspots, n),
                "stop_id",
                blank_as_null("stop_name"),
                "hotspot_score",
            ),
        ]
    )


def _build_section(
    name: str, df: DataFrame, item_col: str, label: Column, value: ColumnOrName
) -> DataFrame:
    return df.select(
        lit(name).alias("section"),
        col(item_col).alias("item"),
        "rank_no",
        label.alias("label"),
        as_column(value).alias("value"),
    )


def build_route_scorecard(kpis: NetworkKpis) -> DataFrame:
    """Return service level, headway, punctuality and priority for every route, including those without trips."""
    routes = kpis.network.routes
    trips = kpis.network.trips
    stop_times = kpis.network.stop_times
    stop_counts = (
        stop_times.join(trips, "trip_id")
        .groupBy("route_id")
        .agg(count_distinct("stop_id").alias("n_stops"))
    )
    return (
        routes.select("route_id", route_label())
        .join(
            kpis.priority.select("route_id", "n_trips", "priority_score"),
            "route_id",
            "left",
        )
        .join(stop_counts, "route_id", "left")
        .join(headway_stats(stop_times, trips), "route_id", "left")
        .join(kpis.route_delays, "route_id", "left")
        .fillna(0, ["n_trips", "n_stops", "n_events"])
        .select(
            "route_id",
            "route_label",
            "n_trips",
            "n_stops",
            "median_headway_min",
            "n_events",
            "avg_delay_min",
            "share_over_5min",
            "priority_score",
        )
    )
