"""Graph analysis of stops: connected components, PageRank centrality and delay hotspot clustering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, shiftright, substr

from timepoint.analysis.punctuality import aggregate_events
from timepoint.functions.geo import has_valid_coordinates
from timepoint.operators.components import connected_components
from timepoint.operators.pagerank import pagerank
from timepoint.operators.proximity import build_proximity_edges
from timepoint.operators.reshape import drop_nulls
from timepoint.operators.sequences import pair_with_previous
from timepoint.operators.totals import AggregateSpec, with_totals
from timepoint.sources.scratch import materialize

# Sort trips in chunks of 2**12 sequence numbers so a skewed placeholder trip id cannot overload one task.
_CHUNK_BITS = 12


def get_trip_stops(stop_times: DataFrame) -> DataFrame:
    """Return the stop times with a non-null trip id, stop sequence and stop id."""
    return drop_nulls(stop_times, "trip_id", "stop_sequence", "stop_id")


def find_stop_components(stop_times: DataFrame) -> DataFrame:
    """Find the connected components of stops linked by shared trips, each labelled with its smallest stop id.

    The graph is bipartite (trips and stops), so each row is already an edge and needs no sorting or pairing.
    """
    edges = get_trip_stops(stop_times).select(
        concat(lit("t"), "trip_id").alias("a"), concat(lit("s"), "stop_id").alias("b")
    )
    stops = (
        connected_components(edges)
        .filter(col("node").startswith("s"))
        .select(substr("node", lit(2)).alias("stop_id"), "component")
    )
    return _with_component_totals(
        stops, {"component_id": (F.min, "stop_id"), "n_stops": (F.sum, lit(1))}
    )


def compute_stop_centrality(stop_times: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the edges between consecutive stops, weighted by trip count."""
    trip_edges = pair_with_previous(
        get_trip_stops(stop_times)
        .select("trip_id", "stop_sequence", "stop_id")
        .distinct(),
        within=["trip_id"],
        order=["stop_sequence", "stop_id"],
        period=shiftright("stop_sequence", _CHUNK_BITS),
        carry=["stop_id"],
    ).select(col("previous.stop_id").alias("source"), col("stop_id").alias("target"))
    self_loops = get_trip_stops(stop_times).select(
        col("stop_id").alias("source"), col("stop_id").alias("target")
    )
    weight = count_if(col("source") != col("target")).alias("weight")
    edges = trip_edges.unionByName(self_loops).groupBy("source", "target").agg(weight)
    return pagerank(edges, damping).toDF("stop_id", "centrality")


def find_hotspot_zones(
    stops: DataFrame, delays: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Cluster hotspot stops into zones that a single intervention could address.

    A stop is a hotspot if its severe delay rate exceeds the overall rate. Hotspots within ``radius_m`` metres of
    each other are linked, and each connected component is a zone.
    """
    stop_counts = materialize(
        aggregate_events(delays, "stop_id").select("stop_id", "n_events", "n_severe")
    )
    n_severe, n_events = (
        col(name).cast("decimal(19)") for name in ("n_severe", "n_events")
    )
    hotspots = materialize(
        with_totals(
            stop_counts,
            {"all_events": (F.sum, "n_events"), "all_severe": (F.sum, "n_severe")},
        )
        .filter(n_severe * col("all_events") > n_events * col("all_severe"))
        .join(stops.filter(has_valid_coordinates()), "stop_id")
        .select("stop_id", "stop_lat", "stop_lon", "n_severe")
    )
    zones = connected_components(
        build_proximity_edges(hotspots, "stop_id", "stop_lat", "stop_lon", radius_m)
    )
    return _with_component_totals(
        hotspots.select("stop_id", "n_severe").join(
            zones.toDF("stop_id", "component"), "stop_id"
        ),
        {
            "zone_id": (F.min, "stop_id"),
            "zone_stops": (F.sum, lit(1)),
            "zone_severe_events": (F.sum, "n_severe"),
        },
    )


def _with_component_totals(
    stops: DataFrame, totals: Mapping[str, AggregateSpec]
) -> DataFrame:
    return with_totals(materialize(stops), totals, ["component"]).select(
        "stop_id", *totals
    )
