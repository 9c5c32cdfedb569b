"""Tests for connected components, PageRank and hotspot zones against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import networks
from tests.support import assert_same_rows, select
from timepoint.operators.components import connected_components
from timepoint.operators.pagerank import pagerank
from timepoint.operators.proximity import build_proximity_edges
from timepoint.plans import geography, sql_definition

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def groups(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_of = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_of.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_of.values()}.values()
    }


def find_pairs_within_distance(locations, max_distance_m=500):
    """Return all ID pairs within the given haversine distance, including self-pairs."""
    lat, lon = np.radians([location[1:3] for location in locations]).T
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon
    within_distance = (
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= max_distance_m
    )
    return [(locations[i][0], locations[j][0]) for i, j in np.argwhere(within_distance)]


def exact_pagerank(nodes, weights):
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def read_trip_stop_sequences(data_dir):
    stops_by_trip = defaultdict(list)
    for trip_id, _, stop_id in sorted(
        select(data_dir, sql_definition("parts/trip_stops"))
    ):
        stops_by_trip[trip_id].append(stop_id)
    return stops_by_trip.values()


def test_connected_components_handles_long_chains_and_hub_with_small_batches(
    spark, many_tasks
):
    rng = random.Random(2)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(2000) if n != 700]
    edges += [("hub", f"spoke{n}") for n in range(1000)] + [("lone", "lone")]
    edges += [
        (f"mesh{rng.randrange(500)}", f"mesh{rng.randrange(500)}") for _ in range(300)
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a string, b string"
    ).repartition(32)
    labels = connected_components(edges_df, links_at_once=50).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(dict(labels))
    assert set(map(frozenset, nodes_by_component.values())) == groups(edges)


def test_stop_components(spark, data_dir):
    components = groups(
        (path[0], stop_id)
        for path in read_trip_stop_sequences(data_dir)
        for stop_id in path
    )
    expected = [
        (stop_id, min(component), len(component))
        for component in components
        for stop_id in component
    ]
    assert_same_rows(geography.stop_network_components(spark, data_dir), expected)


def test_stop_centrality(spark, data_dir):
    trips = read_trip_stop_sequences(data_dir)
    weights = Counter(
        edge for path in trips for edge in pairwise(path) if edge[0] != edge[1]
    )
    ranks = dict(geography.stop_centrality(spark, data_dir).collect())
    assert ranks == pytest.approx(
        exact_pagerank(sorted({stop for path in trips for stop in path}), weights),
        rel=0.01,
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_pagerank_converges_on_long_directed_chain_with_high_fan_in(spark):
    weights = {(f"feeder{n}", "line0"): 1 for n in range(500)} | {
        (f"line{n}", f"line{n + 1}"): 1 for n in range(60)
    }
    weights |= {("line5", "here"): 1, ("here", "there"): 3, ("there", "here"): 3}
    nodes = sorted({node for edge in weights for node in edge} | {"lone"})
    edges = [(*edge, weight) for edge, weight in weights.items()] + [
        (node, node, 0) for node in nodes
    ]
    ranks_df = pagerank(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        exact_pagerank(nodes, weights), rel=0.01
    )


def test_hotspot_zones(spark, data_dir):
    hotspot_stops = select(
        data_dir,
        """
        SELECT stop_id, stop_lat, stop_lon, count(*) FILTER (delay_min > 5) AS severe
        FROM stops JOIN delays USING (stop_id)
        WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
        GROUP BY ALL
        HAVING severe / count(*) > (SELECT count(*) FILTER (delay_min > 5) / count(*) FROM delays)
        """,
    )
    severe_counts = {stop[0]: stop[3] for stop in hotspot_stops}
    expected = [
        (stop_id, min(zone), len(zone), sum(map(severe_counts.get, zone)))
        for zone in groups(find_pairs_within_distance(hotspot_stops))
        for stop_id in zone
    ]
    assert_same_rows(geography.hotspot_zones(spark, data_dir), expected)


@pytest.mark.parametrize("direct_comparisons", [8, 4096])
def test_proximity_edges_handle_dense_clusters_pole_and_antimeridian(
    spark, direct_comparisons
):
    rng = random.Random(4)

    def make_cluster(lat, lon, radius_m, n):
        polar = (
            (
                radius_m * rng.random() ** 0.5 / METRES_PER_DEGREE,
                rng.uniform(0, math.tau),
            )
            for _ in range(n)
        )
        return [
            (lat + r * math.sin(angle), (lon + r * math.cos(angle) + 180) % 360 - 180)
            for r, angle in polar
        ]

    points = make_cluster(0, 180, 4000, 150) + [
        (rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(60)
    ]
    points += [(10.0, 10.0)] * 200
    for pair_index, gap_m in enumerate(range(460, 520, 10)):
        offset = (gap_m + 160) / METRES_PER_DEGREE / math.sqrt(2)
        points += make_cluster(0, pair_index + 1, 80, 70) + make_cluster(
            offset, pair_index + 1 + offset, 80, 70
        )
    locations = [(f"p{n}", *point) for n, point in enumerate(points)]

    locations_df = spark.createDataFrame(
        locations, "name string, lat double, lon double"
    )
    edges = build_proximity_edges(
        locations_df, "name", "lat", "lon", 500, direct_comparisons
    ).collect()
    assert groups(edges) == groups(find_pairs_within_distance(locations))
    assert len(edges) < 2 * len(locations)


def test_reachability_follows_directed_edges_without_hop_limit(spark, tmp_path):
    def make_stop_time(trip, sequence, stop, minute):
        return (
            trip,
            networks.format_time(28800 + 60 * minute),
            networks.format_time(28800 + 60 * minute),
            stop,
            sequence,
        )

    legs = [
        make_stop_time(f"leg{n}", sequence, f"s{n + sequence}", n + sequence)
        for n in range(6)
        for sequence in (0, 1)
    ]
    inbound = [make_stop_time("inbound", 0, "upstream", 0)] + [
        make_stop_time("inbound", 1, "s0", 5)
    ] * 3
    already_departed = [
        make_stop_time("gone", 0, "s0", -1),
        make_stop_time("gone", 1, "s6", 1),
    ]
    network_dir = networks.write_network(
        tmp_path,
        stop_times=legs + inbound + already_departed,
        trips=[
            (trip, "route", "monday")
            for trip in {row[0] for row in legs + inbound + already_departed}
        ],
        calendar_dates=[("monday", networks.DAY_ONE.replace(day=3), 1)],
    )
    assert_same_rows(
        geography.fewest_rides_from_hub(spark, network_dir),
        [*((f"s{n}", n) for n in range(6)), ("s6", 1)],
    )
    assert_same_rows(
        geography.earliest_arrival_from_hub(spark, network_dir),
        [(f"s{n}", 28800 + 60 * n) for n in range(7)],
    )
