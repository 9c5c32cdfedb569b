"""Tests for the greedy improvement plan and rank stability against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import networks
from tests.support import assert_same_rows, select
from timepoint.analysis.kpis import NetworkKpis
from timepoint.analysis.stability import bootstrap_rank_stability
from timepoint.plans import priorities, sql_definition


def test_greedy_plan_matches_brute_force(spark, data_dir):
    uncovered = select(
        data_dir, "SELECT stop_id, route_id, delay_min FROM delays WHERE delay_min > 0"
    )
    total_delay = sum(row[2] for row in uncovered)
    expected = []
    for step_no in range(1, 11):
        key_index, gains = step_no % 2, Counter()
        for row in uncovered:
            if row[key_index] is not None:
                gains[row[key_index]] += row[2]
        best_id, minutes = min(gains.items(), key=lambda item: (-item[1], item[0]))
        uncovered = [row for row in uncovered if row[key_index] != best_id]
        expected.append(
            (
                step_no,
                ["stop", "route"][key_index],
                best_id,
                minutes,
                1 - sum(row[2] for row in uncovered) / total_delay,
            )
        )
    assert_same_rows(priorities.fix_first_plan(spark, data_dir), expected)


def test_greedy_plan_ends_when_step_has_no_candidates(spark, tmp_path):
    events = [("s", "a", 5), (None, "b", 5), (None, None, 10), ("t", "c", -4)]
    network_dir = networks.write_network(
        tmp_path,
        delays=[(None, None, stop, route, None, None, d) for stop, route, d in events],
    )
    assert priorities.fix_first_plan(spark, network_dir).collect() == [
        (1, "route", "a", 5, 0.25)
    ]


def test_rank_stability_is_close_to_reference_bootstrap(spark, data_dir):
    n_trips = dict(
        sorted(
            select(
                data_dir,
                f"SELECT route_id, n_trips FROM ({sql_definition('route_schedule_kpis')})",
            )
        )
    )
    daily_rows = select(
        data_dir,
        """
        SELECT service_date, route_id, count(*), count(delay_min), coalesce(sum(delay_min), 0),
            count(*) FILTER (delay_min > 5)
        FROM delays WHERE service_date IS NOT NULL GROUP BY ALL
        """,
    )
    dates = sorted({row[0] for row in daily_rows})
    routes = list(n_trips)
    daily_totals = np.zeros((len(dates), len(routes), 4))
    for service_date, route_id, *metrics in daily_rows:
        if route_id in n_trips:
            daily_totals[dates.index(service_date), routes.index(route_id)] = metrics
    rng = np.random.default_rng(5)
    top_n_counts = np.zeros(len(routes))
    for _ in range(4000):
        n_events, n_delays, delay_sum, n_severe = (
            daily_totals[rng.integers(len(dates), size=len(dates))].sum(axis=0).T
        )
        components = (
            (delay_sum / n_delays.clip(1)).clip(0) * n_events,
            np.array(list(n_trips.values())),
            n_severe / n_events.clip(1),
        )
        scores = sum(
            weight * component / (component.max() or 1)
            for weight, component in zip((0.5, 0.3, 0.2), components)
        )
        top_n_counts[np.argsort(-scores.round(9), kind="stable")[:10]] += 1

    estimated = dict(priorities.priority_rank_stability(spark, data_dir).collect())
    assert estimated == pytest.approx(dict(zip(routes, top_n_counts / 4000)), abs=0.06)
    assert sum(estimated.values()) == pytest.approx(10)


def test_rank_stability_is_independent_of_row_order_and_partitioning(spark, messy):
    kpis = NetworkKpis.of(spark, messy)
    delays = kpis.network.delays
    shuffled_df = bootstrap_rank_stability(
        kpis.route_schedule.repartition(5),
        delays.orderBy(desc("stop_id")).repartition(3),
    )
    assert_same_rows(shuffled_df, bootstrap_rank_stability(kpis.route_schedule, delays))


def test_busiest_routes_always_rank_top_without_dated_events(spark, tmp_path):
    network_dir = networks.write_network(
        tmp_path,
        **{
            **networks.SMALL_NETWORK,
            "delays": [(None, "t7", "C", "r4", None, None, 99)],
        },
    )
    kpis = NetworkKpis.of(spark, network_dir)
    expected = [("r1", 1.0), ("r2", 1.0), ("r3", 1.0), ("r4", 0.0)]
    assert_same_rows(
        bootstrap_rank_stability(kpis.route_schedule, kpis.network.delays, n=3),
        expected,
    )
