"""Tests against hand-computed results for a small network."""

import pytest

from tests import networks
from tests.networks import DAY_ONE, SMALL_NETWORK
from tests.support import assert_same_rows
from timepoint.analysis.headways import headway_stats
from timepoint.analysis.scenario import Improvement
from timepoint.errors import MissingInputError
from timepoint.plans import operations, priorities, punctuality, timetable
from timepoint.sources.network import Network

TIMETABLE_ONLY = {
    name: rows for name, rows in SMALL_NETWORK.items() if name != "delays"
}


def test_service_levels(spark, small):
    assert_same_rows(
        timetable.network_counts(spark, small),
        [("routes", 5), ("trips", 7), ("stops", 4)],
    )
    assert_same_rows(
        timetable.busiest_routes(spark, small, 3).select(
            "rank_no", "route_id", "n_trips"
        ),
        [(1, "r1", 3), (2, "r2", 2), (3, "r3", 1)],
    )
    assert_same_rows(
        timetable.stop_activity_kpis(spark, small, 2).select("stop_id", "n_arrivals"),
        [("A", 5), ("B", 4)],
    )


def test_headways_include_zero_gaps_and_hours_past_midnight(spark, small):
    expected = [("r1", 4, 16.25, 11.25, 0.0, 42.5), ("r2", 1, 80.0, 80.0, 80.0, 80.0)]
    assert_same_rows(timetable.headway_stats(spark, small), expected)


def test_headway_stats_accept_capped_arrivals(spark, small):
    stats_df = headway_stats(
        timetable.capped_arrivals(spark, small, 4), Network(spark, small).trips
    )
    assert_same_rows(stats_df, [("r1", 2, 11.25, 11.25, 10.0, 12.5)])


def test_null_delay_is_counted_in_shares_but_excluded_from_mean(spark, small):
    assert_same_rows(punctuality.delay_kpis(spark, small), [(8, 27 / 7, 0.25, 0.375)])


def test_unmatched_trip_counts_only_toward_reported_route(spark, small):
    scheduled_df = punctuality.delay_kpis_route(spark, small).select(
        "route_id", "n_delay_events", "avg_delay_min"
    )
    reported_df = punctuality.route_delay_kpis(spark, small).select(
        "route_id", "n_events", "avg_delay_min", "impact_score"
    )
    assert_same_rows(scheduled_df, [("r1", 4, 3.0), ("r2", 2, 10.0), ("r3", 1, -3.0)])
    assert_same_rows(
        reported_df, [("r1", 4, 3.0, 12.0), ("r2", 3, 7.0, 21.0), ("r3", 1, -3.0, 0.0)]
    )


def test_hourly_kpis_are_sorted_and_do_not_wrap_at_midnight(spark, small):
    expected = [
        (0, 1, -3.0, 0.0),
        (8, 5, 2.5, 0.2),
        (23, 1, 20.0, 1.0),
        (25, 1, 0.0, 0.0),
    ]
    assert punctuality.hour_delay_kpis(spark, small).collect() == expected


def test_shifted_arrivals_match_actual_arrivals(spark, small):
    assert all(
        row.shifted_arrival == row.actual_arrival
        for row in operations.shift_arrivals(spark, small).collect()
    )


def test_priority_and_hotspot_scores(spark, small):
    assert_same_rows(
        priorities.top_priority_routes(spark, small).select(
            "rank_no", "route_id", "priority_score"
        ),
        [
            (1, "r2", 0.9),
            (2, "r1", 0.5 * 12 / 21 + 0.3 + 0.15),
            (3, "r3", 0.1),
            (4, "r4", 0.1),
        ],
    )
    assert_same_rows(
        priorities.stop_hotspots(spark, small).select(
            "stop_id", "impact_score", "hotspot_score"
        ),
        [("A", 160.0, 1.0), ("B", 0.0, 0.24), ("C", 0.0, 0.06)],
    )


def test_scenario_reduces_top_route_delay(spark, small):
    summary_df = priorities.scenario_summary(spark, small, Improvement(top_n=1))
    assert [row.value for row in summary_df.collect()] == pytest.approx(
        [33.0, 22.5, 10.5, 10.5 / 33]
    )
    groups_df = priorities.scenario_by_group(spark, small, Improvement(top_n=1))
    assert_same_rows(groups_df, [(True, 1, 21.0, 10.5), (False, 2, 12.0, 12.0)])


@pytest.mark.parametrize("improvement", [Improvement(factor=0.0), Improvement(top_n=0)])
def test_noop_improvement_gives_zero_delay_reduction(spark, small, improvement):
    assert (
        dict(priorities.scenario_summary(spark, small, improvement).collect())[
            "reduction_delay_min"
        ]
        == 0
    )


def test_improvement_rejects_out_of_range_factor():
    with pytest.raises(ValueError, match="factor"):
        Improvement(factor=50)


def test_named_routes_filter_can_leave_single_route(spark, tmp_path):
    events = [("named", delay) for delay in (0, 0, 1, 3)] + [("unnamed", 30)] * 5
    network_dir = networks.write_network(
        tmp_path,
        routes=[("named", "4", "Lake Line", 700), ("unnamed", "M1", None, 900)],
        trips=[(str(n), "named" if n < 56 else "unnamed") for n in range(56 + 3112)],
        delays=[
            (DAY_ONE, None, None, route_id, None, None, delay)
            for route_id, delay in events
        ],
    )
    assert [
        row.value
        for row in priorities.scenario_named_routes(spark, network_dir).collect()
    ] == [4.0, 2.0, 2.0, 0.5]
    assert [
        row.value for row in priorities.scenario_summary(spark, network_dir).collect()
    ] == [154.0, 77.0, 77.0, 0.5]


def test_delay_findings(spark, small):
    assert [
        row.sentence for row in punctuality.delay_findings(spark, small).collect()
    ] == [
        "Route 10 has the highest average delay: 7.0 minutes across 3 recorded delay events.",
        "Route 10 shows the highest share of severe delays (>5 min): 33.3%.",
        "The highest average delay occurs around hour 23: 20.0 minutes on average.",
    ]


def test_histogram_puts_identical_delays_in_middle_bin(spark, tmp_path):
    network_dir = networks.write_network(tmp_path, delays=[(*[None] * 6, 3)] * 2)
    expected = [
        (1, 2.5, 2.75, 0),
        (2, 2.75, 3.0, 0),
        (3, 3.0, 3.25, 2),
        (4, 3.25, 3.5, 0),
    ]
    assert_same_rows(punctuality.delay_histogram(spark, network_dir, bins=4), expected)


def test_reports_and_rankings_work_without_delays_table(spark, tmp_path):
    network_dir = networks.write_network(tmp_path, **TIMETABLE_ONLY)
    overview = timetable.network_overview_job(spark, network_dir).collect()
    assert {row.section for row in overview} == {
        "table",
        "count",
        "top_route",
        "top_stop",
    }
    assert {row.item for row in overview if row.section == "table"} == set(
        TIMETABLE_ONLY
    )
    assert punctuality.delay_kpis_route(spark, network_dir).collect() == []
    assert priorities.top_priority_routes(
        spark, network_dir
    ).first().priority_score == pytest.approx(0.3)


def test_missing_table_or_directory_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="'trips' is missing"):
        timetable.busiest_routes(
            spark, networks.write_network(tmp_path, routes=SMALL_NETWORK["routes"])
        )
    with pytest.raises(MissingInputError, match="no network folder"):
        punctuality.delay_kpis(spark, str(tmp_path / "absent"))


def test_sql_parameters_are_bound_as_literals(spark, small):
    statement = "SELECT stop_id FROM stops WHERE stop_name = :name"
    assert Network(spark, small).sql(statement, {"name": "Depot"}).collect() == [("C",)]
    # A simulated SQL injection attempt must be treated as a string literal.
    assert Network(spark, small).sql(statement, {"name": "' OR '1'='1"}).collect() == []
