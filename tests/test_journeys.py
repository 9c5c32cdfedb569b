"""Tests for journey replay against hand-calculated results and a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

import pytest

from tests import networks
from tests.networks import DAY_ONE, format_time
from tests.support import assert_matches_sql, assert_same_rows, select
from timepoint.analysis import realized
from timepoint.plans import journeys, sql_definition, timetable
from timepoint.sources.network import Network

EIGHT_AM_SEC = 8 * 3600


def format_time_after_eight(minutes):
    return format_time(EIGHT_AM_SEC + 60 * minutes)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write a network with H-A feeders (08:00-08:10), an A-B tram every ten minutes and an infrequent B-C bus."""
    feeder_delays = {
        "punctual": 0,
        "just_in_time": 8,
        "just_too_late": 9,
        "very_late": 90,
        "hopeless": 300,
        "early": -5,
    }
    runs = [(name, name, "H", 0, "A", 10) for name in feeder_delays]
    runs += [
        (f"tram{minute}", "tram", "A", minute, "B", minute + 15)
        for minute in range(20, 200, 10)
    ]
    runs += [
        (f"bus{minute}", "bus", "B", minute, "C", minute + 5) for minute in (40, 160)
    ]
    legs = {
        trip: (
            trip,
            origin,
            format_time_after_eight(departure),
            dest,
            format_time_after_eight(arrival),
        )
        for trip, _, origin, departure, dest, arrival in runs
    }
    itineraries = [
        (1, ["punctual", "tram20", "bus40"]),
        (1, ["just_in_time", "tram20"]),
        (2, ["just_too_late", "tram20", "bus40"]),
        (3, ["very_late", "tram20"]),
        (1, ["hopeless", "tram20", "bus40"]),
        (4, ["early"]),
    ]
    return networks.write_network(
        tmp_path_factory.mktemp("town"),
        routes=[(route,) for route in {run[1] for run in runs}],
        trips=[(trip, route, "daily") for trip, route, *_ in runs],
        stop_times=[
            (leg[0], leg[n + 1], None, leg[n], n)
            for leg in legs.values()
            for n in (1, 3)
        ],
        calendar_dates=[("daily", DAY_ONE, 1)],
        delays=[
            (DAY_ONE, name, "A", name, format_time_after_eight(10), None, delay)
            for name, delay in feeder_delays.items()
        ],
        ridership=[
            (n, DAY_ONE, passengers, [legs[trip] for trip in trips])
            for n, (passengers, trips) in enumerate(itineraries)
        ],
    )


def test_passenger_delay_is_measured_at_destination(spark, town):
    metric_columns = [
        "n_missing_change",
        "n_stranded",
        "lost_passenger_min",
        "saved_passenger_min",
    ]
    assert_same_rows(
        journeys.passenger_delay_impact(spark, town).select(
            "route_id", *metric_columns
        ),
        [
            ("punctual", 0, 0, 0.0, 0.0),
            ("just_in_time", 0, 0, 0.0, 0.0),
            # The next tram misses the bus, adding two hours. With the delay halved, both transfers succeed.
            ("just_too_late", 2, 0, 2 * 120.0, 2 * 120.0),
            # With the delay halved, passengers are ready at 08:57 and take the 09:00 tram, 40 minutes later than planned.
            ("very_late", 3, 0, 3 * 90.0, 3 * 50.0),
            # The passenger misses the last tram. With the delay halved, they catch a tram but miss the last bus.
            ("hopeless", 1, 1, 1440.0, 0.0),
            ("early", 0, 0, 0.0, 0.0),
        ],
    )


def test_splitting_runs_into_small_chunks_preserves_results(spark, messy):
    network = Network(spark, messy)
    service_days_df = timetable.service_days(spark, messy)
    calls_df = realized.build_realized_calls(
        network.stop_times,
        network.trips,
        service_days_df,
        network.delays,
        stretch_calls=2,
    )
    assert_matches_sql(
        calls_df.drop("direction_id", "stretch"), "realized_timetable", messy
    )
    assert_matches_sql(
        realized.running_time_advice(calls_df), "running_time_advice", messy
    )


def parse_seconds(text):
    match = re.fullmatch(r" *([0-9]{1,3}):([0-9]{1,3}):([0-9]{1,3}) *", text or "")
    return match and 3600 * int(match[1]) + 60 * int(match[2]) + int(match[3])


def compute_reference_replay(data_dir):
    """Yield the expected replay rows with the boarding stop, service date and passenger count appended."""
    calls, calls_by_stop = {}, defaultdict(list)
    for day, trip, stop, planned_sec, _, sequence, _, _, realized_sec in select(
        data_dir, sql_definition("realized_timetable")
    ):
        calls[day, trip, stop, planned_sec] = (sequence, realized_sec)
        calls_by_stop[day, stop].append((trip, sequence, realized_sec))
    transfer_sql = "SELECT from_stop_id, to_stop_id, max(min_transfer_time) FROM transfers WHERE min_transfer_time >= 0"
    transfer_times = {
        (origin, dest): seconds
        for origin, dest, seconds in select(data_dir, f"{transfer_sql} GROUP BY ALL")
    }

    def get_call(day, leg, endpoint):
        return calls.get(
            (
                day,
                leg["trip_id"],
                leg[f"{endpoint}_stop_id"],
                parse_seconds(leg[f"{endpoint}_time"]),
            )
        )

    planned_journeys = select(
        data_dir, "SELECT journey_id, service_date, passengers, legs FROM ridership"
    )
    for journey_id, day, passengers, legs in planned_journeys:
        legs = [defaultdict(str, leg or {}) for leg in legs or []]
        endpoints = [
            (get_call(day, leg, "board"), get_call(day, leg, "alight")) for leg in legs
        ]
        if (passengers or 0) <= 0 or not all(
            board and alight and board[0] < alight[0] for board, alight in endpoints
        ):
            continue
        prev_arrival = prev_stop = None
        for leg_no, (leg, (board, alight)) in enumerate(zip(legs, endpoints), 1):
            stop, outcome, ride = (
                leg["board_stop_id"],
                "planned",
                (alight[1], board[1], leg["trip_id"]),
            )
            ready_sec = (
                parse_seconds(leg["board_time"])
                if leg_no == 1
                else prev_arrival + transfer_times.get((prev_stop, stop), 120)
            )
            if leg_no > 1 and board[1] < ready_sec:
                alternatives = [
                    (arrival_sec, departure_sec, trip)
                    for trip, sequence, departure_sec in calls_by_stop[day, stop]
                    for alight_trip, alight_sequence, arrival_sec in calls_by_stop[
                        day, leg["alight_stop_id"]
                    ]
                    if trip == alight_trip
                    and sequence < alight_sequence
                    and ready_sec <= departure_sec <= arrival_sec
                ]
                outcome, ride = (
                    ("missed", min(alternatives))
                    if alternatives
                    else ("stranded", (None,) * 3)
                )
            yield journey_id, leg_no, outcome, ready_sec, *reversed(
                ride
            ), stop, day, passengers
            prev_arrival = ride[0]
            prev_stop = leg["alight_stop_id"]
            if prev_arrival is None:
                break


def test_journey_replay_matches_python_reference(spark, data_dir):
    expected = [row[:7] for row in compute_reference_replay(data_dir)]
    assert {row[2] for row in expected} == {"planned", "missed", "stranded"}
    assert_same_rows(journeys.journey_replay(spark, data_dir), expected)


def test_stop_crowding_matches_python_reference(spark, data_dir):
    boardings = defaultdict(list)
    for (
        _,
        leg_no,
        outcome,
        ready_sec,
        _,
        departure_sec,
        _,
        stop,
        day,
        passengers,
    ) in compute_reference_replay(data_dir):
        if outcome != "stranded":
            boardings[stop, day].append((passengers, leg_no, ready_sec, departure_sec))
    expected = []
    for stop_day, rows in boardings.items():
        totals, waiting_counts = Counter(), Counter()
        for passengers, leg_no, ready_sec, departure_sec in rows:
            totals.update(
                all=passengers,
                changing=passengers * (leg_no > 1),
                minutes=passengers * max(departure_sec - ready_sec, 0) / 60,
            )
            waiting_counts.update(
                {
                    row[2]: passengers
                    for row in rows
                    if ready_sec <= row[2] < departure_sec
                }
            )
        peak_sec, peak_count = min(
            waiting_counts.items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, 0),
        )
        expected.append(
            (
                *stop_day,
                totals["all"],
                totals["changing"],
                totals["minutes"],
                peak_count,
                peak_sec,
            )
        )
    assert_same_rows(journeys.stop_crowding(spark, data_dir), expected)
