"""Boundary tests for the query definitions, with expected values and column types worked out by hand."""

from datetime import date

import pytest

from tests import networks
from tests.networks import DAY_ONE
from tests.support import assert_same_rows
from timepoint.plans import operations, punctuality, timetable


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected_types, expected_rows, **tables):
        result = query(
            spark,
            networks.write_network(
                tmp_path, **(dict.fromkeys(networks.SMALL_NETWORK, []) | tables)
            ),
        )
        assert [dtype for _, dtype in result.dtypes] == expected_types.split()
        assert_same_rows(result, expected_rows)

    return assert_query_result


def make_delay_events(*calls):
    return [
        (DAY_ONE, trip, stop, None, planned, None, delay)
        for trip, stop, planned, delay in calls
    ]


def november_date(day):
    return date(2025, 11, day)


def test_transfer_window_includes_two_and_fifteen_minutes(check):
    cases = {
        "too tight": ("08:01:59", 0),
        "two": ("08:02:00", 0),
        "two, late": ("08:02:00", 1),
        "fifteen": ("08:15:00", 13),
        "fifteen, late": ("08:15:00", 14),
        "too long": ("08:15:01", 0),
    }
    calls = [("in", stop, "08:00:00", delay) for stop, (_, delay) in cases.items()]
    calls += [("out", stop, departure, 0) for stop, (departure, _) in cases.items()]
    check(
        operations.missed_connections,
        "string bigint bigint double",
        [
            ("two", 1, 0, 0.0),
            ("two, late", 1, 1, 1.0),
            ("fifteen", 1, 0, 0.0),
            ("fifteen, late", 1, 1, 1.0),
        ],
        trips=[("in", "feeder"), ("out", "onward")],
        delays=make_delay_events(*calls),
    )


def test_thirty_minute_headway_is_included_and_quarter_headway_is_not_bunched(check):
    calls = [
        ("08:00:00", 0),
        ("08:30:00", 15),
        ("08:50:00", 0),
        ("09:10:00", -16),
        ("09:10:00", 0),
        ("09:40:01", 0),
    ]
    check(
        operations.headway_regularity,
        "string bigint double double double",
        [("r", 3, 70 / 3, 46 / 3, 1 / 3)],
        trips=[(f"t{n}", "r") for n in range(6)],
        delays=make_delay_events(
            *((f"t{n}", "A", *call) for n, call in enumerate(calls))
        ),
    )


def test_turnaround_is_late_only_above_five_minutes(check):
    terminal_delays = {"t1": (0, 6), "t2": (6, 6), "t3": (5, 5), "t4": (9, 0)}
    check(
        operations.knock_on_delays,
        "string bigint bigint bigint double",
        [("r", 2, 2, 1, 0.5), ("other", 1, 0, 0, None)],
        trips=[
            (trip, "other" if trip == "t4" else "r", None, None, None, "block")
            for trip in terminal_delays
        ],
        delays=make_delay_events(
            *(
                (t, "A", f"1{t[1]}:{n}0:00", d)
                for t, pair in terminal_delays.items()
                for n, d in enumerate(pair)
            )
        ),
    )


def test_segment_delay_gain_uses_max_reported_delay(check):
    first_trip = [
        ("t1", "A", "8:00:00", 1),
        ("t1", "B", "08:05:00", 2),
        ("t1", "B", "8:5:0", 5),
    ]
    check(
        operations.segment_delay_gain,
        "string string bigint double double bigint",
        [("A", "B", 2, 1.5, 1.5, 4)],
        delays=make_delay_events(
            *first_trip,
            ("t2", "A", "09:00:00", 3),
            ("t2", "X", "09:02:00", None),
            ("t2", "B", "09:05:00", 2),
        ),
    )


def test_calendar_range_is_inclusive_and_removal_overrides_addition(check):
    check(
        timetable.service_days,
        "string date",
        [
            ("weekend", november_date(1)),
            ("weekend", november_date(8)),
            ("extra", november_date(5)),
        ],
        calendar=[
            ("weekend", 0, 0, 0, 0, None, 1, 1, november_date(1), november_date(8))
        ],
        calendar_dates=[
            ("weekend", november_date(2), 1),
            ("weekend", november_date(2), 2),
            ("extra", november_date(5), 1),
        ],
    )


def test_daily_headways_combine_only_services_active_on_each_date(check):
    times = [("a", "23:50:00"), ("a", "23:50:0"), ("b", "24:20:00"), ("c", "24:20:00")]
    check(
        timetable.daily_headways,
        "string int date bigint double double double",
        [
            ("r", None, november_date(1), 1, 30.0, 30.0, 30.0),
            ("r", None, november_date(2), 2, 15.0, 15.0, 30.0),
        ],
        trips=[("a", "r", "both"), ("b", "r", "both"), ("c", "r", "sunday")],
        stop_times=[(trip, time, None, "A") for trip, time in times],
        calendar_dates=[
            ("both", november_date(1), 1),
            ("both", november_date(2), 1),
            ("sunday", november_date(2), 1),
        ],
    )


def test_delay_equal_to_iqr_fence_is_not_an_outlier(check):
    delays = {"on": [-6, 0, 2, 4, 10], "beyond": [-7, 0, 2, 4, 11]}
    check(
        punctuality.delay_box_by_reason,
        "string bigint double double double double double bigint",
        [
            ("on", 5, 0.0, 2.0, 4.0, -6.0, 10.0, 0),
            ("beyond", 5, 0.0, 2.0, 4.0, 0.0, 4.0, 2),
        ],
        delays=[
            (*[None] * 6, delay, reason)
            for reason, values in delays.items()
            for delay in values
        ],
    )


def test_profile_interpolates_quantiles_and_breaks_ties_by_code_point(check):
    string_columns = "trip_id stop_id route_id planned_arrival actual_arrival route_short_name route_long_name".split()
    check(
        punctuality.delay_profile,
        "string bigint bigint string bigint" + " double" * 7,
        [
            ("delay_min", 3, None, None, None, 3.0, 3.0, 0.0, 1.5, 3.0, 4.5, 6.0),
            ("reason", 4, 2, "Z", 2, *[None] * 7),
            *((name, 0, 0, *[None] * 9) for name in string_columns),
            *((name, 0, *[None] * 10) for name in ("service_date", "route_type")),
        ],
        delays=[
            (*[None] * 6, *event)
            for event in [(0, "a"), (3, "a"), (6, "Z"), (None, "Z")]
        ],
    )


def test_feed_integrity_audit_counts_each_violation(check):
    check(
        timetable.feed_integrity_audit,
        "string bigint bigint",
        [
            ("route_without_trips", 1, 2),
            *(
                (f"trip_{violation}", 1, 2)
                for violation in (
                    "unknown_route",
                    "unknown_service",
                    "without_stop_times",
                )
            ),
            ("stop_unserved", 1, 2),
            *(
                (f"arrival_{violation}", 1, 5)
                for violation in ("unknown_trip", "unknown_stop", "bad_time")
            ),
            *(
                (f"arrival_{violation}", 1, 5)
                for violation in ("repeated_sequence", "runs_backwards")
            ),
        ],
        routes=[("r",), ("idle",)],
        trips=[("t", "r", "s"), ("bare", "R", None)],
        stops=[("A",), ("closed",)],
        calendar_dates=[("s", DAY_ONE, 2)],
        stop_times=[
            *(
                ("t", time, None, "A", n)
                for time, n in [("8:1:0", 1), ("8:0:0", 1), ("8:1:0", 2), ("8:0:59", 3)]
            ),
            (None, "8:00", None, None, 1),
        ],
    )


def test_delay_event_audit_counts_each_violation(check):
    valid_event = (DAY_ONE, "t", "A", "r", "0:1:0", "00:00:00", -3)
    check(
        operations.delay_event_audit,
        "date" + " bigint" * 8,
        [(DAY_ONE, 3, 1, 0, 0, 1, 1, 1, 1), (None, 1, 0, 1, 1, 1, 0, 1, 0)],
        routes=[("r",)],
        trips=[("t", "r")],
        stop_times=[("t", "00:01:00", None, "A")],
        delays=[
            valid_event,
            valid_event,
            (DAY_ONE, "t", "A", "r ", "00:01:01", "00:02:00", 1),
            (None,),
        ],
    )
