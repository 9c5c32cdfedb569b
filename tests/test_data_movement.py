"""Tests for the shuffle and write volume of jobs. All networks are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from hashlib import sha512
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from tests import networks
from tests.networks import DAY_ONE, format_time
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_journeys import compute_reference_replay
from timepoint.analysis import passengers, realized
from timepoint.plans import catalog
from timepoint.sources.network import Network

QUERIES = catalog()
DAYS = [DAY_ONE + timedelta(days=n) for n in range(40)]
N_ROUTES, N_TRIPS, N_STOPS = 20, 200, 20
N_DATED_CALLS = len(DAYS) * N_TRIPS * N_STOPS
N_EVENTS = 10 * N_TRIPS * N_STOPS


def get_route_id(trip):
    return f"r{trip % N_ROUTES}"


def get_planned_arrival(trip, stop):
    return format_time(8 * 3600 + 30 * trip + 120 * stop)


def make_event(day, trip, stop, delay):
    return (
        day,
        f"t{trip}",
        f"s{stop}",
        get_route_id(trip),
        get_planned_arrival(trip, stop),
        None,
        delay,
    )


def write_shared_stop_network(folder, **tables):
    """Write a network of twenty routes that share the same stops, each running daily at ten-minute headways."""
    trips, stops = range(N_TRIPS), range(N_STOPS)
    return networks.write_network(
        folder,
        routes=[(get_route_id(n),) for n in range(N_ROUTES)],
        trips=[(f"t{trip}", get_route_id(trip), "daily") for trip in trips],
        stop_times=[
            (f"t{trip}", get_planned_arrival(trip, stop), None, f"s{stop}", stop)
            for trip in trips
            for stop in stops
        ],
        calendar_dates=[("daily", day, 1) for day in DAYS],
        **tables,
    )


@pytest.fixture(scope="module")
def seldom_observed(tmp_path_factory):
    """Build a network where only one trip per day has delay events, causing one journey to miss its transfer."""
    legs = [
        ("t0", "s0", get_planned_arrival(0, 0), "s5", get_planned_arrival(0, 5)),
        ("t7", "s5", get_planned_arrival(7, 5), "s9", get_planned_arrival(7, 9)),
    ]
    return write_shared_stop_network(
        tmp_path_factory.mktemp("seldom_observed"),
        delays=[make_event(day, 0, stop, stop + 4) for day in DAYS for stop in (2, 3)],
        ridership=[(n, day, 2, legs) for n, day in enumerate(DAYS)],
    )


@pytest.fixture(scope="module")
def fully_observed(tmp_path_factory):
    """Build a network with a delay event for every stop call over ten days, and upserts for about 1% of them."""
    calls = [
        (day, trip, stop)
        for day in DAYS[:10]
        for trip in range(N_TRIPS)
        for stop in range(N_STOPS)
    ]
    issued_at = datetime(2025, 12, 1, tzinfo=UTC)
    return write_shared_stop_network(
        tmp_path_factory.mktemp("fully_observed"),
        delays=[make_event(*call, n % 7) for n, call in enumerate(calls)],
        delay_updates=[
            (n, issued_at + timedelta(hours=n), "upsert", *make_event(*call, 9))
            for n, call in enumerate(calls[::97])
        ],
    )


@pytest.fixture
def moved_by(spark, many_tasks):
    """Return a function that runs a query without automatic broadcasts and sums its shuffle write and output metrics."""
    sc = spark.sparkContext

    def measure_data_movement(query_name, data_dir, unit="Records"):
        job_group = uuid4().hex
        tracker = sc.statusTracker()
        totals = Counter()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            QUERIES[query_name](spark, data_dir).write.format("noop").mode(
                "overwrite"
            ).save()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        for stage_id in {
            n
            for job_id in tracker.getJobIdsForGroup(job_group)
            for n in tracker.getJobInfo(job_id).stageIds
        }:
            if tracker.getStageInfo(stage_id):
                stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
                totals["shuffled"] += getattr(stage, f"shuffleWrite{unit}")()
                totals["written"] += getattr(stage, f"output{unit}")()
        assert totals["shuffled"] > 0
        return totals

    return measure_data_movement


@pytest.fixture
def tiny_groups(monkeypatch):
    """Lower the group size threshold so that frequent keys in a small network are treated as skewed."""
    monkeypatch.setattr("timepoint.operators.groups.SMALL_GROUP_ROWS", 20)


def test_dated_calls_are_exploded_after_last_shuffle(moved_by, seldom_observed):
    assert moved_by("realized_timetable", seldom_observed).total() < N_DATED_CALLS / 2


def test_realized_timetable_matches_sql_with_skewed_trips(spark, messy, tiny_groups):
    assert_matches_sql(
        QUERIES["realized_timetable"](spark, messy), "realized_timetable", messy
    )


def test_excess_wait_time_prunes_days_without_events(moved_by, seldom_observed):
    assert moved_by("excess_wait_time", seldom_observed).total() < N_DATED_CALLS / 2


def test_excess_wait_time_matches_sql_with_skewed_routes(spark, sample, tiny_groups):
    assert_matches_sql(
        QUERIES["excess_wait_time"](spark, sample), "excess_wait_time", sample
    )


def test_running_time_advice_prunes_runs_without_events(moved_by, seldom_observed):
    assert moved_by("running_time_advice", seldom_observed).total() < N_DATED_CALLS / 2


def test_journey_replay_prunes_calls_irrelevant_to_passengers(
    moved_by, seldom_observed
):
    assert moved_by("journey_replay", seldom_observed).total() < N_DATED_CALLS / 2


def test_legs_can_span_chunks_of_long_trip(spark, messy):
    network = Network(spark, messy)
    days = QUERIES["service_days"](spark, messy)
    timetable = realized.RealizedTimetable.of(
        network.stop_times, network.trips, days, network.delays, stretch_calls=3
    )
    legs = passengers.replay_journeys(network.ridership, network.transfers, timetable)
    assert_same_rows(
        legs.select(
            "journey_id",
            "leg_no",
            "outcome",
            "ready_sec",
            "trip_id",
            "board_sec",
            "arrival_sec",
        ),
        [row[:7] for row in compute_reference_replay(messy)],
    )


def test_scenario_does_not_reshuffle_or_rewrite_timetable(moved_by, seldom_observed):
    assert moved_by("passenger_delay_impact", seldom_observed).total() < N_DATED_CALLS


def test_stop_crowding_prunes_calls_irrelevant_to_passengers(moved_by, seldom_observed):
    assert moved_by("stop_crowding", seldom_observed).total() < N_DATED_CALLS / 2


def test_merge_does_not_shuffle_unchanged_events(spark, moved_by, fully_observed):
    assert moved_by("delay_update_merge", fully_observed)["shuffled"] < N_EVENTS / 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_saturated_bloom_filter_does_not_change_results(spark, messy, monkeypatch):
    monkeypatch.setattr("timepoint.operators.sieve._MOST_WORDS", 2)
    assert_matches_sql(
        QUERIES["delay_update_merge"](spark, messy), "delay_update_merge", messy
    )


def test_connections_at_unskewed_stops_use_one_shuffle(moved_by, fully_observed):
    # The other two shuffles come from merging the events of each stop call and looking up its route.
    assert moved_by("missed_connections", fully_observed)["shuffled"] < 3.5 * N_EVENTS


def test_missed_connections_match_sql_with_skewed_stops(spark, messy, tiny_groups):
    assert_matches_sql(
        QUERIES["missed_connections"](spark, messy), "missed_connections", messy
    )


def test_end_delays_of_unskewed_runs_use_one_shuffle(moved_by, fully_observed):
    # With broadcasts disabled, each of the three historical rates adds another shuffle.
    assert (
        moved_by("trip_end_delay_model", fully_observed)["shuffled"] < 4.25 * N_EVENTS
    )


def test_skew_handling_does_not_change_trip_end_delays(spark, messy, request):
    expected = QUERIES["trip_end_delay_model"](spark, messy).collect()
    request.getfixturevalue("tiny_groups")
    assert_same_rows(QUERIES["trip_end_delay_model"](spark, messy), expected)


def test_audit_does_not_shuffle_text_of_unique_events(moved_by, tmp_path):
    # Use hash digests as reason text so that shuffle compression does not shrink it.
    reasons = [
        "".join(sha512(f"{n}/{part}".encode()).hexdigest() for part in range(8))
        for n in range(4000)
    ]
    events = [
        (*make_event(DAY_ONE, *divmod(n, N_STOPS), 1), reason)
        for n, reason in enumerate(reasons)
    ]
    data_dir = write_shared_stop_network(tmp_path, delays=events + events[:20])
    assert (
        moved_by("delay_event_audit", data_dir, "Bytes")["shuffled"]
        < sum(map(len, reasons)) / 4
    )


def test_kpi_refresh_does_not_shuffle_unchanged_events(moved_by, fully_observed):
    assert moved_by("daily_kpi_refresh", fully_observed)["shuffled"] < N_EVENTS / 4


def test_merge_does_not_modify_shared_session_conf(spark, messy, monkeypatch):
    conf_values = set()
    original_parquet = DataFrameWriter.parquet

    def record_conf_and_write(writer, path):
        conf_values.add(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    QUERIES["delay_update_merge"](spark, messy)
    assert conf_values == {None}
